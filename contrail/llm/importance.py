"""Selecting raw documents that resemble a target corpus, by importance resampling.

Two generative models over hashed n-grams, one of the target and one of all raw text, give
each document the log ratio of its probabilities. Adding Gumbel noise and keeping the
largest sums draws documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.running import running_totals
from contrail.llm.sampling import id_hash, labelled_sample
from contrail.llm.text import ngram_buckets
from contrail.llm.vectors import sum_over_partitions
from contrail.sources.tables import read_table

BUCKETS = 1 << 17
# Added to every bucket's count, in proportion to the share it has in all text.
SMOOTHING = 1000.0
# Share of the documents that is drawn.
SHARE = 0.77
# Labelled documents that the target model is fitted on; the raw model covers every document.
TARGET_ROWS = 50_000


def buckets_of(text: str | None) -> np.ndarray:
    """Buckets of the single words and word pairs of a text."""
    return np.concatenate([np.zeros(0, np.int64), *ngram_buckets(text, BUCKETS, (1, 2), ())])


def fit_ratio(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Log ratio of the target's and the raw text's probability of every n-gram bucket, over all their rows."""
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch["text"].iloc[start:start + 500]
                total += np.bincount(np.concatenate([buckets_of(text) for text in part]), minlength=BUCKETS)
        return total

    wanted = sum_over_partitions(target.select("text"), count)
    overall = sum_over_partitions(raw.select("text"), count)
    zeros = np.zeros(BUCKETS)
    wanted, overall = zeros if wanted is None else wanted, (zeros if overall is None else overall) + 1
    share = overall / overall.sum()
    return np.log((wanted + SMOOTHING * share) / (wanted.sum() + SMOOTHING)) - np.log(share)


def resample(raw: DataFrame, ratio: np.ndarray, share: float = SHARE, seed: str = "resample") -> DataFrame:
    """``doc_id``, ``log_ratio`` and ``draw`` of the ``share`` of ``raw`` with the largest draws.

    The number of rows is ``share`` of all rows, rounded down. A NULL or empty text has
    ratio 0 and is never drawn while others are left. Noise depends on the id and ratio
    alone, so reruns agree; ties go by id.
    """
    @F.pandas_udf("double")
    def log_ratio(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[buckets_of(text)].sum()) if text else None for text in texts], dtype="float64")

    noise = -F.log(-F.log(id_hash("doc_id", seed=seed)))
    scored = raw.select("doc_id", log_ratio("text").alias("log_ratio"))
    keyed = scored.select("doc_id", F.coalesce("log_ratio", F.lit(0.0)).alias("log_ratio"),
                          F.coalesce(F.col("log_ratio") + noise, F.lit(float("-inf"))).alias("draw"))
    ranked = running_totals(keyed.select("*", (-F.col("draw")).alias("_order"), F.lit(0).alias("_all"),
                                         F.lit(1).alias("_one")), "_all", ["_order", "doc_id"], "_one", "_place")
    wanted = int(share * raw.count())
    return ranked.where(F.col("_place") < wanted).select("doc_id", "log_ratio", "draw")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, drawn by their likeness to those labelled good and not toxic."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    good = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 and toxic = 0")
    target = labelled_sample(good, "doc_id", "quality", TARGET_ROWS)
    return resample(docs, fit_ratio(docs.join(F.broadcast(target), "doc_id", "left_semi"), docs))
