"""Quality rules for web text: counts of repetition and symbols, and a learned verdict on the wording.

The verdict is a logistic regression over hashed word and character n-grams, trained on
labelled documents, calibrated to probabilities and held against a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from contrail.llm.logistic import CalibratedLogistic
from contrail.llm.sampling import labelled_sample
from contrail.llm.text import ngram_counts, ngram_hashes, unit_features, word_hashes, words
from contrail.sources.tables import read_table

FEATURES = 4096
# Training rows for each of the two labels.
ROWS_PER_LABEL = 2000
# Documents less likely to be good than this are rejected.
MIN_QUALITY = 0.4
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""
    runs = ngram_hashes(hashes, window)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    return int(window + np.minimum(np.diff(starts), window).sum())


def count_rules(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs; zeros for NULL."""
    if not text:
        return 0, 0, 0, 0, 0
    tokens = words(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(tokens), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(word_hashes(tokens)))


def features(text: str | None) -> np.ndarray:
    return unit_features(ngram_counts(text, FEATURES, (1, 2), (2, 3)))


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: features(text).tobytes())


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = ROWS_PER_LABEL) -> CalibratedLogistic | None:
    """Learn good from bad wording from labelled documents: at most ``per_label`` rows of each label.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). Rows are chosen by a hash of the
    id; repeated labels count once, and contradicting ones count as bad. Without rows of
    both labels there is no model.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = {row["quality"]: row["count"] for row in marked.groupBy("quality").count().collect()}
    sample = labelled_sample(marked, "doc_id", "quality", per_label)
    got = (docs.where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
           .select("doc_id", "quality", _features("text").alias("features")).collect())
    got.sort(key=lambda row: (row["doc_id"], bytes(row["features"])))
    good = np.array([row["quality"] == 1 for row in got], bool)
    if good.all() or not good.any():
        return None
    rows = np.array([np.frombuffer(row["features"], np.float32) for row in got])
    return CalibratedLogistic(rows, good, shares[1] / (shares[0] + shares[1]))


def judge(model: CalibratedLogistic | None, text: Column, min_quality: float = MIN_QUALITY) -> Column:
    """Struct of the rules' counts, ``base_failed``, ``quality`` (a probability) and ``kept`` for a text column.

    ``base_failed`` holds for texts under ten words and for those with over a fifth of
    their words in repeated runs; such texts are not kept. NULL counts as an empty text.
    Without a model every text that passes the rules is kept.
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, quality double, kept boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = count_rules(text)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            quality = model.probability(features(text)) if model and text else 1.0 if text else 0.0
            out.append((*counts, failed, quality, not failed and quality >= min_quality))
        return pd.DataFrame(out, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "base_failed", "quality", "kept"])

    return score(text)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(docs.select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return docs.select("doc_id", judge(model, F.col("text")).alias("found")).select("doc_id", "found.*")
