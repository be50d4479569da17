"""Mixing sources to target weights, in whole documents.

A source that needs more words than it has repeats all its documents for each complete
pass. The rest of its target is filled by weighted sampling without replacement: every
document draws an exponential key divided by its quality weight (Efraimidis and
Spirakis), and the smallest keys are taken until the budget is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.running import running_totals
from contrail.llm.sampling import id_hash
from contrail.operators.common import bounded_broadcast
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

# Weights of the sources in code point order, repeating; documents without a source come last.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# Sampling weights of documents labelled good, bad and not at all.
GOOD, BAD, UNLABELLED = 2.0, 0.25, 1.0

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` of every source of ``sizes`` (``source_key``, ``size``).

    Targets share the total size by weight. A target stops at ``max_passes`` times its
    source's size, and the excess is shared again by weight until none is above.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(sources.select("*", F.lit(0).alias("all"), F.lit(1).alias("one")),
                            "all", ["source_key"], "one", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source_key", "source_size", weight.alias("weight"),
                           (max_passes * F.col("source_size")).alias("most")).checkpoint()
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        state = ranked.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
                           F.sum(F.when(full, F.col("most"))).alias("taken"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if state["capped"] == capped or not state["open"]:
            break
        capped = state["capped"]
        level = (state["total"] - (state["taken"] or 0)) / state["open"]
    target = F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, row_id: str = "doc_id", weight: Column | None = None, seed: str = "mix") -> DataFrame:
    """How often each document of ``docs`` (``row_id``, ``source``, ``size``) is taken.

    Returns the id, ``size``, ``source_size``, ``target`` and ``copies``, one row per input
    row. ``weight`` is a positive quality weight (default 1, also for NULL). Rows with the
    same id and size draw the same key; such ties follow each other. The document at the
    edge of a budget is taken when at least half of it fits. Empty documents are taken
    only as often as the complete passes.
    """
    checkpoint_root(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    drawn = -F.log(id_hash(F.col(row_id), F.col("size"), seed=seed)) / F.coalesce(weight, F.lit(1.0)) \
        if weight is not None else -F.log(id_hash(F.col(row_id), F.col("size"), seed=seed))
    keyed = docs.select(F.col(row_id), "size", key.alias("source_key"), drawn.alias("draw"))
    placed = running_totals(keyed, "source_key", ["draw", row_id], "size", "before")
    mixed = placed.join(bounded_broadcast(source_targets(placed.select("source_key", "size")).checkpoint()),
                        "source_key")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    extra = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest)
    return mixed.select(row_id, "size", "source_size", "target", (passes + extra.cast("int")).alias("copies"))


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and sampling ``weight`` of the labelled documents; contradicting labels count as bad."""
    return labels.groupBy("doc_id").agg(F.when(F.min("quality") == 1, GOOD).otherwise(BAD).alias("weight"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 5 : 2 : 1 at the total size they have."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weighed = docs.join(quality_weights(read_table(spark, base_dir, "labels")), "doc_id", "left")
    mixed = mix_sources(weighed, weight=F.coalesce("weight", F.lit(UNLABELLED)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
