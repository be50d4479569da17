"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# As many labels can have their full number of rows; more labels share the rows of so many.
FULL_LABELS = 64


def id_hash(*columns, seed: str) -> Column:
    """A repeatable pseudo-random number in (0, 1) made from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def fair_share(sizes: list[int], total: int) -> int:
    """How many rows each label may have, so that labels of these sizes have about ``total`` in all; at least one."""
    for place, size in enumerate(sorted(sizes)):
        share = total // (len(sizes) - place)
        if size > share:
            return max(share, 1)
        total -= size
    return max(sizes, default=1)


def labelled_sample(rows: DataFrame, row_id: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every label, chosen by a hash of ``row_id``, or of the row where that is NULL.

    With many labels each has fewer rows, but none is left out. Rows without a label are.
    The hash filter thins frequent labels before the exact cut, so no label's rows ever
    meet in one task.
    """
    rows = rows.where(F.col(label).isNotNull())
    counted = rows.groupBy(label).agg(F.count("*").alias("_size"))
    sizes = counted.collect()
    per_label = min(per_label, fair_share([row["_size"] for row in sizes], FULL_LABELS * per_label))
    # Rows without an id are told apart by their other columns.
    rank = F.when(F.col(row_id).isNotNull(), id_hash(F.col(row_id), seed="sample")).otherwise(
        id_hash(*rows.columns, seed="sample"))
    # A fifth more than needed, plus some for small samples, so that the exact cut finds enough rows.
    share = F.lit(1.2 * per_label + 50) / F.col("_size")
    rows = rows.join(F.broadcast(rows.sparkSession.createDataFrame(sizes, counted.schema)), label)
    order = Window.partitionBy(label).orderBy("_rank", row_id)
    return (rows.withColumn("_rank", rank).where(F.col("_rank") < share)
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label)
            .drop("_rank", "_place", "_size"))
