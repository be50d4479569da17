"""Micro-batch merge into a partitioned Parquet table.

Each batch is reduced with the same associative, commutative and idempotent rule as
the batch job (a ``min_by``/``max_by`` survivor per key). Only the partitions the
batch touches are read back, merged with the batch and rewritten with dynamic
partition overwrite, so the final table does not depend on the order or split of
the micro-batches, and a replayed batch changes nothing.

Parquet partition overwrite is not atomic, so the merged rows are stored first and the
overwrite is repeated when a stopped stream replays its last epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.common import bounded_broadcast, null_safe_equal
from contrail.session import checkpoint_root
from contrail.sources.sinks import table_exists, write_partitioned


def merge_into_partitions(batch: DataFrame, target_path: str, partition_by: list[str],
                          reduce: Callable[[DataFrame], DataFrame], schema, epoch_id: int | None = None) -> DataFrame:
    """Merge ``batch`` rows into the table at ``target_path`` by re-reducing the touched partitions, and return these.

    ``reduce`` maps rows (old and new) to one row per key. It must be idempotent, or may add
    rows up where a stream gives each batch its ``epoch_id``. The partition columns must be neither NULL nor empty, since folders cannot tell the two
    apart. The merged partitions are stored beside the table before it is overwritten. When
    a stream replays an epoch whose merge was stored, only the overwrite is done again, so
    a stop in its middle loses nothing.
    """
    spark = batch.sparkSession
    staged = f"{target_path}_staged"
    if epoch_id is not None and table_exists(spark, f"{staged}/_SUCCESS"):
        stored = spark.read.parquet(staged)
        if not stored.where(F.col("_epoch") == epoch_id).isEmpty():
            write_partitioned(stored.drop("_epoch"), target_path, partition_by)
            return stored.drop("_epoch")
    checkpoint_root(spark)
    fresh = reduce(batch).checkpoint()
    if table_exists(spark, target_path):
        touched = bounded_broadcast(fresh.select(*partition_by).distinct())
        existing = spark.read.schema(schema).parquet(target_path)
        existing = existing.join(touched, null_safe_equal(existing, touched, partition_by), "left_semi")
        fresh = reduce(existing.unionByName(fresh.select(*existing.columns)))
    fresh.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(staged)
    merged = spark.read.parquet(staged).drop("_epoch")
    write_partitioned(merged, target_path, partition_by)
    return merged


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows under its own epoch folder, replacing an earlier attempt of that epoch."""
    df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a streaming query built by ``query_builder`` and wait until all available input is processed."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
