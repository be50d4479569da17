"""Incremental, verified loads into serving tables.

A load appends only rows whose key the target lacks, and verifies itself by the
target's increase rather than by its total, so a non-empty target or a re-run
reports correctly and appends nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.quality import survivor_order
from contrail.operators.routes import new_rows
from contrail.session import checkpoint_root
from contrail.sources.sinks import publish


@dataclass(frozen=True)
class LoadResult:
    rows_before: int
    rows_appended: int
    rows_after: int

    @property
    def matches(self) -> bool:
        return self.rows_after - self.rows_before == self.rows_appended


def _count_parquet(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as exc:  # a target that does not exist yet holds no rows
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0
        raise


def verified_append(spark: SparkSession, df: DataFrame, target_path: str) -> LoadResult:
    """Append ``df`` to a Parquet table and verify that it grew by exactly the rows appended.

    ``df`` should be materialized (checkpointed) by the caller, so that counting it and
    writing it see the same rows and compute them once.
    """
    before = _count_parquet(spark, target_path)
    appended = df.count()
    df.write.mode("append").parquet(target_path)
    after = _count_parquet(spark, target_path)
    return LoadResult(before, appended, after)


def insert_new_keys(spark: SparkSession, df: DataFrame, target_path: str, keys) -> tuple[DataFrame, LoadResult]:
    """Append the rows of ``df`` whose key (NULL equal to NULL) the target lacks; returns them and the check.

    The rows to insert are materialized to the shared checkpoint folder first, so the
    anti-join reads the target before the append changes it.
    """
    target = spark.read.parquet(target_path)
    fresh = new_rows(df, target, keys).checkpoint(eager=True)
    result = verified_append(spark, fresh, target_path)
    return fresh, result


def insert_only_dimension(spark: SparkSession, candidates: DataFrame, target_path: str,
                          key: str) -> tuple[DataFrame, LoadResult]:
    """Insert-only load of a dimension: one row per new non-NULL key, never touching existing rows.

    A NULL key never matches an anti-join and would be offered again on every run, so it
    is rejected up front. Among several candidate rows of one key the smallest is taken,
    which keeps re-runs repeatable.
    """
    others = [c for c in candidates.columns if c != key]
    one_per_key = (candidates.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.min(F.struct(*others)).alias("_r"))
                   .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))
    existing = spark.read.parquet(target_path).select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    fresh = one_per_key.join(existing, one_per_key[key] == existing["_k"], "left_anti").checkpoint(eager=True)
    result = verified_append(spark, fresh, target_path)
    return fresh, result


def refresh_served(fresh: DataFrame, stored: DataFrame, out_dir: str, keys, latest: str) -> tuple[DataFrame, DataFrame]:
    """One whole row per key of either table: a ``fresh`` one if there is any, else a ``stored`` one.

    Among several, the latest ``latest`` time wins, then the smallest row. Writes the new
    table under ``out_dir``, checks its row count, and returns it with one row counting the
    keys that were added, corrected and freed of repeats.
    """
    spark, columns = stored.sparkSession, fresh.columns
    checkpoint_root(spark)
    rows = fresh.withColumn("_old", F.lit(0)).unionByName(stored.select(*columns, F.lit(1).alias("_old")))
    row, rank = F.struct(*columns), F.struct("_old", survivor_order(columns, latest))
    best = rows.groupBy(*keys).agg(
        F.min_by(row, rank).alias("row"), F.min_by(row, F.when(F.col("_old") == 1, rank)).alias("was"),
        F.count_if(F.col("_old") == 1).alias("copies")).select("row", "was", "copies").checkpoint()
    report = best.agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("was").isNull()).alias("added"),
                      F.count_if(F.col("was").isNotNull() & ~F.col("row").eqNullSafe(F.col("was"))).alias("corrected"),
                      F.count_if(F.col("copies") > 1).alias("freed_of_repeats"))
    table = publish(best.select("row.*"), f"{out_dir}/table")
    counted = publish(report, f"{out_dir}/report")
    if table.count() != counted.first()["keys"]:
        raise RuntimeError("the refreshed table does not hold one row per key")
    return table, counted


def copy_table(df: DataFrame, path: str) -> None:
    """Write a private copy of a table, so loads can be exercised without touching the original."""
    df.write.mode("overwrite").parquet(path)
