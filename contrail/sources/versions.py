"""Partitioned tables that keep their versions: readers see each load whole or not at all.

Data files lie in folders by the table's partition columns and by version, so a load writes
only the partitions that it changes and never touches a stored file. A list of these
partitions is written last. Spark marks it complete in one step, and from then on the load
counts. What a stopped load has written is never read. One job at a time may write a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.operators.common import bounded_broadcast
from contrail.session import checkpoint_root
from contrail.sources.sinks import table_exists

VERSION = "table_version"


@dataclass(frozen=True)
class Version:
    """A complete load: its place in the order of loads, its name, and whether it replaced the whole table."""
    number: int
    load: str
    whole: bool
    folder: str


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The complete versions of the table at ``path``, oldest first; none where there is no table."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/versions/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(status.getPath().getParent().getName() for status in found)
    parts = [folder.split(".") for folder in folders]
    return [Version(int(number), load, kind == "whole", folder)
            for folder, (number, load, kind, _) in zip(folders, parts)]


def write_version(rows: DataFrame, path: str, by: list[str], load: str | None = None, whole: bool = False) -> None:
    """Store ``rows`` as the new content of the partitions that they belong to, or of the ``whole`` table.

    ``by`` lists the partition columns, which must be neither NULL nor empty. ``load`` names
    the load in letters, digits, ``_`` and ``-``; a load that is already complete is not
    written again.
    """
    load = load or uuid.uuid4().hex
    if not re.fullmatch(r"[\w-]+", load, re.ASCII):
        raise ValueError(f"not a name for a load: {load!r}")
    spark, known = rows.sparkSession, versions(spark=rows.sparkSession, path=path)
    if any(version.load == load for version in known):
        return
    number = known[-1].number + 1 if known else 0
    folder = f"{number:08d}.{load}.{'whole' if whole else 'part'}.{uuid.uuid4().hex[:8]}"
    (rows.hint("rebalance", *by).withColumn(VERSION, F.lit(folder)).write.mode("append")
     .partitionBy(*by, VERSION).parquet(f"{path}/data"))
    schema = StructType([*rows.schema.fields, *_listing(rows.schema, by).fields[-1:]])
    written = spark.read.schema(schema).parquet(f"{path}/data").where(F.col(VERSION) == folder)
    written.select(*by, VERSION).distinct().coalesce(1).write.parquet(f"{path}/versions/{folder}")


def _listing(schema: StructType, by: list[str]) -> StructType:
    return StructType([schema[name] for name in by]).add(VERSION, "string")


def version_sides(spark: SparkSession, path: str, schema: StructType, by: list[str]) -> DataFrame:
    """Rows of every version's partitions as it left them (``new``) and as they were before, with its ``load``.

    Each data file is read once: its rows are new in their own version and old in the next one
    that wrote the partition, unless the whole table was replaced in between.
    """
    known = versions(spark, path)
    folders = [f"{path}/versions/{version.folder}" for version in known]
    wholes = F.array(*(F.lit(version.folder) for version in known if version.whole)).cast("array<string>")
    listed = spark.read.schema(_listing(schema, by)).parquet(*folders).withColumn(
        "_next", F.lead(VERSION).over(Window.partitionBy(*by).orderBy(VERSION)))
    gone = F.exists(wholes, lambda whole: (whole > F.col(VERSION)) & (whole < F.col("_next")))
    sides = F.array(F.struct(F.col(VERSION).alias("at"), F.lit(True).alias("new")),
                    F.struct(F.when(~gone, F.col("_next")).alias("at"), F.lit(False).alias("new")))
    sides = listed.select(*by, VERSION, F.inline(sides)).where("at is not null")
    data = spark.read.schema(StructType([*schema.fields]).add(VERSION, "string")).parquet(f"{path}/data")
    return data.join(bounded_broadcast(sides), [*by, VERSION]).select(
        *schema.names, F.split_part("at", F.lit("."), F.lit(2)).alias("load"), "new")


def read_version(spark: SparkSession, path: str, schema: StructType, by: list[str], number: int | None = None) -> DataFrame:
    """The table at ``path`` as version ``number`` left it, or the newest; empty where there is none."""
    known = [v for v in versions(spark, path) if number is None or v.number <= number]
    known = known[max((n for n, v in enumerate(known) if v.whole), default=0):]
    if not known:
        return spark.createDataFrame([], schema)
    folders = [version.folder for version in known]
    listed = spark.read.schema(_listing(schema, by)).parquet(*(f"{path}/versions/{folder}" for folder in folders))
    # The filter on both sides lets Spark skip the folders of replaced partitions.
    newest = listed.groupBy(*by).agg(F.max(VERSION).alias(VERSION)).where(F.col(VERSION).isin(folders))
    data = spark.read.schema(StructType([*schema.fields]).add(VERSION, "string")).parquet(f"{path}/data")
    return (data.where(F.col(VERSION).isin(folders)).join(bounded_broadcast(newest), [*by, VERSION], "left_semi")
            .select(*schema.names))


def merge_version(rows: DataFrame, path: str, by: list[str], reduce: Callable[[DataFrame], DataFrame],
                  schema: StructType, load: str | None = None) -> None:
    """Merge ``rows`` into the newest version, reading and writing only the partitions that they touch.

    ``reduce`` turns old and new rows into the rows to keep, and may not leave a partition empty.
    ``rows`` are read more than once, so they should be stored.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    touched = bounded_broadcast(rows.select(*by).distinct().checkpoint())
    stored = read_version(spark, path, schema, by).join(touched, by, "left_semi")
    write_version(reduce(stored.unionByName(rows.select(*stored.columns))), path, by, load)


def has_versions(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` is kept in versions."""
    return table_exists(spark, f"{path}/versions")
