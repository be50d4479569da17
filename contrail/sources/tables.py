"""Readers for the landed tables of a data folder and for the pipeline's own layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.schemas import FLIGHT_RECORD, WEATHER_ENVELOPE
from contrail.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a data folder (filters and columns push down)."""
    return spark.read.parquet(table_path(base_dir, name))


def read_json_dir(spark: SparkSession, path: str, schema: StructType | None = None,
                  multiline: bool = False) -> DataFrame:
    """Load every JSON file under a folder as one nested table in a single scan.

    With a schema, no inference pass runs and all files are aligned by field name.
    ``multiline`` reads files holding one top-level array; otherwise JSON Lines.
    ``recursiveFileLookup`` keeps folder names such as ``type=arrival`` from being
    turned into partition columns that would replace the record's own field.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_control_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a headed CSV of date ranges; texts stay text unless ``infer`` is set."""
    return spark.read.csv(path, header=True, inferSchema=infer)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a conformance or standardized layer table stored as ``fmt``."""
    return spark.read.format(fmt).load(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Scan a curated Parquet table."""
    return spark.read.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              columns: list[str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a serving table over JDBC, optionally only some columns and in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Landed daily-weather JSON files, one envelope each, with the file whose route folder they lie in.

    Files are named ``{start}_{envelope_id}.json``; the whole folder is read in one scan.
    """
    payload = StructType([f for f in WEATHER_ENVELOPE.fields if f.name in ("fetched_at", "data")])
    full = F.col("_metadata.file_path")
    relative = F.regexp_extract(full, r"(raw/.*)$", 1)
    return read_json_dir(spark, path, payload, multiline=True).select(
        F.regexp_extract(full, r"_([0-9]+)\.json$", 1).try_cast("bigint").alias("envelope_id"),
        F.when(relative != "", relative).otherwise(full).alias("file_path"), "fetched_at", "data")


def read_landed_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Landed flight-record JSON files as the raw record table, with the file and request of each record.

    Files are read in one scan under the declared record schema. ``file_path`` comes
    from the scan's file metadata (the part after ``raw/``, or the whole path) and
    ``request_id`` from the file name ``{request_id}.json``.
    """
    records = read_json_dir(spark, path, FLIGHT_RECORD, multiline)
    full = F.col("_metadata.file_path")
    relative = F.regexp_extract(full, r"(raw/.*)$", 1)
    file_path = F.when(relative != "", relative).otherwise(full)
    request_id = F.regexp_extract(full, r"/([0-9]+)\.json$", 1).try_cast("bigint")
    return records.select(file_path.alias("file_path"), request_id.alias("request_id"),
                          *[F.col(f.name) for f in FLIGHT_RECORD.fields])
