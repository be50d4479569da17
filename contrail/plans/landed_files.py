"""Load folders of landed files, daily weather and flight boards, into tables that a re-run replaces.

Files are read in one scan under an explicit schema. What does not fit it is logged with
its file and a reason, and the load goes on. Tables for other jobs are kept in versions, so
a load that stops leaves the last complete one in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.envelopes import check_envelopes
from contrail.operators.quality import null_profile
from contrail.operators.responses import VALID_COLUMNS, check_records
from contrail.operators.weather import route_from_path, weather_daily
from contrail.session import checkpoint_root
from contrail.sources.files import list_files, read_text_files
from contrail.sources.sinks import replace_partitioned
from contrail.sources.versions import read_version, write_version

# Folder of files that lie outside the folder of a route.
NO_ROUTE = "none"


def with_route(rows: DataFrame) -> DataFrame:
    """Add ``route_folder``, the route by which tables are partitioned."""
    return rows.withColumn("route_folder", F.coalesce(F.nullif(route_from_path(F.col("file_path")), F.lit("")), F.lit(NO_ROUTE)))


def load_weather_files(spark, folder: str, out_dir: str) -> DataFrame:
    """Load the daily-weather files under ``folder``, one JSON object per line; returns the standardized rows.

    Under ``out_dir``, ``conformance`` holds the merged envelopes of each route, ``standardized``
    one row per observation, ``curated`` a plain Parquet folder per route, and ``rejects`` the
    lines that were left out. All are replaced, so routes whose files are gone disappear.
    """
    checkpoint_root(spark)
    checked = check_envelopes(read_text_files(spark, folder)).withColumn(
        "file_path", F.regexp_extract(F.concat(F.lit(f"{folder}/"), "file_path"), r"(raw/weather/.*)\z", 1)).checkpoint()
    checked.where("reason is not null").select("file_path", "reason", "raw").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    envelopes = checked.where("reason is null").select("file_path", "data")
    write_version(with_route(envelopes), f"{out_dir}/conformance", ["route_folder"], whole=True)
    daily = with_route(weather_daily(envelopes, ["file_path"]))
    write_version(daily, f"{out_dir}/standardized", ["route_folder"], whole=True)
    stored = read_version(spark, f"{out_dir}/standardized", daily.schema, ["route_folder"])
    replace_partitioned(stored.drop("file_path", "route"), f"{out_dir}/curated", ["route_folder"])
    return stored.drop("route_folder")


@dataclass
class FlightFilesLoad:
    """What a load of flight files leaves: counts per file, the merged records, and checks of them."""
    files: DataFrame
    records: DataFrame
    reconciliation: DataFrame
    null_profile: DataFrame


def load_flight_files(spark, folder: str, out_dir: str) -> FlightFilesLoad:
    """Load the flight-board files under ``folder`` into one merged table, with the counts of every file.

    A file holds one JSON array of records or one record per line. Empty files, which no scan
    returns, are found by listing the folder. Under ``out_dir``, ``records`` is the merged
    table, ``rejects`` the log of what was left out, and ``files`` the counts.
    """
    checkpoint_root(spark)
    listed = list_files(spark, folder).checkpoint()
    bodies = read_text_files(spark, folder, whole=True).where("text != ''").unionAll(
        listed.where("bytes = 0").select("file_path", F.lit("")))
    # The schema checks name a body by its response; here that is the file.
    checked = check_records(bodies.toDF("response_id", "body")).withColumnRenamed("response_id", "file_path").checkpoint()
    rejected = checked.where("reason is not null").select("file_path", "record_index", "reason", "raw")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    valid = checked.where("reason is null").select("file_path", *VALID_COLUMNS[1:])
    write_version(valid, f"{out_dir}/records", ["type"], whole=True)
    records = read_version(spark, f"{out_dir}/records", valid.schema, ["type"])

    counts = checked.groupBy("file_path").agg(F.count_if(F.col("reason").isNull()).alias("valid_records"),
                                              F.count("reason").alias("rejected_records"))
    files = listed.join(counts, "file_path", "left").select(
        F.substring_index("file_path", "/", -1).alias("file_name"), "bytes",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("valid_records", "rejected_records")], "file_path")
    files.write.mode("overwrite").parquet(f"{out_dir}/files")
    files = spark.read.schema(files.schema).parquet(f"{out_dir}/files")
    expected = files.agg(F.coalesce(F.sum("valid_records"), F.lit(0)).alias("expected_rows"))
    actual = records.agg(F.count(F.lit(1)).alias("actual_rows"))
    both = expected.join(actual).withColumn("matches", F.col("expected_rows") == F.col("actual_rows"))
    tables = {"reconciliation": both, "null_profile": null_profile(records)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return FlightFilesLoad(files, records, *(spark.read.parquet(f"{out_dir}/{name}") for name in tables))
