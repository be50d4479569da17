"""Load the flight-event table one ingestion month at a time, and report what each load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.common import bounded_broadcast
from contrail.operators.flights import FLIGHT_EVENT_COLUMNS, flight_events
from contrail.operators.quality import EVENT_KEY
from contrail.plans.conformance import PARTITION_COLUMNS, conformance_schema, survivors, with_partitions
from contrail.session import work_dir
from contrail.sources.tables import read_table
from contrail.sources.versions import merge_version, version_sides, versions

# Sorts after all months.
NOT_LOGGED = "not-logged"


def load_by_month(records: DataFrame, requests: DataFrame, out_dir: str) -> str:
    """Merge ``records`` by the month in which they were requested, each month as a version; returns the table's path.

    Records of unknown requests come last. Months that are already complete are skipped, so
    a stopped run can be repeated.
    """
    spark, table = records.sparkSession, f"{out_dir}/flight_events"
    log = requests.select("request_id", F.lower("airport").alias("board_airport"), "requested_at")
    events = flight_events(records, keep=("file_path", "request_id")).join(bounded_broadcast(log), "request_id", "left")
    schema, month = conformance_schema(spark), F.date_format("requested_at", "yyyy-MM")
    # All records are parsed and dealt to their months once, instead of being read again for each.
    staged = with_partitions(events).select(*schema.names, F.coalesce(month, F.lit(NOT_LOGGED)).alias("load"))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("load").parquet(f"{out_dir}/by_month")
    staged = spark.read.schema(staged.schema).parquet(f"{out_dir}/by_month")
    # Months without an event still are loads.
    months = records.select("request_id").distinct().join(bounded_broadcast(log), "request_id", "left").select(
        F.coalesce(month, F.lit(NOT_LOGGED)).alias("load")).distinct().orderBy("load").collect()
    for row in months:
        merge_version(staged.where(F.col("load") == row["load"]).drop("load"), table, PARTITION_COLUMNS, survivors, schema,
                      row["load"])
    return table


def version_changes(spark: SparkSession, table: str) -> DataFrame:
    """``load``, ``added_rows`` and ``changed_rows`` of every version, against the one before.

    Only partitions that a version wrote are compared. A row is changed when its key was
    there before with another value in any other event column.
    """
    loads = spark.createDataFrame([(version.load,) for version in versions(spark, table)], "load string")
    if loads.isEmpty():
        return loads.select("load", F.lit(0).cast("long").alias("added_rows"), F.lit(0).cast("long").alias("changed_rows"))
    event = F.struct(*FLIGHT_EVENT_COLUMNS)
    # A row carries its event once, on the side that it belongs to.
    keys = version_sides(spark, table, conformance_schema(spark), PARTITION_COLUMNS).groupBy("load", *EVENT_KEY).agg(
        F.min("new").alias("added"), F.max("new").alias("kept"),
        F.min(F.when(~F.col("new"), event)).alias("before"), F.min(F.when(F.col("new"), event)).alias("after"))
    changed = ~F.col("added") & F.col("kept") & ~F.col("before").eqNullSafe(F.col("after"))
    changes = keys.groupBy("load").agg(F.count_if("added").alias("added_rows"), F.count_if(changed).alias("changed_rows"))
    # Loads without an event have no partitions.
    return loads.join(F.broadcast(changes), "load", "left").fillna(0)


def flight_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all flight records month by month and return, for every load, the table's rows and what was added or changed."""
    table = load_by_month(read_table(spark, base_dir, "flight_records"), read_table(spark, base_dir, "request_log"),
                          work_dir(spark, "monthly_loads"))
    changes = version_changes(spark, table)
    # Keys never vanish, so a version has all rows that were added up to it; there is one row per load here.
    rows = changes.withColumn("table_rows", F.sum("added_rows").over(Window.orderBy("load")))
    return rows.select(F.to_date(F.when(F.col("load") != NOT_LOGGED, F.concat("load", F.lit("-01")))).alias("load_month"),
                       "table_rows", "added_rows", "changed_rows")
