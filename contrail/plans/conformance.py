"""The de-duplicated flight-event table of the conformance layer, and its incremental refresh.

The table is partitioned by airport and month of the departure date, in columns of their
own that are never NULL or empty. A flight key (direction, number, departure date,
airport) always falls in one partition, so newly landed records are merged into the
stored survivors of exactly the partitions that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import month_text
from contrail.operators import flights, quality
from contrail.plans.sql_fragments import FLIGHT_EVENTS_SQL
from contrail.schemas import LANDED_FLIGHT_RECORD
from contrail.session import checkpoint_root, work_dir
from contrail.sources.tables import read_table
from contrail.sources.versions import has_versions, merge_version, read_version, write_version

PARTITION_COLUMNS = ["airport_folder", "departure_month"]
# Partition of events without an airport code or departure date.
NO_VALUE = "none"
PROVENANCE_COLUMNS = ("file_path", "request_id", "board_airport", "requested_at")


def with_partitions(events: DataFrame) -> DataFrame:
    """Add the partition columns; missing and blank airport codes share one partition and keep their own value."""
    code = F.trim("airport_code")
    return events.withColumns({
        "airport_folder": F.when(code != "", code).otherwise(NO_VALUE),
        "departure_month": F.coalesce(month_text(F.col("departure_date")), F.lit(NO_VALUE))})


def survivors(rows: DataFrame) -> DataFrame:
    """One row per flight key by the survivor rule, over rows already in the table's columns."""
    return with_partitions(quality.dedupe_flights(rows.select(*flights.FLIGHT_EVENT_COLUMNS, *PROVENANCE_COLUMNS)))


def conformed_events(records: DataFrame, requests: DataFrame) -> DataFrame:
    """De-duplicated flight events, each carrying the provenance of its surviving record.

    The landed file and request id follow the event columns in the survivor key, so
    they only break ties between records whose event columns are all equal. The board
    airport and request time depend on the request id alone, so they are joined to the
    survivors only, after de-duplication has shrunk the table.
    """
    events = flights.flight_events(records, keep=("file_path", "request_id"))
    best = quality.dedupe_flights(events.select(*flights.FLIGHT_EVENT_COLUMNS, "file_path", "request_id"))
    req = requests.select(F.col("request_id").alias("_rid"), F.lower(F.col("airport")).alias("board_airport"),
                          "requested_at")
    tagged = best.join(req, best["request_id"] == req["_rid"], "left").drop("_rid")
    return with_partitions(tagged.select(*flights.FLIGHT_EVENT_COLUMNS, *PROVENANCE_COLUMNS))


def build_flight_conformance(records: DataFrame, requests: DataFrame, out_dir: str) -> dict:
    """Quarantine unusable records, then write the flight-event table under ``out_dir`` as a whole new version."""
    paths = {"table": f"{out_dir}/flight_events", "quarantine": f"{out_dir}/quarantine"}
    _, rejects = quality.quarantine_flight_records(records)
    rejects.write.mode("overwrite").parquet(paths["quarantine"])
    write_version(conformed_events(records, requests), paths["table"], PARTITION_COLUMNS, whole=True)
    return paths


def conformance_schema(spark: SparkSession):
    """Schema of the stored table, so partition values are read back with their declared types."""
    records = spark.createDataFrame([], LANDED_FLIGHT_RECORD)
    requests = spark.createDataFrame([], "request_id bigint, airport string, requested_at timestamp_ntz")
    return conformed_events(records, requests).schema


def read_conformance(spark: SparkSession, path: str) -> DataFrame:
    """The flight-event table in its event columns: its newest version, or the plain table that a stream maintains."""
    schema = conformance_schema(spark)
    table = (read_version(spark, path, schema, PARTITION_COLUMNS) if has_versions(spark, path)
             else spark.read.schema(schema).parquet(path))
    return table.select(*flights.FLIGHT_EVENT_COLUMNS)


def flight_conformance_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the de-duplicated, partitioned flight-event table and return its content."""
    paths = build_flight_conformance(read_table(spark, base_dir, "flight_records"),
                                     read_table(spark, base_dir, "request_log"), work_dir(spark, "conformance"))
    return read_conformance(spark, paths["table"])


_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in flights.FLIGHT_EVENT_COLUMNS if c != "actual_time")

FLIGHT_CONFORMANCE_BUILD_SQL = f"""
SELECT {", ".join(flights.FLIGHT_EVENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY direction, flight_iata, departure_date, airport_code
                               ORDER BY actual_time DESC NULLS LAST, {_ORDER}) AS rn
  FROM ({FLIGHT_EVENTS_SQL}))
WHERE rn = 1
"""


def refresh_partitions(new_records: DataFrame, requests: DataFrame, table_path: str, load: str | None = None) -> None:
    """Merge newly landed records into the stored table as a new version, reading only the partitions that they touch.

    The survivor rule gives the same winner however the records are split, so the table
    ends as a full build over all records would leave it. A ``load`` with a name is merged once.
    """
    checkpoint_root(new_records.sparkSession)
    merge_version(conformed_events(new_records, requests).checkpoint(), table_path, PARTITION_COLUMNS, survivors,
                  conformance_schema(new_records.sparkSession), load)
