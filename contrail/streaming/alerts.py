"""Alert on airport-hours where adverse weather coincides with several delayed departures.

One stream reads both flight records and weather observations as they land. It maintains a
table with one row per airport and hour: the departures delayed so far and the observation
that counts. A batch reads and rewrites only the airport-days that it touches, and the
alerts of just these days follow from the merged rows. So each alert appears once, late
flights raise counts, a weather correction can withdraw an alert, and the cost follows the
batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import floor_to_hour
from contrail.functions.weather import is_adverse
from contrail.operators.enrich import ALERT_COLUMNS, MIN_DELAYED, delayed_departures
from contrail.operators.weather import hourly_candidates
from contrail.schemas import HOURLY_OBSERVATION, LANDED_FLIGHT_RECORD
from contrail.sources.sinks import write_partitioned
from contrail.streaming.merge import merge_into_partitions, run_available

PARTITION_COLUMNS = ["airport_code", "day"]
HOURS_SCHEMA = ("hour_start timestamp_ntz, delayed bigint, observation struct<observed_at: timestamp_ntz, "
                "ingested_at: timestamp_ntz, obs_id: bigint, condition: string>, airport_code string, day date")
ALERTS_SCHEMA = ("hour_start timestamp_ntz, weather_condition string, delayed_departures bigint, "
                 "airport_code string, day date")


class AlertPaths:
    """Folders of the alert job under one root."""

    def __init__(self, root: str):
        self.hours = f"{root}/airport_hours"
        self.alerts = f"{root}/alerts"
        self.checkpoint = f"{root}/checkpoint"


def hour_rows(records: DataFrame, observations: DataFrame) -> DataFrame:
    """Delayed departures and weather observations as rows of one shape, each with its airport and hour."""
    flights = delayed_departures(records).where("airport_code != ''").select(
        "airport_code", "hour_start", F.lit(1).cast("long").alias("delayed"))
    weather = hourly_candidates(observations, ()).where(F.col("observed_at").isNotNull()).select(
        "airport_code", floor_to_hour("observed_at").alias("hour_start"), F.lit(0).cast("long").alias("delayed"),
        F.struct("observed_at", "ingested_at", "obs_id", "condition").alias("observation"))
    return flights.unionByName(weather, allowMissingColumns=True).withColumn("day", F.to_date("hour_start"))


def reduce_hours(rows: DataFrame) -> DataFrame:
    """One row per airport and hour: delayed departures added up, and the observation that comes last."""
    return rows.groupBy("airport_code", "day", "hour_start").agg(
        F.sum("delayed").alias("delayed"), F.max("observation").alias("observation"))


def alerts_of_days(hours: DataFrame, minimum: int = MIN_DELAYED) -> DataFrame:
    """The alerts of whole airport-days, and a row without an hour for every day that may have none.

    That row makes sure that a day whose last alert is withdrawn is overwritten too.
    """
    alert = F.when(is_adverse("observation.condition") & (F.col("delayed") >= minimum), F.struct(
        "hour_start", F.col("observation.condition").alias("weather_condition"),
        F.col("delayed").alias("delayed_departures")))
    return hours.select(*PARTITION_COLUMNS, alert.alias("alert")).distinct().select("alert.*", *PARTITION_COLUMNS)


def start_delay_alerts(spark: SparkSession, flight_landing: str, weather_landing: str, paths: AlertPaths,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that keeps the alert table current from both landing folders."""
    def landed(schema, folder: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        hours = merge_into_partitions(batch, paths.hours, PARTITION_COLUMNS, reduce_hours, HOURS_SCHEMA, epoch_id)
        write_partitioned(alerts_of_days(hours), paths.alerts, PARTITION_COLUMNS)

    rows = hour_rows(landed(LANDED_FLIGHT_RECORD, flight_landing), landed(HOURLY_OBSERVATION, weather_landing))
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, paths: AlertPaths) -> DataFrame:
    """The alerts that stand after all batches so far."""
    stored = spark.read.schema(ALERTS_SCHEMA).parquet(paths.alerts)
    return stored.where(F.col("hour_start").isNotNull()).select(*ALERT_COLUMNS)


def run_weather_delay_alerts(spark: SparkSession, flight_landing: str, weather_landing: str, out_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Process all landed files not yet processed and return the alerts."""
    paths = AlertPaths(out_dir)
    run_available(lambda: start_delay_alerts(spark, flight_landing, weather_landing, paths, files_per_batch))
    return read_alerts(spark, paths)
