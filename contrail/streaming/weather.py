"""Maintain the airport-hour weather table from a stream of observations.

Each micro-batch is merged into the table partitioned by airport and date with the
batch job's winner rule. The stored rows keep the ranking columns (``ingested_at``,
``obs_id``), so a correction or a late observation replaces the hour's winner when
the rule prefers it, and repeated observations change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.weather import WEATHER_HOURLY_COLUMNS, hourly_candidates, reduce_hourly
from contrail.schemas import HOURLY_OBSERVATION
from contrail.streaming.merge import merge_into_partitions, run_available

PARTITION_COLUMNS = ["airport_code", "obs_date"]


def stored_schema(spark: SparkSession):
    """Schema of the stored table: the hourly columns plus the ranking columns."""
    return reduce_hourly(hourly_candidates(spark.createDataFrame([], HOURLY_OBSERVATION))).schema


def start_weather_hourly(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream of observation files from ``landing_dir`` into the table at ``table_path``."""
    reader = spark.readStream.schema(HOURLY_OBSERVATION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    schema = stored_schema(spark)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_into_partitions(reduce_hourly(hourly_candidates(batch)), table_path, PARTITION_COLUMNS,
                              reduce_hourly, schema, epoch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weather_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table in its published columns."""
    return spark.read.schema(stored_schema(spark)).parquet(table_path).select(*WEATHER_HOURLY_COLUMNS)


def run_weather_hourly(spark: SparkSession, landing_dir: str, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process every observation file not yet processed and return the table's content."""
    table = f"{out_dir}/weather_hourly"
    run_available(lambda: start_weather_hourly(spark, landing_dir, table, f"{out_dir}/checkpoint", files_per_batch))
    return read_weather_hourly(spark, table)
