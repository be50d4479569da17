"""Keep the de-duplicated flight-event table current as raw board files keep landing.

The stream reads landed record files once each (the file source records every
processed file in its checkpoint), quarantines unusable records per micro-batch and
merges each batch into the partitioned flight-event table by the natural key with the
batch job's survivor rule. Late files simply bring better survivors or new keys; a
restart resumes from the checkpoint with no loss and no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import quality
from contrail.plans.conformance import (PARTITION_COLUMNS, conformance_schema, conformed_events, read_conformance,
                                        survivors)
from contrail.schemas import LANDED_FLIGHT_RECORD
from contrail.streaming.merge import merge_into_partitions, run_available, write_epoch


def start_flight_conformance(spark: SparkSession, landing_dir: str, requests: DataFrame, table_path: str,
                             quarantine_path: str, checkpoint_dir: str, files_per_batch: int | None = None,
                             available_now: bool = True):
    """Start the stream from ``landing_dir`` into the table at ``table_path``; returns the streaming query."""
    reader = spark.readStream.schema(LANDED_FLIGHT_RECORD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    schema = conformance_schema(spark)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        _, rejects = quality.quarantine_flight_records(batch)
        write_epoch(rejects, quarantine_path, epoch_id)
        events = conformed_events(batch, requests)
        merge_into_partitions(events, table_path, PARTITION_COLUMNS, survivors, schema, epoch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_flight_conformance(spark: SparkSession, landing_dir: str, requests: DataFrame, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process every landed file not yet processed and return the table's content."""
    table = f"{out_dir}/flight_events"
    run_available(lambda: start_flight_conformance(spark, landing_dir, requests, table, f"{out_dir}/quarantine",
                                                   f"{out_dir}/checkpoint", files_per_batch))
    return read_conformance(spark, table)
