"""Validate raw response bodies as they land, restart-safe.

Every micro-batch writes its checked records under a folder of its own epoch,
replacing an earlier attempt of the same epoch. The file source assigns each
landed file to exactly one epoch in its checkpoint, so however often the job stops
and restarts, every response contributes exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.responses import check_records, rejected_part, valid_part
from contrail.streaming.merge import run_available

RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def start_response_validation(spark: SparkSession, landing_dir: str, checked_path: str, checkpoint_dir: str,
                              files_per_batch: int | None = None, available_now: bool = True):
    """Start validating response files landing in ``landing_dir``; returns the streaming query.

    Each micro-batch is checked once and written under its epoch, partitioned by
    validity: the ``valid=true`` partitions form the validated table and the
    ``valid=false`` partitions the quarantine.
    """
    reader = spark.readStream.schema(RESPONSE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def validate(batch: DataFrame, epoch_id: int) -> None:
        checked = check_records(batch).withColumn("valid", F.col("reason").isNull())
        (checked.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "valid").parquet(checked_path))

    writer = stream.writeStream.foreachBatch(validate).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_checked(spark: SparkSession, checked_path: str, valid: bool) -> DataFrame:
    """The validated table (``valid``) or the quarantine of a validation run."""
    schema = (check_records(spark.createDataFrame([], RESPONSE)).schema
              .add("epoch", T.IntegerType()).add("valid", T.BooleanType()))
    table = spark.read.schema(schema).parquet(checked_path).where(F.col("valid") == valid)
    return valid_part(table) if valid else rejected_part(table)


def run_response_validation(spark: SparkSession, landing_dir: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Validate every landed response file not yet processed; returns the validated table's content."""
    checked = f"{out_dir}/checked"
    run_available(lambda: start_response_validation(spark, landing_dir, checked, f"{out_dir}/checkpoint",
                                                    files_per_batch))
    return read_checked(spark, checked, True)
