"""One ingestion run: fetch boards, keep every answer as it came, validate what was kept, account for each request.

All tables of a run lie in partitions named after it. Attempts are stored with their bodies
in one write and never replaced. A run that was stopped is started again under the same
name: it asks only for boards and days that have no stored attempts yet. The validated
table and the quarantine follow from the stored bodies, so they are simply written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.attempts import ATTEMPT_SCHEMA, REQUEST_COLUMNS, Service, account_for_requests, fetch_attempts
from contrail.operators.common import null_safe_equal
from contrail.operators.responses import check_records, rejected_part, valid_part
from contrail.sources.sinks import table_exists

RESPONSE_SCHEMA = "response_id bigint, body string"


def read_attempts(spark: SparkSession, out_dir: str, run: str) -> DataFrame:
    """The stored attempts of a run, with the bodies they got."""
    path = f"{out_dir}/attempts/run={run}"
    return (spark.read.schema(ATTEMPT_SCHEMA).parquet(path) if table_exists(spark, path)
            else spark.createDataFrame([], ATTEMPT_SCHEMA))


def read_checked(spark: SparkSession, out_dir: str, run: str, valid: bool) -> DataFrame:
    """The validated records of a run (``valid``) or its quarantine."""
    schema = check_records(spark.createDataFrame([], RESPONSE_SCHEMA)).schema.add("valid", "boolean")
    table = spark.read.schema(schema).parquet(f"{out_dir}/checked/run={run}").where(F.col("valid") == valid)
    return valid_part(table) if valid else rejected_part(table)


def run_ingestion(requests: DataFrame, service: Service, out_dir: str, run: str, **fetching) -> DataFrame:
    """Fetch, store, validate and account for ``requests`` under ``out_dir``; returns one row per request.

    Equal requests are made once. ``fetching`` goes to ``fetch_attempts``: the number of
    attempts, the time-out, the waiting time and the tasks that fetch side by side.
    """
    spark = requests.sparkSession
    requests = requests.select(*REQUEST_COLUMNS).distinct()
    known = read_attempts(spark, out_dir, run).select(*REQUEST_COLUMNS).distinct()
    missing = requests.join(known, null_safe_equal(requests, known, REQUEST_COLUMNS), "left_anti")
    fetch_attempts(missing, service, **fetching).write.mode("append").parquet(f"{out_dir}/attempts/run={run}")

    stored = read_attempts(spark, out_dir, run)
    checked = check_records(stored.where("http_status = 200").select("response_id", "body"))
    (checked.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("valid").parquet(f"{out_dir}/checked/run={run}"))
    records = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked/run={run}")
    report = f"{out_dir}/requests/run={run}"
    account_for_requests(stored, records).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)
