"""Spark session and shared-storage helpers.

Jobs that write intermediate or published tables place them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder, so their output survives the loss of any executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "contrail", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC session zone, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    # On the default file system, which all executors of a cluster share.
    sc.setCheckpointDir("/tmp/contrail-checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/contrail/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
