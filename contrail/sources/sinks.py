"""Writers for the pipeline's layers, curated exports and serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a layer table. Parquet overwrite is not atomic; a transactional format is safer."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write a table partitioned by ``by``, replacing only the partitions present in ``df``.

    Rows are clustered by the partition columns with a ``rebalance`` hint, so each
    task writes few files per partition while AQE splits an oversized (skewed)
    partition over several tasks and merges small ones. Dynamic overwrite leaves
    other partitions untouched.
    """
    (df.hint("rebalance", *by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path))


def replace_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace a whole partitioned table (static overwrite), clustering rows as :func:`write_partitioned`."""
    (df.hint("rebalance", *by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by).save(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when something has been written at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def export_parquet(df: DataFrame, path: str, files: int | None = 1, mode: str = "overwrite") -> int:
    """Compact a table into ``files`` Parquet files (one by default) and return the rows written.

    The count is read back from the written files (Parquet keeps row counts in its
    footers), which also checks the export. ``files=None`` keeps Spark's own file
    layout, the right choice for large tables.
    """
    out = df.repartition(files) if files is not None else df
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Append rows to a serving table over JDBC, in batches and bounded parallel connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def promote_tables(spark, src_dir: str, dst_dir: str, names, transform=None, src_fmt: str = "parquet",
                   files: int | None = 1) -> dict:
    """Copy each named table of one layer to the next under the same name, optionally transformed.

    ``transform`` maps a table name and its DataFrame to the DataFrame to write (for
    example casting text dates). Returns the rows written per table.
    """
    written = {}
    for name in names:
        df = spark.read.format(src_fmt).load(f"{src_dir}/{name}")
        if transform is not None:
            df = transform(name, df)
        written[name] = export_parquet(df, f"{dst_dir}/{name}", files=files)
    return written


def publish(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a result table (replacing it, or appending with ``mode="append"``) and return it as stored.

    Reading the stored table back cuts the lineage: later readers never recompute the job.
    With ``partition_by``, partitions present in ``df`` are replaced and others are kept.
    """
    if partition_by:
        if mode == "overwrite":
            write_partitioned(df, path, list(partition_by))
        else:
            df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
