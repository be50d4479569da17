"""Running totals over a whole table without bringing a key's rows into one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contrail.session import checkpoint_root


def running_totals(rows: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` that come before in ``order``.

    Rows are range-partitioned by key and order, so a key with many rows spans several
    partitions. Only one total per partition goes through the driver: what the partition's
    first key has gathered in earlier ones. ``key`` must not be NULL and ``value`` is whole.
    """
    checkpoint_root(rows.sparkSession)
    placed = (rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    totals = placed.groupBy("_part", key).agg(F.sum(value).alias("_total"))
    ends = (totals.groupBy("_part").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                        F.max_by("_total", key).alias("total")).orderBy("_part").collect())
    carried, last, tail = {}, None, 0
    for part in ends:
        carried[part["_part"]] = tail if part["first"] == last else 0
        tail = part["total"] + (carried[part["_part"]] if part["first"] == part["last"] else 0)
        last = part["last"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = (batch[name].to_numpy(zero_copy_only=False) for name in (key, value))
            if current is None:
                current, total = keys[0], carried[batch["_part"][0].as_py()]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            lengths = np.diff(np.append(starts, len(keys)))
            values = values.astype(np.int64)
            before = np.cumsum(values) - values
            before -= np.repeat(before[starts], lengths)
            if keys[0] == current:
                before[:lengths[0]] += total
            current, total = keys[-1], int(before[-1] + values[-1])
            # Other columns pass through as they are; pandas would round large ids next to NULL.
            yield batch.drop_columns(["_part"]).append_column(out, pa.array(before))

    schema = StructType([f for f in placed.schema.fields if f.name != "_part"] + [StructField(out, LongType())])
    return placed.mapInArrow(add, schema)
