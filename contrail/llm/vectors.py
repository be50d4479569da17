"""Sums of per-partition vectors, for statistics of a fixed size that cover a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Partitions whose vectors are added up in one task.
FAN_IN = 16


def sum_vectors(vectors: DataFrame) -> np.ndarray | None:
    """The sum of the ``vector`` column (doubles as binary); None without rows.

    Vectors are added up on the executors first, so the driver gets few of them however
    many partitions there are.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for vector in batch["vector"]:
                values = np.frombuffer(vector, np.float64)
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pd.DataFrame({"vector": [total.tobytes()]})

    tasks = vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.repartition(tasks).mapInPandas(add, "vector binary")
    # At most FAN_IN vectors are left. Collecting them lets their tasks run side by side.
    found = [np.frombuffer(row["vector"], np.float64) for row in vectors.collect()]
    return np.sum(found, axis=0) if found else None


def sum_over_partitions(rows: DataFrame, count: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray | None:
    """The sum of ``count``, which turns a partition's batches into one vector, over all partitions of ``rows``."""
    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"vector": [np.asarray(count(batches), np.float64).tobytes()]})

    return sum_vectors(rows.mapInPandas(local, "vector binary"))
