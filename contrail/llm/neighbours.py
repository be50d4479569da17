"""Nearest vectors by inner product, found with randomly rotated one-bit codes.

Each vector is turned by one random rotation and kept as the signs of its coordinates,
with two numbers: its length and how well the signs point its way. From these the inner
product with a query is estimated together with an error bound. Only vectors whose upper
bound reaches the best ones found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

NEAREST = 20
# Width of the error bound in standard errors.
CONFIDENCE = 3.0
INDEX_ROWS = 4096
QUERY_ROWS = 512


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and ``embedding`` as doubles of the vectors that can be compared, and their dimension.

    Left out are vectors that are NULL, all zeros, hold NULL or non-finite components, or
    have another length than most.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    return rows.where(F.size("embedding") == size), size


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def in_blocks(vectors: DataFrame, size: int, rows: int, coded: bool) -> DataFrame:
    """One row for up to ``rows`` vectors: their ids and coordinates, and if ``coded`` signs, lengths and fits."""
    turn = rotation(size)

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                values = np.stack(part["embedding"].to_numpy())
                out = {"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [values.tobytes()]}
                if coded:
                    length = np.linalg.norm(values, axis=1)
                    turned = values @ turn / length[:, None]
                    fit = np.abs(turned).sum(1) / np.sqrt(size)
                    out |= {"signs": [np.packbits(turned > 0, axis=1).tobytes()], "lengths": [length.tobytes()],
                            "fits": [fit.tobytes()]}
                yield pd.DataFrame(out)

    extra = ", signs binary, lengths binary, fits binary" if coded else ""
    return vectors.mapInPandas(block, "ids binary, vectors binary" + extra)


def search_block(queries, query_ids, block: dict[str, np.ndarray], nearest: int, size: int):
    """Query number, vector id and exact inner product of each query's nearest vectors of one block."""
    signs = np.unpackbits(block["signs"].reshape(len(block["ids"]), -1), axis=1, count=size)
    scale = block["lengths"] / block["fits"]
    codes = ((signs * 2.0 - 1) * (scale / np.sqrt(size))[:, None]).astype(np.float32)
    margin = CONFIDENCE * np.sqrt(np.maximum(1 - block["fits"] ** 2, 0) / max(size - 1, 1)) * scale
    length = np.linalg.norm(queries, axis=1)
    # Estimates are for queries of length one, so that one margin for each vector serves all queries.
    estimates = (queries @ rotation(size) / length[:, None]).astype(np.float32) @ codes.T
    margin = (margin + 1e-5 * scale).astype(np.float32)
    count = min(nearest + 1, len(block["ids"]))
    which, ids, scores = [], [], []
    for number, (query, own) in enumerate(zip(queries, query_ids)):
        # The likeliest vectors are compared first; the worst of them is the mark that other upper bounds must reach.
        likely = np.argpartition(estimates[number], -count)[-count:]
        likely = likely[block["ids"][likely] != own]
        mark = (block["vectors"][likely] @ query).min() / length[number] if len(likely) >= nearest else -np.inf
        found = np.flatnonzero(estimates[number] + margin >= mark)
        found = found[block["ids"][found] != own]
        if len(found) > nearest:
            rough = block["vectors"][found] @ query
            found = found[rough >= np.partition(rough, -nearest)[-nearest] - 1e-9 * scale[found] * length[number]]
        # A matrix product may round equal vectors differently; these sums do not, so ties stay ties.
        exact = (block["vectors"][found] * query).sum(1)
        best = np.lexsort((block["ids"][found], -exact))[:nearest]
        which.append(np.full(len(best), number))
        ids.append(block["ids"][found[best]])
        scores.append(exact[best])
    return np.concatenate(which), np.concatenate(ids), np.concatenate(scores)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` by inner product for every row of ``queries``, but for its own id.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the exact ``score``; ties go to the smaller id. Of queries that share an
    id the one with the smallest coordinates is asked. Blocks of queries meet blocks of
    vectors, so no task holds more than two blocks at a time.
    """
    checkpoint_root(vectors.sparkSession)
    vectors, size = usable(vectors)
    queries = (usable(queries)[0].where(F.size("embedding") == size)
               .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    index = in_blocks(vectors, size, INDEX_ROWS, True).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = (index.agg(F.max("part")).first()[0] or 0) + 1
    asked = (in_blocks(queries, size, QUERY_ROWS, False).select(F.col("ids").alias("query_ids"),
                                                               F.col("vectors").alias("query_vectors"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                block = {"ids": np.frombuffer(row["ids"], np.int64), "signs": np.frombuffer(row["signs"], np.uint8),
                         "lengths": np.frombuffer(row["lengths"]), "fits": np.frombuffer(row["fits"]),
                         "vectors": np.frombuffer(row["vectors"]).reshape(-1, size)}
                ids = np.frombuffer(row["query_ids"], np.int64)
                which, found, scores = search_block(np.frombuffer(row["query_vectors"]).reshape(-1, size), ids, block,
                                                    nearest, size)
                yield pd.DataFrame({"query_id": ids[which], "vec_id": found, "score": scores})

    found = asked.join(index, "part").drop("part").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors)
