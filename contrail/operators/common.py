"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unhinted, so the join falls back to a shuffled join (and AQE may still broadcast it
    if its measured size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(rows: DataFrame, lookup: DataFrame, key: Column, match: str, *more: Column, spread=(),
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join ``lookup`` where the text ``key`` equals its column ``match`` and the conditions ``more`` hold.

    ``lookup`` is stored first, so it runs only once, and broadcast if it is small. Beyond the
    bound both sides are shuffled, which would send all rows without a key to one task. So
    these get texts that match nothing, made from the ``spread`` columns.
    """
    checkpoint_root(rows.sparkSession)
    lookup = lookup.checkpoint()
    if lookup.limit(max_rows + 1).count() <= max_rows:
        lookup = F.broadcast(lookup)
    else:
        key = F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64(*spread).cast("string")))
    return rows.join(lookup, reduce(lambda a, b: a & b, more, key == F.col(match)), "left")


def null_safe_equal(left: DataFrame, right: DataFrame, keys, right_keys=None) -> Column:
    """Join condition equating ``keys`` of ``left`` with ``right_keys`` (default the same names), NULL equal to NULL.

    Spark plans such a condition as an equi-join on the keys, so it can still hash- or
    broadcast-join.
    """
    pairs = zip(keys, right_keys or keys)
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[r]) for k, r in pairs])


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows with no NULL (or NaN) in any column, or in the ``subset`` columns."""
    return df.dropna(subset=list(subset) if subset else None)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed (NULL equal to NULL); Spark de-duplicates map-side first."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys, order=None) -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the smallest ``order`` values, then the smallest row.

    ``order`` lists columns or expressions whose smallest values win (negate a number to
    prefer its largest). The survivor is chosen with a ``min_by`` aggregation, which
    Spark combines map-side, so a hot key costs one partial row per task; the choice is
    repeatable, unlike ``dropDuplicates``.
    """
    cols = list(df.columns)
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in (order or [])], *cols)
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), rank).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_batches(dfs) -> DataFrame:
    """UNION ALL of tables by column name; missing columns (nested fields too) become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(dfs))
