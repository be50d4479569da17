"""Joining texts that share most of their word n-grams, with adaptive prefixes.

A document is the set of its word n-grams ("shingles"). In a common order, rare shingles
first, two similar sets must share some of their first ones, so only documents that meet
there are compared. Each document picks how many shared shingles it asks for: a longer
prefix, which costs more to scan, in return for fewer candidates to verify.

Documents with equal sets are one node from the start. Large groups of near copies would
still give every pair of their members as candidates. So each shingle first offers its
members one partner only, the one with the fewest rare shingles, and what these verified
links connect is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.text import ngram_hashes, word_hashes, words
from contrail.llm.vectors import sum_vectors
from contrail.operators.common import bounded_broadcast
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Buckets in which shingles are counted to find the frequent ones.
BUCKETS = 1 << 18
MOST_SHARED = 4
# Cost of verifying a candidate, in entries of the shingle index that could be read instead.
VERIFY_COST = 20.0
# Parts into which the members of a frequent shingle are dealt.
SALTS = 64


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A to Z in lower case; a shorter text is one run."""
    hashes = word_hashes(words(text, lower=True))
    return np.unique(ngram_hashes(hashes, min(size, max(len(hashes), 1))))


def set_hash(values: np.ndarray) -> int:
    """One signed 64-bit hash for a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())).view(np.int64))


def node_of(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The hash of a text's shingle set, by which ``similar_groups`` names it."""
    @F.pandas_udf("long")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([set_hash(shingles(text, size)) for text in texts], dtype="int64")

    return read(text)


def bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def describe(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``node`` (hash of the shingle set) and ``n_shingles`` of every text, and bucketed shingle counts."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            out = []
            for start in range(0, len(batch), 500):
                sets = [shingles(text, size) for text in batch["text"].iloc[start:start + 500]]
                total += np.bincount(bucket(np.concatenate(sets)), minlength=BUCKETS)
                out += [(set_hash(values), len(values)) for values in sets]
            yield pd.DataFrame(out, columns=["node", "n_shingles"]).assign(doc_id=batch["doc_id"].array, vector=None)
        yield pd.DataFrame({"node": [0], "n_shingles": [0], "doc_id": [None], "vector": [total.tobytes()]})

    # Ids travel as text: pandas would round large numbers in a column that also holds NULL.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        read, "doc_id string, node long, n_shingles long, vector binary")
    found = found.withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    counts = sum_vectors(found.where("vector is not null").select("vector"))
    return found.where("vector is null").drop("vector"), np.zeros(BUCKETS) if counts is None else counts


def prefix_length(n: int, percent: int, shared: int) -> int:
    """How many first shingles of ``n`` hold ``shared`` common ones with every set that is similar enough."""
    return n - -(-percent * n // 100) + shared


def choose_shared(frequency: np.ndarray, percent: int) -> int:
    """The number of shared shingles to ask for that costs least, given the frequencies in prefix order.

    Partners have about the same size, and with those only the first part of a prefix counts.
    """
    n = len(frequency)
    totals, costs = np.cumsum(frequency), {}
    for shared in range(1, min(MOST_SHARED, -(-percent * n // 100)) + 1):
        met = totals[min(n, n - -(-2 * percent * n // (100 + percent)) + shared) - 1]
        costs[shared] = met + VERIFY_COST * met / shared ** 2
    return min(costs, key=costs.get)


def prefixes(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``node``, ``n``, ``shared`` and the prefix of every distinct set as ``shingle`` and ``hot`` arrays."""
    usual = counts.mean()
    excess = np.maximum(counts - usual, 1.0)
    frequent = counts > 2 * usual + 100

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            out = []
            for text in batch["text"]:
                values = shingles(text, size)
                node = set_hash(values)
                if not len(values) or node in seen:
                    continue
                seen.add(node)
                at = bucket(values)
                order = np.lexsort((values, counts[at]))
                shared = choose_shared(excess[at[order]], percent)
                first = order[:prefix_length(len(values), percent, shared)]
                out.append((node, len(values), shared, values[first].view(np.int64), frequent[at[first]]))
            yield pd.DataFrame(out, columns=["node", "n", "shared", "shingle", "hot"])

    rows = docs.select("text").mapInPandas(
        read, "node long, n int, shared int, shingle array<long>, hot array<boolean>")
    return rows.dropDuplicates(["node"])


def overlap_needed(a: Column, b: Column, percent: int) -> Column:
    """The least number of common shingles that makes sets of these sizes similar."""
    return F.ceil(percent * (a + b) / (100 + percent))


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether a common shingle, at its places in two prefixes, can be among the first that similar sets share."""
    col = lambda side, name: F.col(f"{side}.{name}")
    more = F.least(col(a, "shared"), col(b, "shared")) - 1
    needed = overlap_needed(col(a, "n"), col(b, "n"), percent)
    return ((100 * F.least(col(a, "n"), col(b, "n")) >= percent * F.greatest(col(a, "n"), col(b, "n")))
            & (col(a, "place") <= col(a, "n") - needed + more) & (col(b, "place") <= col(b, "n") - needed + more))


def verified(pairs: DataFrame, docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough, compared in full."""
    pairs = pairs.checkpoint()
    nodes = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    wanted = (described.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node")
              .select("doc_id", "node").checkpoint())

    @F.pandas_udf("array<long>")
    def read(texts: pd.Series, owners: pd.Series) -> pd.Series:
        """Sets of the texts; NULL for another text that has the same id."""
        found = (shingles(text, size) for text in texts)
        return pd.Series([values.view(np.int64) if set_hash(values) == node else None
                          for values, node in zip(found, owners)], dtype=object)

    sets = docs.join(bounded_broadcast(wanted), "doc_id").select("node", read("text", "node").alias("set"))
    nameless = wanted.where("doc_id is null").select("node")
    if not nameless.isEmpty():
        # Texts that no id leads to are found by their own hash.
        found = docs.where("doc_id is null").select("text", node_of(F.col("text"), size).alias("node"))
        found = found.join(bounded_broadcast(nameless), "node").groupBy("node").agg(F.min("text").alias("text"))
        sets = sets.unionAll(found.select("node", read("text", "node").alias("set")))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common >= overlap_needed(F.size("set_a"), F.size("set_b"), percent)).select("a", "b").checkpoint()


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``node``, ``n_shingles``, ``component`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when they share at least ``percent`` of all their distinct
    runs of ``size`` words. ``node`` is the hash of a text's runs and ``component`` names the
    group that links lead to; both tell rows apart that share an id or have none.
    ``component_id`` is the smallest id of the group. A text without words is linked with
    nothing and has no ``component``; repeated rows are linked with each other.
    """
    checkpoint_root(docs.sparkSession)
    described, counts = describe(docs, size)
    index = (prefixes(docs, counts, size, percent)
             .select("node", "n", "shared", F.posexplode(F.arrays_zip("shingle", "hot")).alias("place", "entry"))
             .select("node", "n", "shared", "place", "entry.shingle", "entry.hot",
                     F.when(F.col("entry.hot"), F.pmod("node", F.lit(SALTS))).otherwise(0).alias("salt")))
    # One partner for each member of a shingle: the set with the fewest rare shingles before it.
    central = Window.partitionBy("shingle", "salt").orderBy("place", "node")
    member = F.struct("node", "n", "shared", "place")
    whole = central.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = (index.withColumn("hub", F.first(member).over(whole)).withColumn("members", F.count("*").over(whole))
             .where("members > 1 or hot").drop("members").checkpoint())
    # The members of a frequent shingle were dealt out; they all get the most central partner of any part.
    top = (index.where("hot and node = hub.node").groupBy("shingle")
           .agg(F.min_by("hub", F.struct("place", "node")).alias("top")).checkpoint())
    offers = index.join(bounded_broadcast(top), "shingle", "left").select(
        member.alias("x"), F.coalesce("top", "hub").alias("y"))
    offers = offers.where((F.col("x.node") != F.col("y.node")) & may_match("x", "y", percent))
    offers = offers.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count()
    best = offers.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = verified(best, docs, described, size, percent)

    # What is not connected yet is compared wherever its members meet in a prefix.
    merged = connected_components(links)
    placed = index.join(merged, "node", "left").select(
        "node", "n", "shared", "place", "shingle", F.coalesce("component", "node").alias("component")).checkpoint()
    main = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                         F.min_by("component", F.struct("place", "node")).alias("main"))
    open_places = placed.join(main.where("least != most").select("shingle", "main"), "shingle")
    x = open_places.where("component != main").alias("x")
    y = open_places.alias("y")
    meet = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))))
    rest = (x.join(y, meet & may_match("x", "y", percent))
            .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .agg(F.count("*").alias("count"), F.first(F.least("x.shared", "y.shared")).alias("shared"))
            .where("count >= shared").select("a", "b"))
    links = links.unionAll(verified(rest, docs, described, size, percent))

    nodes = described.join(connected_components(links), "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = nodes.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return nodes.join(least, "component", "left").select(
        "doc_id", "node", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_texts(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``, as ``similar_groups`` finds them.

    The result is groups, not numbers of links: texts that are already connected are never
    compared, and copies are not expanded into pairs.
    """
    return similar_groups(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similar_texts(read_table(spark, base_dir, "documents"), 4, 85)
