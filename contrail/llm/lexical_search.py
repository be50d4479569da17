"""Ranked search for words, exact, through Bloom signatures stored by bit.

Every document sets a few bits for each of its terms, and more for every number of
occurrences that the term reaches. Signatures of documents of like size lie side by side in
a block, cut into slices: a slice holds one bit of all of them. The slices of a term tell,
for all documents of a block at once, which may hold it and how often at most. Their
weighted sum is never below a document's score. So documents whose sum falls short of the
best scores found are left out, and the texts of all others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.text import scramble, word_hashes
from contrail.operators.common import bounded_broadcast
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

TOP = 10
# How much of a document's length, in percent, counts against it.
LENGTH_PERCENT = 75
# Signature bits for each entry, and how many of them it sets.
BITS_PER_ENTRY = 12
HASHES = 3
# Largest block: documents, and bits in all.
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 24
# Items that are searched for together, their terms summed at once, and buckets of the filter for all terms.
ITEMS_TOGETHER = 256
TERMS_TOGETHER = 512
FILTER_BUCKETS = 1 << 18
# Stands for a missing id while documents are looked up.
NO_ID = (1 << 63) - 1

# ASCII letters and digits, in lower case, and all characters beyond ASCII make terms; the rest is space between them.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def term_hashes(text: str | None) -> np.ndarray:
    """Hashes of the terms of a whole text, in order; none for NULL."""
    return word_hashes((text or "").encode().translate(TERM_BYTES).split())


def filter_bucket(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(FILTER_BUCKETS)).astype(np.int64)


def levels(most: int) -> list[int]:
    """Numbers of occurrences up to ``most`` that have bits of their own, about a third apart."""
    found = [1]
    while found[-1] < most:
        found.append(found[-1] + max(1, found[-1] // 3))
    return [level for level in found if level <= most]


def bit_places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices, a row for each hash, in which terms that reach ``level`` occurrences set their bits."""
    first = scramble(terms + np.uint64(level))
    second = scramble(first) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * second) % np.uint64(width) for i in range(HASHES)]).astype(np.int64)


def make_block(docs: list[tuple], wanted: np.ndarray) -> dict:
    """The signatures of some documents (id, length, terms, their occurrences, entries), and counts of ``wanted`` terms."""
    docs.sort(key=lambda doc: doc[0])
    ids, lengths, terms, times, entries = zip(*docs)
    width, most = BITS_PER_ENTRY * max(entries), max(int(t.max()) for t in times)
    bits = np.zeros((width, len(docs)), bool)
    for column, (own, occurrences) in enumerate(zip(terms, times)):
        for level in levels(int(occurrences.max())):
            bits[bit_places(own[occurrences >= level], level, width), column] = True
    together = np.concatenate(terms)
    found, holders = np.unique(together[wanted[filter_bucket(together)]], return_counts=True)
    return {"ids": np.array(ids, np.int64).tobytes(), "lengths": np.array(lengths, np.int64).tobytes(), "most": most,
            "slices": np.packbits(bits, axis=1).tobytes(), "n_docs": len(docs), "n_terms": sum(lengths),
            "terms": found.view(np.int64), "holders": holders}


def signature_blocks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of bit-sliced signatures of all ``docs`` (``doc_id``, ``text``) that have terms."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = term_hashes(text)
                if not len(hashes):
                    continue
                terms, times = np.unique(hashes, return_counts=True)
                entries = sum(int((times >= level).sum()) for level in levels(int(times.max())))
                # Documents whose entries have the same number of binary digits share a block.
                group = waiting.setdefault(entries.bit_length(), [])
                group.append((NO_ID if doc_id is None else int(doc_id), len(hashes), terms, times, entries))
                if len(group) == BLOCK_DOCS or len(group) * BITS_PER_ENTRY << entries.bit_length() > BLOCK_BITS:
                    yield pd.DataFrame([make_block(waiting.pop(entries.bit_length()), wanted)])
        for group in waiting.values():
            yield pd.DataFrame([make_block(group, wanted)])

    # Ids travel as text: pandas would round large numbers in a column that also holds NULL.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        sign, "ids binary, lengths binary, most long, slices binary, n_docs long, n_terms long, terms array<long>, "
              "holders array<long>")


class Queries:
    """Terms and weights of some items, and what all documents have in common.

    ``terms`` are the distinct term hashes in ascending order. Entries, sorted by item, name
    the item, the place of the term and how often the item repeats it.
    """

    def __init__(self, texts: list[str | None], holders: dict[int, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms, self.size = n_docs, n_terms, len(texts)
        found = [np.unique(term_hashes(text), return_counts=True) for text in texts]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in found)]))
        held = [holders.get(int(term), 0) for term in self.terms.view(np.int64)]
        # Terms that no document holds add nothing.
        self.weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in held], np.int64)
        self.items = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in found])
        self.places = np.concatenate([np.zeros(0, np.int64), *(np.searchsorted(self.terms, t) for t, _ in found)])
        self.repeats = np.concatenate([np.zeros(0, np.int64), *(times for _, times in found)])

    def share(self, times: int | np.ndarray, lengths: int | np.ndarray):
        """The part of a term's weight that so many occurrences earn in documents of these lengths, in millionths."""
        m = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * lengths * self.n_docs) // self.n_terms
        return (1_000_000_000 * times) // (1000 * times + 8 * m)

    def bounds(self, block) -> np.ndarray:
        """A row for each item: sums that no document of the ``block`` can exceed."""
        lengths = np.frombuffer(block.lengths, np.int64)
        slices = np.frombuffer(block.slices, np.uint8).reshape(-1, -(-len(lengths) // 8))
        total, before = np.zeros((self.size, len(lengths)), np.int64), 0
        steps, alive = levels(block.most), np.arange(len(self.places))
        for level, following in zip(steps, [*steps[1:], block.most + 1]):
            # Reaching a level adds what the most occurrences below the next one earn.
            earned, reached = self.share(following - 1, lengths), []
            for start in range(0, len(alive), TERMS_TOGETHER):
                entries = alive[start:start + TERMS_TOGETHER]
                maybe = np.bitwise_and.reduce(slices[bit_places(self.terms[self.places[entries]], level, len(slices))])
                some = maybe.any(axis=1)
                entries, maybe = entries[some], maybe[some]
                if not len(entries):
                    continue
                items, weights = self.items[entries], self.weights[self.places[entries]] * self.repeats[entries]
                first = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
                held = np.unpackbits(maybe, axis=1, count=len(lengths)) * weights[:, None]
                total[items[first]] += np.add.reduceat(held, first) * (earned - before)
                reached.append(entries)
            # Only terms that some document holds so often can occur even more often.
            before, alive = earned, np.concatenate([alive[:0], *reached])
        return total

    def scores(self, text: str | None, items: list[int]) -> list[int]:
        """The exact scores of a text for the given items."""
        hashes = term_hashes(text)
        if not len(hashes):
            return [0] * len(items)
        terms, times = np.unique(hashes, return_counts=True)
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        earned = self.weights * self.share(np.where(terms[at] == self.terms, times[at], 0), len(hashes))
        ends = np.searchsorted(self.items, [(item, item + 1) for item in items])
        return [int((earned[self.places[a:b]] * self.repeats[a:b]).sum()) for a, b in ends]


def likeliest(blocks: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item`` and ``key`` of the ``top`` documents with the highest bounds for each item."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.zeros(queries.size, np.int64)
        for batch in batches:
            for block in batch.itertuples():
                bounds = queries.bounds(block)
                best = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                values = np.take_along_axis(bounds, best, 1)
                items, places = np.nonzero((values > 0) & (values >= least[:, None]))
                if values.shape[1] == top:
                    least = np.maximum(least, values[:, -1])
                yield pd.DataFrame({"item": items, "key": np.frombuffer(block.ids, np.int64)[best[items, places]],
                                    "bound": values[items, places]})

    found = blocks.select("ids", "lengths", "most", "slices").mapInPandas(search, "item int, key long, bound long")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).select("item", "key")


def not_excluded(blocks: DataFrame, queries: Queries, marks: dict[int, tuple[int, int]]) -> DataFrame:
    """``item`` and ``key`` of all documents that may reach an item's mark, a score and the id that has it."""
    score, last = np.array([marks.get(item, (1, NO_ID)) for item in range(queries.size)], np.int64).reshape(-1, 2).T

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                bounds, ids = queries.bounds(block), np.frombuffer(block.ids, np.int64)
                items, places = np.nonzero((bounds > score[:, None])
                                           | ((bounds == score[:, None]) & (ids <= last[:, None])))
                yield pd.DataFrame({"item": items, "key": ids[places]})

    return blocks.select("ids", "lengths", "most", "slices").mapInPandas(search, "item int, key long").distinct()


def best_scores(docs: DataFrame, pairs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item``, ``rank``, ``doc_id`` and ``score`` of the best documents among the ``pairs`` (``item``, ``key``)."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(item, doc_id, value) for doc_id, text, items in batch.itertuples(index=False)
                    for item, value in zip(items, queries.scores(text, items)) if value > 0]
            yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    asked = pairs.groupBy("key").agg(F.collect_list("item").alias("items")).checkpoint()
    texts = docs.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID))).join(bounded_broadcast(asked), "key")
    scored = texts.select(F.col("doc_id").cast("string"), "text", "items").mapInPandas(
        score, "item int, doc_id string, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (scored.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top))


def search(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for every item.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``. A term counts
    by how few documents hold it and how often it occurs, less so in long documents. Only
    documents with a score above 0 are returned. Equal scores go by ``doc_id``, NULL last.
    Equal items count once; items that only share an id, and repeated documents, are ranked
    each on their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items, docs = items.select("item_id", "text").distinct(), docs.select("doc_id", "text")

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [filter_bucket(term_hashes(text)) for text in batch["text"]]
            yield pd.DataFrame({"bucket": np.unique(np.concatenate(found)) if found else []})

    wanted = np.zeros(FILTER_BUCKETS, bool)
    wanted[[row["bucket"] for row in items.mapInPandas(buckets, "bucket int").distinct().collect()]] = True
    blocks = signature_blocks(docs, wanted).checkpoint()
    size = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    holders = (blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("term")).groupBy("term.terms")
               .agg(F.sum("term.holders").alias("holders")).toDF("term", "holders").checkpoint())
    # Only one part of the items, chosen by hash, is with the driver at a time.
    parts = -(-items.count() // ITEMS_TOGETHER) if size[0] else 0
    found = spark.createDataFrame([], "item int, rank int, doc_id long, score long").join(items.select("item_id").limit(0))
    for part in range(parts):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(term_hashes(row["text"]) for row in asked)]))
        if not len(terms):
            continue
        own = spark.createDataFrame(pd.DataFrame({"term": terms.view(np.int64)}))
        held = {row["term"]: row["holders"] for row in holders.join(own, "term").collect()}
        queries = Queries([row["text"] for row in asked], held, *size)
        marks = best_scores(docs, likeliest(blocks, queries, top), queries, top).where(F.col("rank") == top).collect()
        marks = {row["item"]: (row["score"], NO_ID if row["doc_id"] is None else row["doc_id"]) for row in marks}
        best = best_scores(docs, not_excluded(blocks, queries, marks), queries, top)
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(asked)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = found.unionByName(best.join(F.broadcast(names), "item").checkpoint())
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    return search(read_table(spark, base_dir, "benchmark"), read_table(spark, base_dir, "documents"))
