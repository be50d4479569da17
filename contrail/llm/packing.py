"""Packing tokenized documents into fixed-length sequences, planned on the histogram of lengths.

The plan works on counts, never on documents, so its size depends only on the sequence
length. Patterns of a few lengths that fill a sequence get repeat counts by non-negative
least squares against the coarse histogram. Each pattern is then filled with real lengths,
its last place by best fit, and what is left over is packed by best fit as well. Documents
of a length take that length's places in order.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from contrail.llm.running import running_totals
from contrail.llm.text import worker_cache
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# The coarse histogram has this many bins; patterns hold at most this many documents.
BINS = 64
PATTERN_DOCUMENTS = 4
# Words whose ids are remembered at a time. Workers keep them after packing too, so they add to the memory of later work.
CACHED_WORDS = 250_000


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for every byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class WordIds:
    """Token ids of words, each encoded once and then looked up.

    Made for byte-level vocabularies that ignore white space and case, never join words
    across white space and part letters from everything else, so that a word's ids do not
    depend on its neighbours.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.known: dict[bytes, bytes] = {b"": b""}
        # The words known before; those that come up again are taken over, the others forgotten with the next change.
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        raw = (text or "").encode("utf-8")
        # Upper-case letters may only be folded where no special token is spelt out.
        tokens = (raw if b"<|" in raw else raw.lower()).split()
        found = list(map(self.known.get, tokens))
        if None in found:
            if len(self.known) > CACHED_WORDS // 2:
                self.older, self.known = self.known, {b"": b""}
            self._learn({token for token in tokens if token not in self.known})
            found = map(self.known.__getitem__, tokens)
        return b"".join(found)

    def _learn(self, new: set[bytes]):
        """Closing commas and stops are encoded apart from the letter or digit that they follow."""
        for token in new:
            if token in self.older:
                self.known[token] = self.older[token]
                continue
            body = token.rstrip(b",.")
            if not body[-1:].isalnum():
                body = token
            for part in (body, token[len(body):]):
                if part not in self.known:
                    self.known[part] = self.older.get(part) or np.array(self._encode_part(part), "<u4").tobytes()
            self.known[token] = self.known[body] + self.known[token[len(body):]]

    def _encode_part(self, part: bytes) -> list[int]:
        """Lower-case letters alone need none of the tokenizer's clean-up and go straight to its model."""
        text = part.decode("utf-8")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return [token.id for token in self.model.tokenize(part.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def tokenize(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of at most ``length`` ids of every document (``doc_id``, ``text``; NULL text is empty).

    Each document's ids are followed by ``end``. Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``. ``vocabulary`` is a tokenizer file that fits ``WordIds``.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    closing = np.array([end], "<u4").tobytes()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        cache = worker_cache("tokenizers")
        if definition not in cache:
            cache[definition] = WordIds(definition)
        encoder = cache[definition]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids travel as text here too, see ``pack``.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        split, "doc_id string, piece int, start long, length long, ids_crc32 long").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def patterns(bins: int = BINS, most: int = PATTERN_DOCUMENTS) -> np.ndarray:
    """Every way to add up at most ``most`` whole numbers to ``bins``, as counts of the numbers 1 to ``bins``."""
    found = []

    def extend(parts, rest, largest):
        if rest == 0:
            found.append(np.bincount(parts, minlength=bins + 1)[1:])
        elif len(parts) < most:
            for part in range(min(rest, largest), 0, -1):
                if part * (most - len(parts)) < rest:
                    break
                extend([*parts, part], rest - part, part)

    extend([], bins, bins)
    return np.array(found, float).T


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The vector without negative entries whose product with ``matrix`` is closest to ``target`` (active sets)."""
    solution, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[0]):
        gain = np.where(active, -np.inf, matrix.T @ (target - matrix @ solution))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(solution)
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            below = active & (trial <= tolerance)
            if not below.any():
                break
            step = (solution[below] / np.maximum(solution[below] - trial[below], 1e-300)).min()
            solution += step * (trial - solution)
            active &= solution > tolerance
            solution[~active] = 0
        solution = trial
    return solution


class PackingPlan:
    """Places for every length of a histogram.

    ``places[length]`` lists ``(first, sequence, offset, count)``: the documents of that
    length numbered ``first`` onwards go, one each, to ``count`` sequences from
    ``sequence`` on, at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_LENGTH):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        # Sequences under way, as (count, lengths) by the room they have.
        self.open: dict[int, list] = defaultdict(list)
        self.room = np.zeros(capacity + 1, np.int64)
        self._fill_patterns()
        self._fit_rest()
        self._number()

    def _keep(self, room: int, count: int, lengths: tuple):
        if count:
            self.open[room].append((count, lengths))
            self.room[room] += count

    def _fill_patterns(self):
        bins = min(BINS, self.capacity)
        width = self.capacity / bins
        nearest = np.clip(np.rint(np.arange(self.capacity + 1) / width), 1, bins).astype(int)
        shapes = patterns(bins)
        repeats = non_negative_least_squares(shapes, np.bincount(nearest, self.left, bins + 1)[1:])
        for k in np.argsort(-repeats, kind="stable"):
            count = int(repeats[k])
            if not count:
                break
            parts = np.repeat(np.arange(bins, 0, -1), shapes[::-1, k].astype(int))
            groups = [(self.capacity, count, ())]
            for place, part in enumerate(parts):
                groups = [x for group in groups
                          for x in self._extend(group, nearest, None if place == len(parts) - 1 and place else part)]
            for group in groups:
                self._keep(*group)

    def _extend(self, group, nearest, part):
        """Give each sequence of a group one more document: the longest that fits, from bin ``part`` if given."""
        room, count, lengths = group
        while count:
            fits = self.left[:room + 1] > 0
            if part is not None:
                fits &= nearest[:room + 1] == part
            found = np.flatnonzero(fits)
            if not len(found):
                if lengths:
                    yield room, count, lengths
                return
            longest = int(found[-1])
            taken = min(count, int(self.left[longest]))
            self.left[longest] -= taken
            count -= taken
            yield room - longest, taken, (*lengths, longest)

    def _fit_rest(self):
        """Best fit, longest first: each document goes where it leaves the least room, else to a new sequence."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            count = int(self.left[length])
            while count:
                fits = np.flatnonzero(self.room[length:])
                if not len(fits):
                    each = min(self.capacity // length, count)
                    self._keep(self.capacity - each * length, count // each, (length,) * each)
                    count %= each
                    continue
                room = length + int(fits[0])
                there, lengths = self.open[room].pop()
                taken = min(there, count)
                self.room[room] -= there
                self._keep(room, there - taken, lengths)
                self._keep(room - length, taken, (*lengths, length))
                count -= taken
            self.left[length] = 0

    def _number(self):
        self.places, self.sequences, used = defaultdict(list), 0, defaultdict(int)
        for room in sorted(self.open):
            for count, lengths in self.open[room]:
                offset = 0
                for length in lengths:
                    self.places[length].append((used[length], self.sequences, offset, count))
                    used[length] += count
                    offset += length
                self.sequences += count


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, in as few sequences of at most ``length`` ids as the plan finds.

    Pieces of equal length are numbered by ``doc_id`` and ``piece``; repeated rows are
    packed each on their own. Only the histogram, at most ``length`` rows, reaches the driver.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = {k: np.array(v).T for k, v in PackingPlan(counts, length).places.items()}
    # Ids travel as text: pandas would round large numbers in a column that also holds NULL.
    rows = pieces.withColumns({"_one": F.lit(1), "_id": F.col("doc_id").cast("string")})
    numbered = running_totals(rows, "length", ["doc_id", "piece"], "_one", "_number")
    numbered = numbered.withColumn("doc_id", F.col("_id")).drop("_id")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, numbers = batch["length"].to_numpy(), batch["_number"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                first, start, offsets, _ = places[int(size)]
                at = np.searchsorted(first, numbers[rows], side="right") - 1
                sequence[rows], offset[rows] = start[at] + numbers[rows] - first[at], offsets[at]
            yield batch.drop(columns=["_one", "_number"]).assign(sequence_id=sequence, offset=offset)

    fields = [numbered.schema[name] for name in pieces.columns]
    placed = numbered.mapInPandas(place, StructType(fields + [StructField("sequence_id", LongType()),
                                                              StructField("offset", LongType())]))
    return placed.withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(tokenize(read_table(spark, base_dir, "documents"), vocabulary))
