"""Grouping the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
The letters of a word, counted, form a binary vector ("has a second e"), and such an edit
changes at most two of its places. So the places are dealt into parts, and near words agree
in all but as many parts as places changed. Every choice of parts that may agree gives a
signature, and words with an equal signature are compared. One edit also leaves the first
or the last half of a word as it was; each signature holds the half it relies on and counts
only the letters of the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A word is a variant of a near one that occurs at least so many times as often.
RATIO = 2
# Parts of the letter vector, by the number of its places that an edit changes.
PARTS = {1: 3, 2: 4}


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words in all whole texts, A to Z in lower case; a NULL text has none.

    Words are runs of Latin letters. Shorter and rarer ones are left out.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                # Only bytes.lower leaves accented letters as they are.
                found.update(WORD.findall((text or "").encode().lower().decode()))
            kept = [(word, n) for word, n in found.items() if len(word) >= min_letters]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_parts(letters: str, parts: int) -> list[str]:
    """The vector of counted letters, dealt into parts; the n-th copy of a letter is a place of its own."""
    dealt, seen = [""] * parts, Counter()
    for letter in sorted(letters):
        dealt[(7 * ord(letter) + 3 * seen[letter]) % parts] += letter
        seen[letter] += 1
    return dealt


def signatures(word: str) -> Iterator[tuple[int, int]]:
    """Signatures of a word, each with its role in a pair: 1 the longer word, -1 the shorter one, 0 of equal length."""
    size = len(word)
    for role, longer, changes in ((0, size, 2), (1, size, 1), (-1, size + 1, 1)):
        first, last = longer // 2, size - (longer - longer // 2)
        for side, half, rest in (("<", word[:first], word[first:]), (">", word[last:], word[:last])):
            parts = letter_parts(rest, PARTS[changes])
            for equal in combinations(range(len(parts)), len(parts) - changes):
                key = "\0".join([side, str(longer), str(changes), half, *(f"{i}{parts[i]}" for i in equal)])
                yield xxhash.xxh3_64_intdigest(key) - (1 << 63), role


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``other`` for all pairs of distinct ``words`` that are one edit apart, in both directions."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(word, *signature) for word in batch["word"] for signature in signatures(word)]
            yield pd.DataFrame(rows, columns=["word", "signature", "role"])

    signed = words.select("word").mapInPandas(sign, "word string, signature long, role int")
    shorter = signed.where("role <= 0").select("signature", F.col("word").alias("a"))
    longer = signed.where("role >= 0").select("signature", F.col("word").alias("b"))
    # The comparison is part of the join, so pairs that only share a signature are never stored.
    pairs = shorter.join(longer, (shorter["signature"] == longer["signature"])
                         & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return pairs.unionAll(pairs.select("b", "a")).distinct().toDF("word", "other")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every row of ``forms`` (``word``, ``form``).

    Every pass doubles the steps taken. A form is more frequent than its word, so chains end.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        found = found.checkpoint()
        roots = found.select("word", "root")
        if found.where("further is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every row of ``counts`` (distinct ``word``, ``n``).

    ``form`` is the most frequent near word, ties going to the first in code-point order, if
    it occurs at least ``ratio`` (more than 1) times as often; else NULL. ``root`` is what a
    word's chain of forms ends in, or the word itself. ``n_near`` counts its near words.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near_words(counts).join(other, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = counts.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(is_form, F.col("best.other")).alias("form"),
                         F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
