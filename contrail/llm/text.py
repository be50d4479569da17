"""Words, hashes and hashed n-gram counts of one text, for functions that run on Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import xxhash

# One odd 64-bit multiplier; powers of it weigh the places of an n-gram.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than space and tab to carriage return, as UTF-8; none for NULL.

    ``lower`` turns A to Z into lower case.
    """
    raw = (text or "").encode("utf-8")
    return (raw.lower() if lower else raw).split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring values; none when there are fewer values."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(values) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * _MIX + values[i:len(values) - n + 1 + i]
    return scramble(out)


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def ngram_buckets(text: str | None, size: int, word_ngrams=(1, 2), char_ngrams=(2, 3)) -> Iterator[np.ndarray]:
    """Buckets (0 to ``size`` - 1, a power of two) of all word and character n-grams of a whole text, in parts."""
    if not text:
        return
    mask = np.uint64(size - 1)
    hashed = word_hashes(words(text)) if word_ngrams else None
    for n in word_ngrams:
        yield (ngram_hashes(hashed, n) & mask).astype(np.int64)
    for n in char_ngrams:
        # Long texts go in slices that overlap by n - 1 characters, which bounds the memory.
        for start in range(0, len(text), 1 << 20):
            yield (ngram_hashes(characters(text[start:start + (1 << 20) + n - 1]), n) & mask).astype(np.int64)


def ngram_counts(text: str | None, size: int, word_ngrams=(1, 2), char_ngrams=(2, 3)) -> np.ndarray:
    """How many of a text's n-grams fall into each bucket."""
    total = np.zeros(size, np.int64)
    for buckets in ngram_buckets(text, size, word_ngrams, char_ngrams):
        total += np.bincount(buckets, minlength=size)
    return total


def unit_features(counts: np.ndarray) -> np.ndarray:
    """Square roots of counts, scaled to length one (all zeros stay so)."""
    roots = np.sqrt(counts, dtype=np.float32)
    norm = np.sqrt(counts.sum())
    return roots / np.float32(norm) if norm else roots


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, which runs many tasks one after another."""
    holder = sys.modules.setdefault("_contrail_worker", ModuleType("_contrail_worker"))
    return vars(holder).setdefault(name, {})
