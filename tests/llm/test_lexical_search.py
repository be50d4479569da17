"""Ranked search against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from contrail.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(items, docs, top):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held, found = Counter(term for _, c in counts for term in c), []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + (75 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score)
                  for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("together", [256, 7])
def test_search_matches_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", together)
    rng = random.Random(12)
    words = [f"{''.join(rng.choices('abÉé', k=3))}{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 20, 60, 900]))) for _ in range(250)]
    texts += [None, "", "-- \n\x00", words[5] * 3, (words[9] + " ") * 40_000] + [texts[3]] * 15
    docs = [(rng.choice([n, 10**18 + n]), text) for n, text in enumerate(texts)]
    docs += [(None, texts[7]), docs[8], (docs[9][0], texts[10])]
    items = [(n, ", ".join(rng.choices(words, weights, k=rng.randint(1, 30)))) for n in range(30)]
    items += [(100, None), (101, ""), (102, texts[3]), (103, "unknown words"), (104, "x" * 50_000), (None, texts[7])]
    rows = lexical_search.search(
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
        spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, score int").repartition(3)).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, brute_force(items, docs, 10)))


def test_bounds_are_never_below_scores(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 200))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blocks = lexical_search.signature_blocks(docs, np.ones(lexical_search.FILTER_BUCKETS, bool)).collect()
    queries = lexical_search.Queries(["a b b z", "h"], dict.fromkeys(
        lexical_search.term_hashes("a b h").view(np.int64).tolist(), 3), 40, 4000)
    for block in blocks:
        bounds = queries.bounds(block)
        for column, doc_id in enumerate(np.frombuffer(block.ids, np.int64)):
            assert all(bounds[:, column] >= queries.scores(texts[doc_id], [0, 1]))


def test_empty_tables_give_no_matches(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame(
        [(1, "a")], "doc_id long, text string")
    assert lexical_search.search(items.limit(0), docs).count() == lexical_search.search(items, docs.limit(0)).count() == 0
