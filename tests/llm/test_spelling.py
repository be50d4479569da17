"""Spelling variants against brute force. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and a[start + (len(a) == len(b)):] == b[start + 1:] and len(b) - len(a) < 2


def shared_signature(a: str, b: str) -> bool:
    return any(x == y and p == -q for x, p in spelling.signatures(a) for y, q in spelling.signatures(b))


@given(st.text("abé", min_size=1, max_size=12), st.data())
def test_words_one_edit_apart_share_a_signature(word, data):
    at = data.draw(st.integers(0, len(word) - 1))
    letter = data.draw(st.sampled_from("abéz"))
    for other in (word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]):
        assert other == word or shared_signature(word, other)


def test_variants_match_brute_force(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcé", k=rng.randint(3, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=rng.randint(0, 300)))
             for _ in range(60)]
    texts += [None, "", "123", "ABCÉa abcÉa abcéa " * 3, texts[0], "x" * 100_000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    counts = Counter()
    for text in texts:
        counts.update(spelling.WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = spelling.spelling_variants(spelling.count_words(docs)).collect()
    assert len(rows) == len(counts) > 100 and any(form[f] for f in form.values() if f)
    for row in rows:
        root = row.word
        while form[root]:
            root = form[root]
        assert tuple(row) == (row.word, form[row.word], root, counts[row.word], len(near[row.word]),
                              counts.get(form[row.word]))


def test_no_words_give_no_variants(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.count_words(none)).count() == 0
    lone = spark.createDataFrame([("alone", 5)], "word string, n long")
    assert spelling.spelling_variants(lone).select("form", "root", F.col("n_near")).collect() == [(None, "alone", 0)]
