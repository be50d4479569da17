"""Samples for models that learn many labels. All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

from contrail.llm import language_id, sampling


def test_every_label_keeps_some_rows(spark):
    rows = spark.createDataFrame([(n, f"l{n % 80}") for n in range(800)] + [(900, "rare"), (901, None)], "id long, label string")
    taken = Counter(r.label for r in sampling.labelled_sample(rows, "id", "label", 5).collect())
    assert taken == {**{f"l{n}": 3 for n in range(80)}, "rare": 1}
    assert sampling.fair_share([1, 100, 100], 101) == 50 and sampling.fair_share([5] * 9, 3) == 1


def test_more_than_64_languages_are_told_apart(spark):
    letters = [chr(0x4E00 + n) for n in range(70)]
    docs = spark.createDataFrame([(70 * k + n, f"{letter * 3} " * (k + 2), f"l{n}") for k in range(3)
                                  for n, letter in enumerate(letters)], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert all(r.lang_pred == r.lang for r in found)
