"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and labels below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import (importance, language_id, language_model, license_scan, mixing, neighbours, packing,
                          quality_rules, similar_texts, url_filter)
from contrail.llm.hidden_markov import WINDOW, HiddenMarkov
from contrail.llm.running import running_totals

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ("the", "ing", "wh", "er"), "de": ("sch", "ung", "ei", "der"), "fr": ("eau", "que", "é", "le")}
ODD_TEXTS = [None, "", " \n\t", "123 456", "a", "Ünï\u00a0cödé 'quoted', text." * 3, "same same\n" * 40, "x" * 300_000]


def made_up(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in three made-up languages, and odd ones; the last row is a repeat and a column name clashes."""
    rng = random.Random(1)
    rows = [(n, made_up(rng, lang, rng.randint(20, 120)), lang, f"s{n % 3}", 0)
            for n, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(1000 + n, text, None, None, None) for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-2]], DOCS).withColumn("score", F.lit("clash")).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, int(n % 3 != 1), 0) for n in range(100)] + [(1, 0, None), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def test_language_is_found_on_texts_held_out(docs):
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where("doc_id % 4 != 2"))).collect()
    asked = [r for r in found if r.lang and r.doc_id % 4 == 2]
    assert sum(r.lang_pred == r.lang for r in asked) >= 0.95 * len(asked)
    assert len(found) == 129 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1000, 1001, 1002, 1003}


def test_quality_counts_match_brute_force():
    rng = random.Random(2)
    for text in [t for t in ODD_TEXTS if t] + [" ".join(rng.choices("abc", k=60)) + "\n\n#a\n#a" for _ in range(30)]:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
        times = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.count_rules(text) == (
            len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_quality_verdict_follows_the_labels(docs, labels):
    model = quality_rules.fit_quality(docs, labels)
    rows = docs.select("doc_id", "lang", quality_rules.judge(model, F.col("text")).alias("q")).collect()
    asked = [r for r in rows if r.lang and r.doc_id >= 100]
    assert sum(r.q.kept == (r.lang != "de") for r in asked) >= 0.9 * len(asked)
    assert not any(r.q.kept for r in rows if r.doc_id in (1000, 1001, 1002, 1006))


def test_word_ids_equal_the_tokenizer(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, ids = Tokenizer.from_str(definition), packing.WordIds(definition)
    for text in [r.text or "" for r in docs.limit(60).collect()] + ["<|ENDOFTEXT|> A b.,", "<|endoftext|>.. x",
                                                                    "it's, don't. ÉTÉ été e\u0301te 3.5, x.y"]:
        assert ids.encode(text[:5000]) == np.array(tokenizer.encode(text[:5000], add_special_tokens=False).ids, "<u4").tobytes()


def test_remembered_words_stay_few_and_right(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    tokenizer, ids = Tokenizer.from_str(definition), packing.WordIds(definition)
    for n in range(60):
        text = f"the same words, again. word{n} {n}, x{n}."
        assert ids.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert len(ids.known) + len(ids.older) <= 20 + 2 * 20


def test_packing_places_every_piece_once(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = packing.pack(packing.tokenize(docs, vocabulary, 256), 256).collect()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and 0 < r.length <= 256
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len({r.doc_id for r in rows}) == 128
    assert len(ends) <= 1.03 * sum(ends.values()) / 256 + 1


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(4)
    rows = [(n, f"s{n % 4}" if n % 7 else None, rng.randint(0, 50)) for n in range(3000)] + [(5000, "tiny", 3)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    source = {n: s for n, s, _ in rows}
    total, taken, targets = sum(r[2] for r in rows), Counter(), {}
    for r in mixed:
        taken[source[r.doc_id]] += r.size * r.copies
        targets[source[r.doc_id]] = r.target
        assert r.copies <= 3 and r.target <= 3 * r.source_size
    assert len(mixed) == len(rows) and abs(sum(targets.values()) - total) < 1e-6 * total
    assert targets["tiny"] == 9 and all(abs(taken[s] - targets[s]) <= 50 for s in targets)
    assert abs(targets["s0"] / targets["s1"] - 2.5) < 1e-9


def test_phrases_match_brute_force_and_notices_are_found(spark):
    rng = random.Random(5)
    vocabulary = "gnu general public license apache mit cc by x".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(150)] + [None, "", "MIT-License, v2"]
    notice = ("Permission is hereby granted, free of charge, to any REAL person obtaining a copy of this software")
    rows = spark.createDataFrame(list(enumerate([*texts, notice])) + [(0, texts[0])], "doc_id long, text string")
    found = license_scan.find_licenses(rows).collect()
    exact = Counter((r.doc_id, r.label, r.first) for r in found if r.exact)
    expected = Counter()
    for n, text in enumerate(texts):
        tokens = re.findall(r"[a-z0-9]+", (text or "").lower())
        for phrase, label in license_scan.PHRASES.items():
            parts = phrase.split()
            expected.update((n, label, i) for i in range(len(tokens)) if tokens[i:i + len(parts)] == parts)
    assert exact == expected
    assert [(r.label, r.first) for r in found if r.doc_id == len(texts)] == [("mit", 0)]


def test_url_rules_and_templates(spark):
    urls = [None, "", "no host", "http://A.Example.org/es/1?q", "ftp://example.org/en/12#x", "x://deep.org",
            "https://shop.com/fr/1", "https://notcom/de/1", "https://com/de/2", "http://h.net/a\nb/c"]
    urls += [f"http://h.net/{part}/{n}" for part in ("good", "bad") for n in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(3, urls[3])], "page_id long, url string")
    labelled = pages.where("page_id >= 10 and page_id % 2 = 0").select("url", F.contains("url", F.lit("good")).alias("good"))
    rows = url_filter.judge_urls(pages, labelled).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(urls) + 1
    assert [got[n] for n in range(9)] == [
        ("", "", None, "allow")] * 3 + [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("deep.org", "", None, "allow"), ("shop.com", "/fr/1", "com/fr/", "allow"), ("notcom", "/de/1", None, "allow"),
        ("com", "/de/2", "com/de/", "block")]
    assert {got[n][3] for n in range(10, 70)} == {"allow"} and {got[n][3] for n in range(70, 130)} == {"block"}


def test_neighbours_match_brute_force(spark):
    values = np.random.default_rng(6).standard_normal((400, 16)).round(1)
    values[7] = values[8] = values[9]
    rows = [(n, v.tolist()) for n, v in enumerate(values)] + [
        (900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 20 = 0")
    got = neighbours.nearest_vectors(asked.unionAll(asked), vectors, 10).collect()
    assert len(got) == 200
    for query in range(0, 400, 20):
        scores = (values * values[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[1] for r in mine] == best.tolist() and np.allclose([r[2] for r in mine], scores[best])


def test_resampling_prefers_texts_like_the_target(docs):
    texts = docs.where("lang is not null or doc_id = 1000").select("doc_id", "text", "lang")
    ratio = importance.fit_ratio(texts.where("lang = 'fr' and doc_id < 60"), texts)
    drawn = importance.resample(texts, ratio, 0.33)
    assert drawn.count() == int(0.33 * texts.count())
    assert drawn.join(texts.where("lang = 'fr'"), "doc_id").count() == drawn.count()
    assert drawn.exceptAll(importance.resample(texts.repartition(5), ratio, 0.33)).isEmpty()


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(8)
    base = [made_up(rng, "en", 90).split() for _ in range(4)]
    texts = []
    for n in range(260):
        tokens = list(base[0 if n % 2 else n % 4])
        for _ in range(rng.randint(0, 5)):
            tokens[rng.randrange(len(tokens))] = str(rng.random())
        texts.append(" ".join(tokens))
    texts += [None, "", "two words", "TWO words", "two", texts[0]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = similar_texts.similar_texts(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    sets = {}
    for n, text in zip(ids, texts):
        tokens = (text or "").lower().split()
        sets[n] = {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()
    parent = {n: n for n in ids}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in product(ids, ids):
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(n, len(sets[n]), root(n)) for n in ids}


def test_texts_that_share_an_id_are_compared_as_their_own(spark):
    rng = random.Random(4)
    rows = []
    for n in range(0, 120, 3):
        text = made_up(rng, "en", 60).split()
        near, far = list(text), list(text)
        near[-1] = far[20] = far[40] = str(n)
        rows += [(n, " ".join(text)), (n + 1, " ".join(near)), (n + 1, " ".join(far) + " end")]
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        (n, len(text.split()) - 4, n if text.endswith(" end") else n - n % 3) for n, text in rows)


def test_forward_recursion_equals_the_sum_over_paths():
    model = HiddenMarkov.initial(np.array([0.5, 0.3, 0.2]), 2)
    for symbols in ([0], [2, 1, 0], [0, 1, 2, 2, 1, 0, 0]):
        total = 0.0
        for path in product(range(2), repeat=len(symbols) + 1):
            chance = model.start[path[0]]
            for before, state, symbol in zip(path, path[1:], symbols):
                chance *= model.move[before, state] * model.emit[symbol, state]
            total += chance
        assert np.isclose(model.log_likelihoods([np.array(symbols)])[0], np.log(total))
    long = np.random.default_rng(9).integers(0, 3, 5 * WINDOW + 7)
    state, expected = model.start, 0.0
    for symbol in long:
        state = (state @ model.move) * model.emit[symbol]
        expected += np.log(state.sum())
        state = state / state.sum()
    assert np.allclose(model.log_likelihoods([long, long[:3], long]), [expected, model.log_likelihoods([long[:3]])[0], expected])


def test_language_model_beats_single_words_on_texts_held_out(docs):
    marked = docs.select("doc_id", "text", (F.col("doc_id") % 10 == 0).alias("held_out"))
    rows = language_model.score_documents(marked).collect()
    known = Counter(t for r in marked.collect() if not r.held_out for t in language_model.tokens_of(r.text))
    total, distinct = sum(known.values()), len(known)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        tokens = language_model.tokens_of(texts[r.doc_id])
        base = sum(np.log10((known[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert np.isclose(r.base_score, base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(known[t] > 0 for t in tokens))
    asked = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert len(rows) == 129 and sum(r.score for r in asked) > sum(r.base_score for r in asked)


def test_running_totals_span_partitions(spark):
    rng = random.Random(10)
    rows = [("hot" if n % 3 else f"k{n % 50}", rng.random(), n, rng.randint(0, 9)) for n in range(2000)]
    got = running_totals(spark.createDataFrame(rows, "k string, o double, id long, v long"), "k", ["o", "id"], "v", "sum")
    totals = Counter()
    expected = {}
    for k, _, n, v in sorted(rows):
        expected[n] = totals[k]
        totals[k] += v
    assert {r.id: r["sum"] for r in got.collect()} == expected


def test_empty_tables_give_empty_results(spark, labels):
    none, vocabulary = spark.createDataFrame([], DOCS), os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pages, vectors = "page_id long, url string", "vec_id long, embedding array<float>"
    results = [
        language_id.identify_languages(none, language_id.fit_languages(none)),
        none.select(quality_rules.judge(quality_rules.fit_quality(none, labels), F.col("text"))),
        packing.pack(packing.tokenize(none, vocabulary)),
        mixing.mix_sources(none.select("doc_id", "source", F.lit(1).cast("long").alias("size"))),
        license_scan.find_licenses(none), similar_texts.similar_texts(none),
        importance.resample(none, importance.fit_ratio(none, none)),
        language_model.score_documents(none.select("doc_id", "text", F.lit(False).alias("held_out"))),
        url_filter.judge_urls(spark.createDataFrame([], pages), spark.createDataFrame([], "url string, good boolean")),
        neighbours.nearest_vectors(spark.createDataFrame([], vectors), spark.createDataFrame([], vectors)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
