"""The pipeline from documents to packed sequences, stage by stage. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import DOCS, ODD_TEXTS, made_up


def test_stages_keep_clean_texts_and_drop_the_rest(spark, scratch):
    rng = random.Random(11)
    texts = [made_up(rng, lang, 150) for lang in ("en", "de", "fr") * 12]
    rows = [(n, text, ("en", "de", "fr")[n % 3], f"s{n % 2}", len(text)) for n, text in enumerate(texts)]
    copies = [(100 + n, texts[n] + " end", None, None, None) for n in range(5)]
    odd = [(200 + n, text, None, None, None) for n, text in enumerate(ODD_TEXTS[:4])]
    spark.createDataFrame([*rows, *copies, *odd, rows[0]], DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == left[1] == sorted([*range(36), *range(100, 105), 0]) and left[2] == list(range(36))
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 0 and {r.doc_id for r in packed.select("doc_id").collect()} <= set(range(36))


def test_clean_texts_stay_whatever_their_ids(spark, scratch):
    rng = random.Random(12)
    texts = [made_up(rng, "en", 150) for _ in range(9)]
    large = 2 ** 60 + 1
    ids = [3, 5, 5, None, None, None, large, 7, 7]
    rows = [(n, text, "en", "s", len(text)) for n, text in zip(ids, texts)]
    near = [(5, texts[0] + " end", "en", "s", 0), (None, texts[3] + " end", "en", "s", 0), (None, texts[7], "en", "s", 0)]
    docs = spark.createDataFrame([*rows, *near, rows[1], rows[4]], DOCS)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, scratch).checkpoint()
    got = sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept.collect())
    assert got == sorted((n or 0, text) for n, text in zip(ids, texts))
    assert kept.where("doc_id = 5 and text like '% end'").isEmpty()
    mixed = corpus_pipeline.mix_to_weights(spark, kept, scratch)
    assert {(r.doc_id or 0, r.text.removesuffix(" end")) for r in mixed.collect()} == set(got)
    packed = corpus_pipeline.pack_sequences(spark, mixed, scratch).collect()
    assert sorted(r.doc_id or 0 for r in packed) == sorted(n or 0 for n in ids)
