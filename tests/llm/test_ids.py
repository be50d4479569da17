"""Large ids come back exactly where others are NULL. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.llm import importance, language_id, language_model, mixing

LARGE = (1 << 60) + 1


def test_large_ids_next_to_null_stay_exact(spark):
    docs = spark.createDataFrame([(LARGE, "some words here", "a", 3), (None, "other words", "a", 2), (7, "more", "b", 1)],
                                 "doc_id long, text string, source string, size long").coalesce(1)
    mixed = mixing.mix_sources(docs.select("doc_id", "source", "size"))
    scored = language_model.score_documents(docs.select("doc_id", "text", F.lit(False).alias("held_out")))
    drawn = importance.resample(docs.select("doc_id", "text"), importance.fit_ratio(docs, docs), 1.0)
    for found in (mixed, scored, drawn):
        assert {row.doc_id for row in found.select("doc_id").collect()} == {LARGE, None, 7}


def test_language_of_documents_without_ids_is_learned(spark):
    rows = [(n, f"the thing was there {n}", "en") for n in range(300)] + [
        (None, f"schöne dinge und der weg {n}", "de") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs, per_language=200))
    assert found.where("lang = lang_pred").count() > 3200


def test_training_tasks_follow_the_size_and_not_the_partitions(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(language_model, "sum_over_partitions", lambda rows, count: sent.append(rows.rdd.getNumPartitions()))
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit(False).alias("held_out"))
    for partitions in (2, 40):
        language_model.score_documents(docs.repartition(partitions))
    assert sent == [1, 1]
