"""License detection by diagonal voting.

All neighbouring word pairs of every text are joined to the places where license phrases
and notices hold the same pair. Matches of one template on one diagonal (place in the text
minus place in the template) belong to one copy; diagonals next to each other are merged,
which bridges inserted and missing words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.common import null_safe_equal
from contrail.sources.tables import read_table

# Short phrases must stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of common license notices; most of their words must be there.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
MIN_COVERAGE = 0.7
# Diagonals of a notice at most this far apart are one copy.
MERGE = 2

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of a text, A to Z in lower case, without ASCII punctuation; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def pair_hashes(words: Column) -> Column:
    """A hash of every word with the one that follows it."""
    return F.zip_with(words, F.slice(words, 2, 2_000_000_000), lambda a, b: F.xxhash64(a, b))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``pair``, ``place``, ``template``, ``pairs``, ``label`` and ``exact`` for each word pair of the templates."""
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    rows = [(n, label, exact, place, a, b, len(text.split()) - 1) for n, (text, label, exact) in enumerate(texts)
            for place, (a, b) in enumerate(zip(text.split(), text.split()[1:]))]
    frame = spark.createDataFrame(
        rows, "template int, label string, exact boolean, place int, a string, b string, pairs int")
    return frame.select(F.xxhash64("a", "b").alias("pair"), "place", "template", "pairs", "label", "exact")


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Copies of license texts: ``doc_id``, ``text_hash``, ``label``, ``exact``, ``first``, ``last`` and ``score``.

    ``first`` and ``last`` are the words (from 0) where a copy starts and ends, and ``score``
    is the share of the template's word pairs that it holds: all of them for phrases, at
    least ``min_coverage`` for notices. Texts without matches give no rows. Repeated
    rows count once: a text is known by its id and hash.
    """
    templates = template_pairs(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    pairs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(pair_hashes(license_words(F.col("text")))).alias("at", "pair"))
    # The template table holds one row for each word of the phrases and notices above.
    hits = pairs.join(F.broadcast(templates), "pair")
    diagonals = (hits.groupBy("doc_id", "text_hash", "template", "label", "exact", "pairs",
                              (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    # A lone pair of a notice is no evidence, only noise between diagonals.
    found = F.size("places")
    diagonals = diagonals.where(F.when(F.col("exact"), found == F.col("pairs")).otherwise(found > 1))
    order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    gap = F.when(F.col("exact"), F.lit(0)).otherwise(F.lit(MERGE))
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > gap, F.lit(True)).cast("int")
    copies = (diagonals.withColumn("starts", starts)
              .withColumn("copy", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "text_hash", "template", "label", "exact", "pairs", "copy")
              .agg(F.min("first").alias("first"), (F.max("last") + 1).alias("last"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes")))
    score = F.col("votes") / F.col("pairs")
    # A span much longer than its template holds scattered pairs, not a copy.
    verified = (score >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)) & (
        F.col("last") - F.col("first") <= 1.5 * F.col("pairs") + 1)
    return copies.where(verified).select("doc_id", "text_hash", "label", "exact", "first", "last", score.alias("score"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document: counts, first and last place, and labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    exact = F.when(F.col("exact"), F.col("first")).cast("long")
    found = find_licenses(docs).groupBy("doc_id", "text_hash").agg(
        F.count(exact).alias("n_base"), F.min(exact).alias("first_word"), F.max(exact).alias("last_word"),
        _joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), _joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    count = F.coalesce(F.regexp_count(F.translate("text", _UPPER, _LOWER), F.lit(WORD)), F.lit(0)).cast("long")
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), count.alias("n_words"))
    return every.join(found, null_safe_equal(every, found, ["doc_id", "text_hash"]), "left").select(
        every["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word",
        "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
