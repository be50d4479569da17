"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

``run`` applies all stages to the ``documents`` table of a folder. Every stage but the last
returns the columns of that table, so stages can be left out or run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.language_id import UNDETERMINED, fit_languages, predict_language
from contrail.llm.mixing import UNLABELLED, mix_sources, quality_weights, word_count
from contrail.llm.packing import VOCABULARY, pack, tokenize
from contrail.llm.quality_rules import fit_quality, judge
from contrail.llm.similar_texts import node_of, similar_groups
from contrail.operators.common import bounded_broadcast, dedupe_by_key
from contrail.session import work_dir
from contrail.sources.tables import read_table

# Texts whose language is less certain than this are not running text.
MIN_LANGUAGE_SCORE = 0.3
# Rows that Spark hands to Python at a time. Texts can be long, and both sides hold a whole batch.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hold_few_texts(spark: SparkSession):
    """Lower the session's Arrow batch size to ``BATCH_ROWS``; a smaller one stays. It holds when results are read."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; NULL texts and texts without letters go."""
    hold_few_texts(spark)
    found = predict_language(fit_languages(docs), docs["text"])
    kept = docs.select("*", found.alias("_found"))
    return kept.where((F.col("_found.lang_pred") != UNDETERMINED)
                      & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)).drop("_found")


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the learned verdict."""
    hold_few_texts(spark)
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.select("*", judge(model, docs["text"]).alias("_found")).where("_found.kept").drop("_found")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Unlike texts that share an id, or have none, are judged each on their own. Of texts
    without words one stays for each id.
    """
    hold_few_texts(spark)
    wordless_id = F.when(F.col("component").isNull(), F.col("doc_id"))
    texts = similar_groups(docs).groupBy("component", wordless_id.alias("wordless_id"), "doc_id", "node").count()
    first = F.min_by(F.struct("doc_id", "node", "count"), F.struct(F.col("doc_id").isNull(), "doc_id", "node"))
    chosen = texts.groupBy("component", "wordless_id").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.node").alias("_node"), F.col("first.count").alias("_rows"))
    chosen = chosen.checkpoint()
    marked = docs.withColumn("_own", node_of(F.col("text")))

    def rows_of(some: DataFrame) -> DataFrame:
        return marked.join(bounded_broadcast(some), F.col("doc_id").eqNullSafe(F.col("_id"))
                           & (F.col("_own") == F.col("_node"))).select(*docs.columns, "_node")

    kept = rows_of(chosen.where("_rows = 1")).select(docs.columns)
    repeated = chosen.where("_rows > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(dedupe_by_key(rows_of(repeated), ["doc_id", "_node"]).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or up to three times."""
    # Ids can be missing or shared by unlike texts, so a document goes by its id and text.
    row = F.xxhash64("doc_id", "text")
    sizes = docs.select("doc_id", row.alias("_row"), "source", word_count(F.col("text")).alias("size"))
    weighed = sizes.join(quality_weights(read_table(spark, base_dir, "labels")), "doc_id", "left")
    mixed = mix_sources(weighed, "_row", F.coalesce("weight", F.lit(UNLABELLED)))
    copies = mixed.where("copies > 0").groupBy("_row").agg(F.max("copies").cast("int").alias("_copies")).checkpoint()
    return (docs.withColumn("_row", row).join(bounded_broadcast(copies), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the tokenized documents and their places in training sequences."""
    hold_few_texts(spark)
    return pack(tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents; every stage's result is kept as Parquet in the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    batch_rows = spark.conf.get(BATCH_SETTING)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, base_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, batch_rows)
    return docs
