"""Scoring texts with a hidden Markov language model trained on the corpus itself.

Frequent words are symbols of their own. A rarer word is emitted in two steps: first the
symbol of its ending, then the word among all with that ending, by its corpus count. Both
steps are probabilities, so the score is the log probability of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.hidden_markov import HiddenMarkov, windows
from contrail.llm.text import word_hashes, words
from contrail.llm.vectors import sum_over_partitions
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

FREQUENT_WORDS = 32_768
# The counts of at most so many words travel with the tasks. Only rarer words are looked up by a join.
KNOWN_WORDS = 1 << 19
# Words by the size of their counts, eight levels for each doubling.
LEVEL = "floor(log2(count) * 8)"
ENDINGS = 4096
ENDING_LETTERS = 3
STATES = 6
# A training task reads about so many bytes of symbols. The counts that it sends, some 2 MB, are small next to them.
TASK_BYTES = 1 << 25
# Training ends when a pass raises the log-likelihood by no more than this share of it.
LEAST_GAIN = 1e-4
SMOOTHING = 0.1
# Stands for the end of a text; no word holds a line break.
END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case, then the end."""
    return [*words(text, lower=True), END]


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and ``count`` of every token of all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [token for text in batch["text"] for token in tokens_of(text)]
            hashes, at, times = np.unique(word_hashes(tokens), return_index=True, return_counts=True)
            ends = [ending_of(tokens[i]) for i in at]
            yield pd.DataFrame({"word": _signed(hashes), "ending": np.array(ends, np.int32), "count": times})

    counted = docs.select("text").mapInPandas(count, "word long, ending int, count long")
    return counted.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def ending_of(token: bytes) -> int:
    return xxhash.xxh3_64_intdigest(token[-ENDING_LETTERS:]) % ENDINGS


def known_level(counts: DataFrame, most: int) -> int:
    """The lowest level of counts that at most ``most`` words reach."""
    level, known = 1 << 20, 0
    levels = counts.groupBy(F.expr(LEVEL).alias("level")).agg(F.count("*").alias("words")).collect()
    for row in sorted(levels, key=lambda row: -row["level"]):
        if known + row["words"] > most:
            break
        level, known = row["level"], known + row["words"]
    return level


class Symbols:
    """Maps words to symbols, and holds the counts of the words that are known without a look-up.

    ``words`` are their hashes in order, ``counts`` their counts, and ``symbol`` is -1 for
    those too rare to be a symbol of their own. ``others`` holds the counts of all other words.
    """

    def __init__(self, counts: DataFrame):
        level = known_level(counts, KNOWN_WORDS)
        known = counts.where(F.expr(LEVEL) >= level).toArrow().to_pandas().sort_values("word", ignore_index=True)
        self.words, self.counts = known["word"].to_numpy(np.int64), known["count"].to_numpy(np.int64)
        frequent = np.sort(np.lexsort([self.words, -self.counts])[:FREQUENT_WORDS])
        self.frequent = len(frequent)
        self.symbol = np.full(len(known), -1, np.int32)
        self.symbol[frequent] = np.arange(self.frequent)
        rare = known[self.symbol < 0]
        self.rare_tokens = np.bincount(rare["ending"], rare["count"], ENDINGS)
        self.rare_words = np.bincount(rare["ending"], minlength=ENDINGS).astype(float)
        self.others = counts.where(F.expr(LEVEL) < level)
        for row in self.others.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
            self.rare_tokens[row["ending"]] += row["tokens"]
            self.rare_words[row["ending"]] += row["words"]
        self.total = int(self.counts[frequent].sum() + self.rare_tokens.sum())
        self.distinct = int(self.frequent + self.rare_words.sum())
        share = np.concatenate([self.counts[frequent], self.rare_tokens]) + 0.5
        self.share = share / share.sum()

    def __getstate__(self):
        """What tasks need: everything but the table of other words."""
        return {name: value for name, value in vars(self).items() if name != "others"}

    def encode(self, text: str | None):
        """Symbols of a text, which tokens are known and their counts, and hashes of the others and endings of the rare."""
        tokens = tokens_of(text)
        hashes = _signed(word_hashes(tokens))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            symbols, counts = np.where(known, self.symbol[at], -1), self.counts[at[known]]
        else:
            known, symbols, counts = np.zeros(len(hashes), bool), np.full(len(hashes), -1), self.counts
        rare = np.flatnonzero(symbols < 0)
        endings = np.array([ending_of(tokens[i]) for i in rare], np.int64)
        is_rare = symbols[known] < 0
        symbols[rare] = self.frequent + endings
        return symbols, counts, is_rare, hashes[~known], endings


def encode_documents(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """``docs`` without the text: symbols, words to look up, and the parts of both scores that need no look-up.

    ``counted_log`` belongs to the single-word score; ``word_log`` is what rare words add to
    the likelihood of their symbols.
    """
    share_of_word = np.log10(symbols.rare_tokens + SMOOTHING * (symbols.rare_words + 1))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                codes, counts, is_rare, unknown, endings = symbols.encode(text)
                logs = np.log10(counts + SMOOTHING)
                out.append((codes.astype(np.uint16).tobytes(), len(codes), len(counts), float(logs.sum()),
                            float(logs[is_rare].sum() - share_of_word[endings].sum()), unknown))
            yield batch.drop(columns="text").reset_index(drop=True).join(pd.DataFrame(
                out, columns=["symbols", "n_tokens", "n_counted", "counted_log", "word_log", "others"]))

    # Ids travel as text: pandas would round large numbers in a column that also holds NULL.
    found = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        encode, "doc_id string, held_out boolean, symbols binary, n_tokens long, n_counted long, counted_log double, "
                "word_log double, others array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def sequences(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).astype(np.int64) for x in column]


def train(encoded: DataFrame, share: np.ndarray) -> HiddenMarkov:
    """Baum-Welch over the ``symbols`` of all rows, until the likelihood stops rising.

    Every pass adds up the counts of all rows. A task sends one vector of them however many
    partitions it reads, so what a pass sends follows the size of the corpus. The first
    passes take the windows of long texts for sequences of their own, which is cheaper. Once
    they gain nothing more, further passes carry the states from window to window, so that
    the model is fitted to whole texts.
    """
    size = encoded.agg(F.sum(F.octet_length("symbols"))).first()[0] or 0
    rows = encoded.select("symbols").coalesce(-(-size // TASK_BYTES) or 1)
    model = HiddenMarkov.initial(share, STATES)
    for whole in (False, True):
        before, gains = -np.inf, True
        while gains:
            def count(batches: Iterator[pd.DataFrame], model: HiddenMarkov = model, whole: bool = whole) -> np.ndarray:
                total = np.zeros(len(model.start) * (1 + len(model.start) + model.blank) + 1)
                for batch in batches:
                    for start in range(0, len(batch), 500):
                        texts = sequences(batch["symbols"].iloc[start:start + 500])
                        cut = np.concatenate([windows(text, model.blank) for text in texts])
                        borders = model.borders(texts) if whole else None
                        for first in range(0, len(cut), 2048):
                            part = slice(first, first + 2048)
                            total += model.expected_counts(cut[part], borders and [x[part] for x in borders])
                return total

            counts = sum_over_partitions(rows, count)
            if counts is None:
                return model
            model, likelihood = model.updated(counts, share), counts[-1]
            gains, before = likelihood - before > LEAST_GAIN * abs(likelihood), likelihood
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (``doc_id``, ``text``, ``held_out``), learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, add-0.1 smoothing) and ``score`` (the
    hidden Markov model). A NULL text is an empty one, which still has an end. Repeated
    rows are scored each on their own.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs.where(~F.col("held_out"))).checkpoint()
    symbols = Symbols(counts)
    encoded = encode_documents(docs.select("doc_id", "held_out", "text"), symbols).checkpoint()
    # Row numbers are stable because they are taken from stored rows.
    encoded = encoded.withColumn("row", F.monotonically_increasing_id())
    model = train(encoded.where(~F.col("held_out")), symbols.share)

    @F.pandas_udf("double")
    def likelihood(column: pd.Series) -> pd.Series:
        parts = [model.log_likelihoods(sequences(column.iloc[i:i + 200])) for i in range(0, len(column), 200)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]) / np.log(10))

    others = encoded.select("row", F.explode("others").alias("word")).join(
        symbols.others.select("word", "count"), "word", "left")
    looked_up = others.groupBy("row").agg(
        F.count("count").alias("n_other"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(SMOOTHING))).alias("other_log"))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_counted", "counted_log", "word_log",
                            likelihood("symbols").alias("symbol_log")).join(looked_up, "row", "left")
    other_log = F.coalesce("other_log", F.lit(0.0))
    whole = float(np.log10(symbols.total + SMOOTHING * (symbols.distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_counted") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(symbols.total).cast("long").alias("train_tokens"),
        (F.col("counted_log") + other_log - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("symbol_log") + F.col("word_log") + other_log).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them, by ``crc32`` of the id, is held out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
