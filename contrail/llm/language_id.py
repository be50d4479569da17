"""Language identification in two steps: the language family first, then the language within it.

Both steps vote between pairs of classes with linear support vector machines over hashed
character and word n-grams.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from contrail.llm.sampling import labelled_sample
from contrail.llm.text import ngram_counts, unit_features
from contrail.sources.tables import read_table

# Families of frequent written languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNDETERMINED = "und"
FEATURES = 4096
# Training rows per language; beyond 64 languages each may have fewer.
ROWS_PER_LANGUAGE = 500


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str | None) -> np.ndarray:
    """Unit vector of the n-grams of a lower-cased whole text."""
    return unit_features(ngram_counts(text.lower() if text else None, FEATURES, (1,), (1, 2, 3)))


def fit_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 15) -> np.ndarray:
    """Weights of a linear SVM (squared hinge loss) by dual coordinate descent."""
    sign = np.where(positive, 1.0, -1.0)
    dual, weights = np.zeros(len(rows)), np.zeros(rows.shape[1])
    slack = 1 / (2 * cost)
    curvature = np.einsum("ij,ij->i", rows, rows) + slack
    shuffled = np.random.default_rng(0)
    for _ in range(epochs):
        for i in shuffled.permutation(len(rows)):
            gradient = sign[i] * (rows[i] @ weights) - 1 + slack * dual[i]
            step = max(-dual[i], -gradient / curvature[i])
            if step:
                dual[i] += step
                weights += step * sign[i] * rows[i]
    return weights


class PairwiseVote:
    """One linear SVM for each pair of classes; the class with the most support wins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            chosen = np.isin(labels, (self.classes[a], self.classes[b]))
            weights.append(fit_svm(rows[chosen], labels[chosen] == self.classes[a]).astype(np.float32))
        self.weights = np.array(weights, np.float32).reshape(len(self.pairs), rows.shape[1])

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The winner and its weakest support against another class (0 to 1)."""
        support = np.ones((len(self.classes), len(self.classes)))
        for (a, b), margin in zip(self.pairs, self.weights @ row):
            support[a, b] = 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))
            support[b, a] = 1 - support[a, b]
        best = int(support.sum(1).argmax())
        return self.classes[best], float(support[best].min())


class LanguageModel:
    """Family vote, then a vote between the languages of that family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(x) for x in languages], object)
        self.families = PairwiseVote(rows, families) if len(rows) else None
        self.languages = {f: PairwiseVote(rows[families == f], languages[families == f]) for f in set(families)}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = features(text)
        family, sure = self.families.predict(row)
        language, surer = self.languages[family].predict(row)
        return language, sure * surer


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: features(text).tobytes())


def fit_languages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", language: str = "lang",
                  per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language: at most ``per_language`` of each, chosen by a hash of the id.

    An empty table gives a model that knows no language and answers ``und``.
    """
    known = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    sample = labelled_sample(known.where(F.col("text").isNotNull()), "id", "language", per_language)
    got = sample.select("id", "language", _features("text").alias("features")).collect()
    got.sort(key=lambda row: (row["language"], str(row["id"]), bytes(row["features"])))
    rows = np.array([np.frombuffer(row["features"], np.float32) for row in got]).reshape(-1, FEATURES)
    return LanguageModel(rows, np.array([row["language"] for row in got], object))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A text that is NULL or has no letter gives ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced, the others kept."""
    found = predict_language(model, docs["text"])
    return docs.drop("lang_pred", "score").withColumns({"lang_pred": found["lang_pred"], "score": found["score"]})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose ``crc32`` of the id leaves 2 when divided by 4 are held out of the
    training, which lets the accuracy be measured on them.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
