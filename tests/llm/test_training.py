"""Training of the language model. All symbols are made up for the test."""

from __future__ import annotations

import numpy as np

from contrail.llm import language_model
from contrail.llm.hidden_markov import HiddenMarkov, windows
from contrail.llm.language_model import train


def test_training_fits_the_later_parts_of_long_texts(spark):
    """Texts whose first 2,500 symbols hold no pattern, and whose other symbols come in runs of one topic."""
    draw = np.random.default_rng(13)
    texts = [np.concatenate([draw.integers(0, 60, 2500)] + [draw.integers(0, 10, 40) + 10 * draw.integers(0, 6)
                                                         for _ in range(60)]) for _ in range(12)]
    rows = spark.createDataFrame([(n, bytearray(text.astype(np.uint16).tobytes())) for n, text in enumerate(texts)],
                                 "doc_id long, symbols binary")
    share = np.full(60, 1 / 60)
    model = train(rows, share)
    cut = np.concatenate([windows(text, model.blank) for text in texts])
    after = model.updated(model.expected_counts(cut, model.borders(texts)), share)
    before, gained = model.log_likelihoods(texts).sum(), after.log_likelihoods(texts).sum()
    assert gained - before <= 2e-4 * abs(before)


def test_counts_of_windows_add_up_to_those_of_whole_texts():
    """Texts cut into windows give the counts of a plain forward-backward pass over each whole text."""
    draw = np.random.default_rng(5)
    share = np.full(9, 1 / 9)
    model = HiddenMarkov.initial(share, 3)
    texts = [draw.integers(0, 9, size) for size in (1, 63, 64, 65, 200, 0, 500)]
    cut = np.concatenate([windows(text, model.blank) for text in texts])
    found = model.expected_counts(cut, model.borders(texts))

    start, moves, emitted, likelihood = np.zeros(3), np.zeros((3, 3)), np.zeros((9, 3)), 0.0
    for text in filter(len, texts):
        ahead = [model.start]
        for symbol in text:
            step = (ahead[-1] @ model.move) * model.emit[symbol]
            likelihood += np.log(step.sum())
            ahead.append(step / step.sum())
        back = np.ones(3)
        for t in range(len(text) - 1, -1, -1):
            emitted[text[t]] += ahead[t + 1] * back / (ahead[t + 1] @ back)
            pair = ahead[t][:, None] * model.move * (model.emit[text[t]] * back)
            moves += pair / pair.sum()
            back = model.move @ (model.emit[text[t]] * back)
            back /= back.sum()
        start += ahead[0] * back / (ahead[0] @ back)
    np.testing.assert_allclose(found, np.concatenate([start, moves.ravel(), emitted.ravel(), [likelihood]]))


def test_words_beyond_the_known_ones_are_looked_up(spark, monkeypatch):
    """Scores don't depend on how many word counts travel with the tasks."""
    texts = ["a b c d", "a b c", "a b e f g", None, "", "a a h i"]
    docs = spark.createDataFrame([(n, text, n == 5) for n, text in enumerate(texts)],
                                 "doc_id long, text string, held_out boolean")
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 2)

    def scores(known: int):
        monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
        rows = language_model.score_documents(docs).orderBy("doc_id").collect()
        assert [row["n_known"] for row in rows] == [5, 4, 6, 1, 1, 3]
        return [[row["base_score"], row["score"]] for row in rows]

    np.testing.assert_allclose(scores(3), scores(100))
