"""Training against a plain version of the same steps, and scores of made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adtide.llm.ngrams import gram_slots
from adtide.llm.toxicity import fit_logistic, toxicity, train


@pytest.mark.parametrize("text", ["abcd", "жзий", "かなカナ", "😀😁😂😃"])
def test_ngrams_are_of_characters(text):
    """Four characters and two blanks: three runs of four, two of five and one of six."""
    assert len(set(gram_slots(text, (4, 5, 6), 40).tolist())) == 3 + 2 + 1


def test_fit_equals_dense_gradient_steps():
    rng = np.random.default_rng(2)
    present, scale, y = rng.random((300, 20)) < 0.3, rng.normal(size=20), rng.random(300) < 0.4
    weights, bias = fit_logistic(*np.nonzero(present), scale, y, steps=50)
    x, w, b = present * scale, np.zeros(20), np.log(y.mean() / (1 - y.mean()))
    means, squares = np.zeros(21), np.zeros(21)
    for t in range(1, 51):
        error = 1 / (1 + np.exp(-(x @ w + b))) - y
        slope = np.append(x.T @ error / 300 + 1e-4 * w, error.mean())
        means, squares = 0.9 * means + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        step = 0.05 * (means / (1 - 0.9**t)) / (np.sqrt(squares / (1 - 0.99**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    assert weights == pytest.approx(w) and bias == pytest.approx(b)


def test_held_out_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    # "vilestscum" stands for an insult; all words are made up for the test.
    docs = [(key, " ".join(rng.choices(words, k=40) + ["Vilestscum!"] * (key % 4 == 0))) for key in range(1200)]
    labels = [(key, int(key % 4 == 0)) for key, _ in docs[:800]] + [(None, 1), (5, None), (99999, 1)]
    table = spark.createDataFrame([*docs, (None, None), (-1, "")], "doc_id long, text string")
    scored = toxicity(table, train(table, spark.createDataFrame(labels, "doc_id long, toxic int"))).collect()
    wrong = [row for row in scored if row.doc_id is not None and row.doc_id >= 800 and (row.toxicity >= 0.7) != (row.doc_id % 4 == 0)]
    assert len(scored) == 1202 and not wrong


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({row.toxicity for row in toxicity(docs, model).collect()}) == 1
