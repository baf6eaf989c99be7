import random

import numpy as np

from meteoflow.llm import gru, toxicity
from tests.llm.rows import ODD, documents, text

# Made up: invented word stems that stand for insults.
INSULTS = ["zorgat", "zorgel", "quibbar", "quibbon"]


def test_gradients_equal_differences():
    draw = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in gru.initial(3, 4).items()}
    inputs = draw.normal(size=(6, 5, 3)).astype(np.float32)
    mask = (np.arange(6)[:, None] < draw.integers(1, 7, 5)).astype(np.float32)
    labels, importance = np.array([0, 1, 0, 1, 1]), np.ones(5)

    def loss(changed):
        score = gru.scores(gru.project(inputs.reshape(-1, 3), changed), np.arange(30).reshape(6, 5), mask, changed)
        return -np.log(np.where(labels, score, 1 - score)).mean()

    found = gru.gradients(inputs, mask, labels, weights, importance)
    for name, value in weights.items():
        at, step = (0,) * value.ndim, np.zeros_like(value)
        step[at] = 1e-2
        slope = (loss({**weights, name: value + step}) - loss({**weights, name: value - step})) / 2e-2
        assert abs(slope - found[name][at]) < 1e-3


def test_separates_held_out_texts_and_scores_odd_ones(spark):
    draw, texts = random.Random(2), []
    for k in range(300):
        words = text(k, 8).split()
        if k % 2:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(INSULTS)
        texts.append(" ".join(words))
    frame = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(201, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_texts(frame, labels).collect()}
    assert len(scores) == 300 + len(ODD) and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(200, 300)]) > 0.95
    assert toxicity.score_texts(frame, labels.limit(0)).count() == 300 + len(ODD)


def test_columns_named_like_the_labels_change_nothing(spark):
    rows = [(k, text(k, 8), 1 - k % 2, "x") for k in range(12)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int, toxic string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)], "doc_id long, toxic int")
    found = toxicity.score_texts(frame, labels).collect()
    assert sorted(found) == sorted(toxicity.score_texts(frame.select("doc_id", "text"), labels).collect())
    assert len(found) == len(rows)
