"""The line field's marginals against a sum over all labellings, and its bounded sample, on made-up values."""

from itertools import product

import numpy as np
import pytest

from saldora.llm import quality


def enumerated(scores, moves):
    """Chance that each line is good, and the expected label pairs, by weighing every labelling."""
    good, pairs, total = np.zeros(len(scores)), np.zeros((2, 2)), 0.0
    for labels in product((0, 1), repeat=len(scores)):
        steps = list(zip(labels, labels[1:]))
        weight = np.exp(sum(s for s, y in zip(scores, labels) if y) + sum(moves[step] for step in steps))
        total += weight
        good += weight * np.array(labels)
        for step in steps:
            pairs[step] += weight
    return good / total, pairs / total


def test_marginals_equal_sum_over_all_labellings():
    random = np.random.default_rng(8)
    moves, lengths = random.normal(size=(2, 2)), [1, 2, 5, 8]
    scores = np.full((max(lengths), len(lengths)), np.nan)
    for k, n in enumerate(lengths):
        scores[:n, k] = random.normal(size=n) * 3
    good, pairs = quality.LineField(np.zeros(0), moves).marginals(scores)
    want = [enumerated(scores[:n, k], moves) for k, n in enumerate(lengths)]
    for k, n in enumerate(lengths):
        assert good[:n, k] == pytest.approx(want[k][0])
    assert pairs == pytest.approx(np.array([w[1] for w in want]))


def test_very_long_texts_are_scored_but_not_learned_from(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda texts, labels: seen.extend(texts))
    rows = [(k, "word " * (10 if k % 2 else 20_000)) for k in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    quality.train(documents, spark.createDataFrame([(k, k % 3 % 2) for k in range(40)], "doc_id long, quality int"))
    assert seen and max(map(len, seen)) == 50
