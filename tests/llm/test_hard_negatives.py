"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fundlens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    longest = max(len(v) for _, v, _ in rows)
    whole = {i: (label, np.array([math.floor(256 * x) for x in v] + [0] * (longest - len(v)), dtype=object)) for i, v, label in rows}
    out = []
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        score = {i: int((v * vector).sum()) for i, (_, v) in whole.items()}
        ranked = sorted((i for i in whole if i != anchor), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == label][:positives]:
            fits = [i for i in ranked if whole[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(anchor, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fits[:negatives])]
    return out


@pytest.mark.parametrize("size", [1.0, 90_000.0])
def test_same_as_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30)
    rng = np.random.default_rng(7)
    groups = rng.normal(size=(6, 12))
    vectors = (groups[rng.integers(0, 6, 500)] + rng.normal(size=(500, 12)) * .4).round(2) * size
    vectors[40:90] = vectors[40]  # many ties
    vectors[90] = 0
    rows = [(i, v.tolist()[:9] if i % 50 == 3 else v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(500, groups[0].tolist(), 77)]  # an anchor alone with its label
    odd = [(600, None, 1), (601, [float("nan")] * 12, 1), (602, [None] * 12, 1), (603, [1.0] * 12, None), (None, [1.0] * 12, 1),
           (604, [], 1), (605, [1e30] * 12, 1), rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = hard_negatives.mine_negatives(table, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows, lambda i: i % 10 == 0))


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "x"), (1, [-1.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine_negatives(table, lambda i: i == 0).count() == 0
    assert hard_negatives.mine_negatives(table.limit(0), lambda i: i == 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (20, 10)), rng.integers(-300, 300, (30, 10))
    exact = a @ b.T
    for level in range(len(hard_negatives.LEVELS)):
        least, largest = hard_negatives.Summaries(a).bounds(hard_negatives.Summaries(b), level, slice(0, 20), np.arange(30))
        assert (least <= exact).all() and (exact <= largest).all()
