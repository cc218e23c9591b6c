"""Near-duplicate vectors against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fundlens.llm import similar_vectors as sv

SCHEMA = "vec_id bigint, embedding array<double>, node string, n_links string"


def brute_force(vectors, least=0.95):
    linked = sv.unit(vectors) @ sv.unit(vectors).T >= least
    labels = np.arange(len(vectors))
    while True:
        lower = np.where(linked, labels, len(vectors)).min(1)
        if (lower == labels).all():
            return linked.sum(1) - 1, labels
        labels = lower


def crowds(rng):
    """Lone vectors, small groups, one large group of near copies and one of exact copies."""
    base = rng.normal(size=(900, 24))
    base[600:700] = base[:100] + rng.normal(size=(100, 24)) * .1
    base[700:850] = base[700] + rng.normal(size=(150, 24)) * .12
    base[850:] = base[850]
    return base.round(4)


@pytest.mark.parametrize("cluster,cell", [(2000, 6000), (120, 100)])
def test_same_as_brute_force(spark, monkeypatch, cluster, cell):
    monkeypatch.setattr(sv, "CLUSTER_NODES", cluster)
    monkeypatch.setattr(sv, "CELL_NODES", cell)
    vectors = crowds(np.random.default_rng(3))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, []), (None, [1.0] * 24), rows[5]]
    got = {r["vec_id"]: r for r in sv.similar_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)).collect()}
    links, roots = brute_force(vectors)
    assert set(got) == {*range(900), *range(1000, 1005)}
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(1000, 1005))
    found = np.array([got[i]["n_links"] for i in range(900)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert np.mean([got[i]["component_id"] == roots[i] for i in range(900)]) >= 0.99
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_few_vectors(spark):
    table = lambda rows: spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert sv.similar_vectors(table([])).count() == 0
    assert [tuple(r) for r in sv.similar_vectors(table([(3, [1.0, 0.0])])).collect()] == [(3, 0, 3, True)]
    got = sv.similar_vectors(table([(3, [1.0]), (4, [2.0, 0.0]), (5, [0.0, 1.0])])).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
