"""Linked vectors and connected components against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesflow.functions.components import components
from salesflow.llm.vector_duplicates import linked_vectors


def _least(nodes, edges):
    group = {n: n for n in nodes}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_of_chains_and_random_graphs(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(110)] + [(300 + k, 301 + k) for k in range(40)] + [(5, 5)]
    want = _least({n for e in edges for n in e}, edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(n, n) == c for n, c in want.items())


@pytest.mark.parametrize("block", [1000, 20])
def test_linked_vectors_equal_all_pairs(spark, block):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 32))
    near = [(c + draw.normal(size=32) * 0.12).tolist() for c in centres for _ in range(6)]
    crowd = [(centres[0] + draw.normal(size=32) * 0.05).tolist() for _ in range(80)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 31, near[0], near[0], [2 * x for x in near[1]], [float("inf")] * 32]
    rows = [(k, v, 0, 0) for k, v in enumerate(near + crowd + odd)] + [(None, near[2], 0, 0)]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, row long, size long").repartition(3), block=block).collect()
    good = [k for k, (_, v, *_) in enumerate(rows) if v and len(v) == 32 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = np.array([rows[k][1] for k in good], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    links = dict.fromkeys(range(len(rows)), 0) | dict(zip(good, (alike.sum(axis=1) - 1).tolist()))
    found = sum(r.n_links for r in got)
    assert 0.9 * sum(links.values()) <= found <= sum(links.values())
    by_id = {r.vec_id: r for r in got}
    assert len(got) == len(rows) and all(by_id[k].n_links <= n for k, n in links.items() if k in by_id)
    assert all(by_id[k].n_links == 0 and by_id[k].component_id == k and by_id[k].kept for k in range(320, 325))
    assert len({by_id[k].component_id for k in range(240, 320)}) == 1


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
