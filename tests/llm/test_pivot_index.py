from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotscope.llm import pivot_index


def turned(rng, x, cosine):
    """For each row of x a vector at this cosine to it."""
    z = rng.normal(size=x.shape)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    cosine = np.reshape(cosine, (-1, 1))
    return cosine * x + np.sqrt(1 - cosine ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)


def by_comparing(x):
    """(number of links, least id that links lead to) of all rows, by comparing each with each."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    roots = np.arange(len(x))
    while True:
        new = np.minimum(roots, np.where(linked, roots, len(x)).min(axis=1))
        if (new == roots).all():
            return linked, roots
        roots = new


def links_of(spark, x):
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, near string")
    out = {r.vec_id: r for r in pivot_index.link_vectors(df).collect()}
    assert len(out) == len(x) and all(r.kept == (i == r.component_id) for i, r in out.items())
    return np.array([out[i].n_links for i in range(len(x))]), np.array([out[i].component_id for i in range(len(x))])


@pytest.mark.parametrize("width, spread", [(64, None), (64, 1.0), (8, None)])
def test_links_near_the_limit_are_found(spark, width, spread):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2500, width))
    if spread:  # a few topics, one with a third of all vectors
        x = rng.normal(size=(9, width))[rng.integers(-4, 9, 2500).clip(0)] + spread * x
    x = np.vstack((x, turned(rng, x[:700], rng.uniform(0.95, 0.97, 700))))
    linked, _ = by_comparing(x)
    n_links, _ = links_of(spark, x)
    assert (n_links <= linked.sum(axis=1)).all()
    assert n_links.sum() >= 0.95 * linked.sum() > 1000


def test_large_groups_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 100)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 32))
    x = np.vstack((x, np.repeat(x[:1], 500, axis=0), turned(rng, np.repeat(x[1:2], 900, axis=0), rng.uniform(0.999, 1, 900)),
                   turned(rng, np.repeat(x[2:3], 400, axis=0), rng.uniform(0.97, 1, 400)), 3 * x[3:9]))
    linked, roots = by_comparing(x)
    n_links, components = links_of(spark, x)
    assert (n_links <= linked.sum(axis=1)).all() and n_links.sum() >= 0.99 * linked.sum()
    assert (components == roots).mean() > 0.99
    assert (n_links[300:800] == 500).all() and (n_links[800:1700] >= 890).all()


def test_two_dimensions(spark):
    """Members of one cell that are too far apart to be linked."""
    angle = np.random.default_rng(8).uniform(0, 2 * np.pi, 400)
    x = np.stack((np.cos(angle), np.sin(angle)), axis=1)
    linked, roots = by_comparing(x)
    n_links, components = links_of(spark, x)
    assert n_links.sum() >= 0.95 * linked.sum() and (n_links <= linked.sum(axis=1)).all() and (components == roots).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0]), (2, [3.0, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1e38, 1e37]), (None, [1.0, 0.0]), (10, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in pivot_index.link_vectors(df).collect())
    assert got == [(1, 2, 1, True), (2, 2, 1, False), *((i, 0, i, True) for i in range(3, 9)), (9, 2, 1, False), (10, 0, 10, True)]
    assert pivot_index.link_vectors(df.limit(0)).count() == 0
    assert [tuple(r) for r in pivot_index.link_vectors(df.where(F.col("vec_id") == 4)).collect()] == [(4, 0, 4, True)]
