from __future__ import annotations

import numpy as np
import pytest

from slotscope.llm import whitening


def rows_of(spark, x):
    return spark.createDataFrame([(i, [int(c) for c in v], "x") for i, v in enumerate(x)], "vec_id long, x array<long>, deviation string")


def check(spark, x, n_components):
    """Fit and apply, compared with an eigendecomposition of the whole covariance."""
    df = rows_of(spark, x)
    model = whitening.fit(df, n_components)
    fitted = np.unique(x, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    k = model.components.shape[1]
    assert np.allclose(model.variances, values[::-1][:k], rtol=1e-11)
    assert model.n == len(fitted) and np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-9
    out = {r.vec_id: r for r in model.apply(df).collect()}
    sums = [int(s) for s in fitted.sum(axis=0)]
    for i, v in enumerate(x):
        assert out[i].deviation == sum((len(fitted) * int(c) - s) ** 2 for c, s in zip(v, sums))
    return model, vectors[:, ::-1][:, :k], np.array([out[i].whitened for i in range(len(x))])


def test_components_equal_full_decomposition(spark):
    rng = np.random.default_rng(2)
    x = np.floor(40 * rng.normal(size=(600, 24)) * np.linspace(1, 3, 24)).astype(np.int64) + 1_000_000
    x[100:300] = x[7]  # a vector of many copies counts once
    model, vectors, white = check(spark, x, 10)
    assert model.components.shape == (24, 10)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1, atol=1e-13)
    fitted = np.unique(x, axis=0)
    expected = (x - fitted.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    assert np.allclose(white, expected, atol=1e-9)


def test_equal_variances_are_all_found(spark):
    x = np.vstack((np.eye(9, dtype=np.int64), -np.eye(9, dtype=np.int64))) * 5 + 3
    model, _, _ = check(spark, x, 9)
    assert np.allclose(model.variances, 50 / 18)


@pytest.mark.parametrize("x, k", [([[1, 2, 3]] * 4, 0), ([[1, 2, 3], [3, 2, 1]], 1), ([[5], [6], [9]], 1),
                                  ([[i, 2 * i, -i, 7] for i in range(50)], 1)])
def test_few_dimensions(spark, x, k):
    model = whitening.fit(rows_of(spark, x), 16)
    assert model.components.shape == (len(x[0]), k)
    assert {len(r.whitened) for r in model.apply(rows_of(spark, x)).collect()} == {k}


def test_early_end_finds_the_same(spark):
    rng = np.random.default_rng(3)
    x = np.floor(1000 * rng.normal(size=(400, 60)) * 0.6 ** np.arange(60)).astype(np.int64)
    check(spark, x, 4)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(7, [0.5, -0.01]), (1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0]), (5, [1.0]), (None, [1.0, 1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = whitening.quantised(df, 64, 100)
    assert sorted((r.vec_id or 0, r.x) for r in x.collect()) == [
        (0, [164, 164]), (5, [164, 100]), (5, [164, 100]), (6, [100, 100]), (7, [132, 99])]
    assert whitening.fit(x).n == 4
    for nothing in (df.limit(0), df.where("vec_id = 1")):
        empty = whitening.quantised(nothing, 64, 100)
        assert whitening.fit(empty).apply(empty).count() == 0
