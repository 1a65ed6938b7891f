"""Singular values against NumPy's, and whitened vectors against a dense covariance matrix."""

import math
import random

import numpy as np
import pytest

from marketflow.llm import whitening
from marketflow.llm.qd_values import principal_axes


@pytest.mark.parametrize("seed", range(20))
def test_values_and_vectors_of_any_matrix(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 25))
    matrix = rng.standard_normal((n, n)) * rng.choice([0, 1, 1, 1e-5], (n, n))
    squares, axes = principal_axes(matrix, n)
    values = np.linalg.svd(matrix)[1]
    k = len(squares)
    assert np.allclose(np.sqrt(squares), values[:k], atol=1e-12 * values[0]) and (values[k:] < 1e-12).all()
    assert np.allclose(axes.T @ axes, np.eye(k), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ axes), axes * squares, atol=1e-12 * values[0] ** 2)


def test_equal_and_vanishing_values():
    rng = np.random.default_rng(1)
    turn = lambda: np.linalg.qr(rng.standard_normal((12, 12)))[0]
    squares, axes = principal_axes(turn() @ np.diag([4.0] * 3 + [2.0] * 4 + [0.0] * 5) @ turn(), 12)
    assert np.allclose(squares, [16] * 3 + [4] * 4)
    assert np.allclose(axes.T @ axes, np.eye(7), atol=1e-6)
    assert len(principal_axes(np.zeros((4, 4)), 4)[0]) == 0


def test_whitened_vectors(spark):
    random.seed(3)
    good = [[random.randrange(-500, 500) * (k + 1) for k in range(6)] for _ in range(200)]
    good += good[:50] + [[0] * 6] * 40  # repeated vectors
    rows = [(i, v, "x") for i, v in enumerate(good)] + [(None, good[0], "y"), (900, None, "y"), (901, [], "y"), (902, [1, None, 3, 4, 5, 6], "y"), (903, [1, 2], "y")]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>, whitened string").repartition(5)  # a column of the result's name
    model = whitening.fit(df, "v", 4)
    found = whitening.whiten(df, "v", model)
    assert found.columns == ["vec_id", "v", "whitened", "deviation"]
    got = {r.vec_id: r for r in found.collect()}
    assert set(got) == {None, *range(290)}
    x = np.array([*good, good[0]], float)
    c = x - x.mean(0)
    values, axes = np.linalg.eigh(c.T @ c / len(x))
    want = c @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i].whitened for i in range(290)]), np.abs(want[:290]), atol=1e-9)
    sums = [sum(v[k] for v in [*good, good[0]]) for k in range(6)]
    assert all(got[i].deviation == sum((291 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(good))
    assert np.allclose(model.variances / model.total, values[::-1][:4] / values.sum())
    assert whitening.identity_error(found, 4) < 1e-9


def test_numbers_that_are_not_finite_and_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [0.5, 2.0]), (2, [math.nan, 1.0]), (3, [math.inf, 1.0]), (4, [1.5, 2.0])], "vec_id long, v array<double>")
    model = whitening.fit(df, "v", 2)
    got = {r.vec_id: r.whitened for r in whitening.whiten(df, "v", model).collect()}
    assert set(got) == {1, 4} and np.allclose(np.abs([got[1], got[4]]), [[1], [1]])  # one direction varies
    assert whitening.fit(df.where("vec_id > 9"), "v", 2) is None
    same = whitening.fit(df.where("vec_id = 1"), "v", 2)
    assert [r.whitened for r in whitening.whiten(df, "v", same).collect()] == [[], []]
