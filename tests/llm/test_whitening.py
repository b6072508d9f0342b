"""Whitening equals a dense eigendecomposition, and its figures are exact."""

from __future__ import annotations

import numpy as np
import pytest

from tickwright.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("size,count", [(5, 32), (64, 32), (200, 20)])
def test_components_reach_double_precision(size, count):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((1000, size)) * np.linspace(3, 1, size)
    matrix = np.cov(vectors.T)
    values, directions = leading_components(lambda w: matrix @ w, size, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-10


def test_equal_eigenvalues_and_low_rank():
    values, directions = leading_components(lambda w: 2.0 * w, 50, 8)
    assert np.allclose(values, 2) and np.allclose(directions.T @ directions, np.eye(8))
    line = np.ones((60, 1))
    values, _ = leading_components(lambda w: line @ (line.T @ w), 60, 4)
    assert np.allclose(values, [60, 0, 0, 0], atol=1e-9)


def test_rows_equal_a_dense_whitening(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 40)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 40, 1), (902, [None] * 40, 1), (903, [1.0] * 3, 1), (904, [], 1), (905, [float("inf")] * 40, 1)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(64 * vectors.astype(float)).astype(np.int64)
    assert len(got) == 300 * 32 and (got.n == 300).all() and got.identity_error.max() < 1e-9
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (got.deviation.to_numpy().reshape(300, 32) == deviation[:, None]).all()
    covariance = np.cov(whole.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    want = (whole - whole.mean(axis=0)) @ directions / np.sqrt(values)
    found = got.whitened.to_numpy().reshape(300, 32)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained.to_numpy()[:32], values / np.trace(covariance))


def test_vectors_without_variance_have_no_components(spark):
    rows = [(i, [0.5, 1.0], 0) for i in range(5)]
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    # Repeated and very large, but usable, vectors; the deviation no longer fits a long.
    large = whiten(spark.createDataFrame([*rows, (9, [1e9, 1.0], 0), (9, [1e9, 1.0], 0)], SCHEMA)).collect()
    assert len(large) == 7 and large[0].deviation is None
