"""Whitening against numpy's eigenvalues, and its exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import eigenvalues_above, exact_moments, leading_eigenpairs, whiten

TABLE = "vec_id long, vector array<bigint>"


def random_matrix(values, seed=0):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [5, 5, 5, 1, 1], [1e6, 1, 1e-3, 1e-4], [3, 0, 0], [2], [7, 7 - 1e-7, 7 - 2e-7, 1]])
def test_eigenpairs(values):
    values = np.array(values, dtype=float)
    matrix = random_matrix(values)
    matrix = (matrix + matrix.T) / 2
    for shift in (0.3, 2.5, 6.0):
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    found, axes = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, values[values > 0][:4], rtol=1e-6, atol=1e-9)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-12 * values[0])
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)


def test_counts_with_an_empty_diagonal():
    assert eigenvalues_above(np.array([[0.0, 2.0, 0.0], [2.0, 0.0, 0.0], [0.0, 0.0, -1.0]]), 0.0) == 1


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 5)) @ rng.standard_normal((5, 5)) * 40).astype(np.int64) + 1_000_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], TABLE).repartition(4)
    n, _, _, covariance = exact_moments(table)
    centred = vectors - vectors.mean(axis=0)
    assert n == 400 and np.allclose(covariance, centred.T @ centred / n, rtol=1e-12)
    rows = whiten(table, 3).toPandas().sort_values(["vec_id", "component"])
    values, axes = np.linalg.eigh(covariance)
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = rows["whitened"].to_numpy().reshape(400, 3)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and np.allclose(np.abs((got * want).mean(axis=0)), 1)
    assert np.allclose(rows["explained"][:3], values[::-1][:3] / values.sum())
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].iloc[0] < 1e-9
    deviation = ((n * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    assert (rows["deviation"].to_numpy()[::3] == deviation).all()


def test_odd_tables(spark):
    def whitened(rows):
        return whiten(spark.createDataFrame(rows, TABLE)).collect()

    assert whitened([]) == [] and whitened([(1, [3, 4])]) == [] and whitened([(1, []), (2, [])]) == []
    assert whitened([(1, [3, 4]), (2, [3, 4])]) == []
    # One direction of variance gives one component; the vector of another length is left out.
    rows = whitened([(1, [0, 5]), (2, [2, 5]), (2, [2, 5]), (4, [0, 5]), (5, [1])])
    assert sorted((r.vec_id, r.component, round(r.whitened, 12)) for r in rows) == [(1, 1, -1.0), (2, 1, 1.0), (2, 1, 1.0), (4, 1, -1.0)]
