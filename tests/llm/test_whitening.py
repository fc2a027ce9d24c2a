"""Whitened vectors against a dense decomposition, and the eigenvector solver on matrices with known answers."""

import math

import numpy as np
import pytest

from skyfare.llm.eigen import leading_eigenpairs
from skyfare.llm.whitening import whiten


def dense(vectors, k):
    """Whitened rows by a full decomposition, up to each component's sign."""
    x = np.floor(64 * np.asarray(vectors, np.float64))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    return (x - fit.mean(axis=0)) @ directions[:, :k] / np.sqrt(values[:k]), values / values.sum(), x.astype(int), fit.astype(int)


def whitened_matrix(rows, ids, k):
    found = np.full((len(ids), k), np.nan)
    for row in rows:
        found[ids.index(row.vec_id), row.component - 1] = row.whitened
    return found


@pytest.mark.parametrize("n, size, k", [(400, 24, 5), (300, 90, 4), (50, 3, 16)])
def test_equals_dense_decomposition(spark, n, size, k):
    random = np.random.default_rng(n)
    vectors = (random.standard_normal((n, size)) * np.linspace(3, 1, size)).astype(np.float32)
    vectors[n // 2:n // 2 + 9] = vectors[0]
    rows = whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"), k).collect()
    k = min(k, size)
    expected, explained, x, fit = dense(vectors, k)
    found = whitened_matrix(rows, list(range(n)), k)
    signs = np.sign((found * expected).sum(axis=0))
    assert len(rows) == n * k
    assert np.allclose(found, expected * signs, atol=1e-8)
    assert {(r.component, round(r.explained, 10)) for r in rows} == {(i + 1, round(explained[i], 10)) for i in range(k)}
    assert {r.n for r in rows} == {len(fit)} and max(r.identity_error for r in rows) < 1e-9
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == deviations[r.vec_id] for r in rows)


def test_unusable_vectors_and_repeated_rows(spark):
    good = [[0.5, 1.0], [1.5, -1.0], [2.0, 3.0], [2.0, 3.0]]
    bad = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [math.inf, 0.0], [1e30, 0.0]]
    rows = [(i, v, "kept") for i, v in enumerate(good + bad)] + [(None, good[0], "kept"), (0, good[0], "kept")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = whiten(df).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.component) for r in found) == sorted(
        [(False, i, c) for i in (0, 0, 1, 2, 3) for c in (1, 2)] + [(True, 0, 1), (True, 0, 2)])
    assert {r.n for r in found} == {3}


def test_empty_tables_and_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    df = spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten(df).collect()} == {None}


@pytest.mark.parametrize("values", [np.linspace(70, 66, 150), np.r_[np.full(7, 5.0), np.linspace(4, 1, 143)], np.zeros(9), np.ones(1)])
def test_solver_reaches_full_precision(values):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, len(values), 6)
    assert np.allclose(found, values[:6], rtol=0, atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
