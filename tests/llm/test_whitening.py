"""Whitening against NumPy's eigenvalues, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from voltaframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, steps string, whitened int"


def test_eigenvectors_of_plain_repeated_and_missing_values():
    rng = np.random.default_rng(1)
    full = rng.normal(size=(60, 40))
    turned = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    for matrix in (full.T @ full, turned @ np.diag([5.0, 5, 5, 2, 0, 0]) @ turned.T, np.diag([1.0, 0, 2]), np.zeros((3, 3)), np.eye(1)):
        values, vectors = whitening.eigenvectors(matrix)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * max(np.linalg.norm(matrix), 1))
        assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-13)
        assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12 * max(np.linalg.norm(matrix), 1))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [3e38] + [1.0] * 5]
    # One vector is there very often, and must not draw the components towards it.
    return rows + odd + [rows[0]] * 300


def test_whitened_vectors_have_unit_covariance(spark, vectors):
    table = spark.createDataFrame([(i, v, "extra", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    model = whitening.fit(table, components=4)
    steps = np.floor(np.unique(np.array(vectors[:200]), axis=0) * 64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert model.n == 200 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4]) and np.allclose(model.explained, values[::-1][:4] / values.sum())
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert sorted(i for i, r in got.items() if r.whitened is None) == list(range(200, 207))
    for i in (0, 57, 300):
        exact = (np.floor(np.array(vectors[i]) * 64) + 1_000_000 - steps.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(got[i].whitened), np.abs(exact), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_tables_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame([(i, v, "extra", 1) for i, v in enumerate(rows)], SCHEMA)
    model = whitening.fit(table)
    assert [r.whitened for r in whitening.whiten(table, model).collect()] == [None if v is None else [] for v in rows]
