"""Whitening against numpy's eigenvectors and exact integer arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from zonepulse.llm.eigen import leading_eigenpairs
from zonepulse.llm.whitening import Whitening, fit_whitening, on_grid, whiten

NAN, INF = float("nan"), float("inf")


def rotated(values, seed=3):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.zeros((3, 3)), np.array([[2.5]]), rotated([5.0] * 4 + [3.0] * 4 + [0.0] * 9),
    rotated([1 + 1e-9 * i for i in range(30)]), rotated(np.arange(70.0) ** 3),
    np.diag([3.0, 1.0, 3.0, 2.0])], ids=lambda m: str(len(m)))
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    scale = max(np.abs(expected).max(), 1)
    assert np.abs(values - expected).max() < 1e-13 * scale
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-13 * scale


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((200, 12)) * np.linspace(0.02, 0.4, 12)).round(4).tolist()
    rows += [rows[0]] * 70 + [rows[1]] * 5
    return rows + [None, [], [0.5] * 11 + [None], [NAN] * 12, [INF] + [0.1] * 11, [1.0, 2.0]]


def test_whitening_equals_a_dense_fit(spark, vectors):
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(table.repartition(5), components=8)
    got = whiten(table, model).orderBy("vec_id").toPandas()
    assert got["vec_id"].tolist() == list(range(275))
    x = np.floor(64 * np.array(vectors[:275])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert model.count == n and model.sums.tolist() == sums.tolist()
    assert [int(v) for v in got["deviation"]] == ((n * x - sums) ** 2).sum(1).tolist()
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    found = np.array(got["whitened"].tolist())
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert model.identity_error < 1e-9


def test_tables_without_variance(spark, vectors):
    schema = "vec_id long, embedding array<float>"
    empty = spark.createDataFrame([(1, None), (2, [])], schema)
    assert fit_whitening(empty) is None and whiten(empty, None).count() == 0
    alike = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    rows = whiten(alike, fit_whitening(alike)).collect()
    assert [(r.whitened, int(r.deviation)) for r in rows] == [([], 0)] * 2


def test_huge_entries_and_counts(spark):
    table = spark.createDataFrame([(1, [1e300, -0.001])], "vec_id long, embedding array<double>")
    assert on_grid(table).first()["x"] == [(1 << 30) + 1_000_000, 999_999]
    model = Whitening(10**10, np.array([10**16 + 7]), np.ones((1, 1)), np.ones(1))
    found = model.deviations(np.array([[1_000_500], [999_000]])).to_pylist()
    assert found == [(10**10 * x - 10**16 - 7) ** 2 for x in (1_000_500, 999_000)]
    exact = Fraction(500) - Fraction(7, 10**10)
    assert model.project(np.array([[1_000_500]]))[0, 0] == float(exact)
