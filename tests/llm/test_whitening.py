"""Eigenpairs against known spectra, whitened vectors against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from thermocast.llm import whitening as w

SPECTRA = [
    [9, 8.5, 8.4999, 3, 2, 1, 0.5, 0.1, 0.01],
    [5, 5, 5, 1, 1, 0, 0, 0],       # repeated and zero eigenvalues
    [1e8, 1, 1e-3, -2, -1e8],
    [0, 0, 0],
    [2],
]


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_of_known_spectra(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spectrum),) * 2))
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = w.leading_eigenpairs(matrix, 8)
    scale = max(map(abs, spectrum)) + 1e-300
    assert np.abs(values - sorted(spectrum, reverse=True)[:8]).max() <= 1e-12 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10


def test_counts_of_a_matrix_without_diagonal():
    matrix = np.array([[0.0, 3, 0], [3, 0, 0], [0, 0, 0]])
    assert [w.count_above(matrix, s) for s in (-4, -1, 1, 4)] == [3, 2, 1, 0]


def test_whitened_equals_numpy(spark):
    """Vectors are made up; some are null or hold null or infinite entries, some repeat."""
    rng = np.random.default_rng(1)
    rows = [(i, v, "x") for i, v in enumerate((rng.normal(size=(400, 12)) * np.arange(1, 13) + 3).tolist())]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 11, "x"), (902, [float("inf")] + [1.0] * 11, "x"),
           (903, [float("nan")] + [1.0] * 11, "x")]
    df = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<float>, n string")
    x = np.floor(1024 * np.array([r[1] for r in rows + rows[:3]], np.float32).astype(float)) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = w.whiten(df.repartition(5)).toPandas()
    assert len(got) == 403 * 8 and set(got.vec_id) == set(range(400))
    assert got.identity_error.max() < 1e-10
    for c in range(8):
        part = got[got.component == c + 1].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        assert np.abs(part.whitened.to_numpy() * sign - want[:400]).max() < 1e-8
        assert np.allclose(part.explained, values[-1 - c] / values.sum(), rtol=1e-10)
    exact = [sum((403 * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(axis=0))) for r in x[:400]]
    assert part.deviation.tolist() == exact


def test_tables_without_variance(spark):
    schema = "vec_id string, embedding array<double>"
    assert w.whiten(spark.createDataFrame([], schema)).count() == 0
    assert w.whiten(spark.createDataFrame([("a", None)], schema)).count() == 0
    rows = w.whiten(spark.createDataFrame([("a", [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert len(rows) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in rows)
    mixed = w.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0]), ("c", [2.0, 2.0]), ("d", [])], schema))
    assert {r["vec_id"] for r in mixed.collect()} == {"a", "c"}
