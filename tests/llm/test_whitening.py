"""Whitened vectors against numpy's eigenvectors, with odd rows. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from vacancylake.llm.whitening import eigenvalues_above, leading_components, whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, n string, x int"


def made_up_vectors(count=300, size=6) -> np.ndarray:
    draw = np.random.default_rng(3)
    return (draw.standard_normal((count, size)) * np.array([3, 2, 1.5, 1, 0.5, 0.2])[:size]).astype(np.float32)


def test_equals_a_dense_eigendecomposition(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), None, None) for i in range(200)]
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    rows += [(2000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[1].tolist(), None, None)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * (300 + 200 + 1)
    assert set(got.n) == {n}
    for k in range(1, 5):
        part = got[got.component == k].set_index("id")
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        ours = part.whitened[range(300)].to_numpy()
        assert min(np.abs(ours - expected).max(), np.abs(ours + expected).max()) < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert int(part.deviation[7]) == int(((n * x[7] - sums) ** 2).sum())
        assert part.whitened[1005] == part.whitened[0]
    assert got.identity_error.iloc[0] < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [[1e7 * i, 3.0, -2e7 * i * i] for i in range(40)]
    got = whiten(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)).toPandas()
    x = [[int(np.floor(float(np.float32(c)) * 256)) for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    expected = {i: sum((40 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r.id: int(r.deviation) for r in got.itertuples()} == expected
    assert set(got.component) == {1, 2}


def test_counts_eigenvalues_of_indefinite_matrices():
    draw = np.random.default_rng(1)
    for size in (1, 2, 5, 12):
        a = draw.standard_normal((size, size))
        a = a + a.T
        values = np.linalg.eigvalsh(a)
        for shift in [-3.0, 0.0, 0.7, *((values[1:] + values[:-1]) / 2)]:
            assert eigenvalues_above(a, shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_equal_and_close_eigenvalues():
    draw = np.random.default_rng(2)
    basis, _ = np.linalg.qr(draw.standard_normal((8, 8)))
    for spectrum in ([5, 5, 5, 1, 1, 0, 0, 0], [5, 5 - 1e-9, 3, 2, 1, 1, 1, 1], [7, 0, 0, 0, 0, 0, 0, 0]):
        matrix = basis @ np.diag(np.array(spectrum, float)) @ basis.T
        values, vectors = leading_components((matrix + matrix.T) / 2)
        expected = [v for v in spectrum[:4] if v > 0]
        assert values == pytest.approx(expected, rel=1e-9)
        assert np.abs(vectors.T @ vectors - np.eye(len(expected))).max() < 1e-10
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-7


def test_tables_without_variance_or_rows(spark):
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)).count() == 0
    empty = whiten(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns[0] == "id"


def test_stored_embeddings(spark, sf_tiny):
    got = whitened_embeddings(spark, sf_tiny).toPandas()
    assert got.identity_error.max() < 1e-4 and set(got.component) == {1, 2, 3, 4}
    assert got.groupby("component").explained.first().is_monotonic_decreasing
