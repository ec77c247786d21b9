"""Whitening agrees with numpy's own eigensolver, and its input may be irregular."""

from __future__ import annotations

import numpy as np
import pytest

from fareway.llm.contour import count_above, intervals, leading_eigenpairs, tridiagonal
from fareway.llm.whitening import whiten


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 40),
    10.0 ** np.linspace(-6, 3, 40),
    np.repeat([5.0, 2.0, 1.0], 14),
    np.r_[1000, 1 + 1e-6 * np.arange(39)],
    np.r_[3.0, np.zeros(9)],
    np.ones(1),
])
def test_eigenpairs_match_the_dense_solver(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:32]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * expected[0])
    parts = tridiagonal(matrix)
    assert count_above(*parts, float(expected[0]) * 1.01) == 0
    assert sum(n for _, _, n in intervals(*parts, float(expected[0]), len(expected))) >= len(expected)


def test_a_matrix_without_variance_has_no_components():
    assert len(leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_vectors_match_a_plain_version(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 40)) * np.linspace(0.2, 3, 40)).astype(np.float32)
    rows = [(n, vector.tolist(), "extra") for n, vector in enumerate(vectors)]
    nan, infinite = float("nan"), float("inf")
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 39, ""), (903, [nan] * 40, ""), (904, [infinite] + [0.0] * 39, ""), (905, [None] + [0.0] * 39, "")]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>, component string").repartition(4)
    found = whiten(table).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    matrix = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(matrix)
    whitened = (x - sums / n) @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert len(found) == n * 32 and max(row.vec_id for row in found) < 300
    signs = {row.component: np.sign(row.whitened * whitened[7, row.component - 1]) for row in found if row.vec_id == 7}
    for row in found:
        assert abs(row.whitened - signs[row.component] * whitened[row.vec_id, row.component - 1]) < 1e-8
        assert row.deviation == int(((n * x[row.vec_id] - sums) ** 2).sum()) and row.n == n
        assert abs(row.explained - values[::-1][row.component - 1] / values.sum()) < 1e-9 and row.identity_error < 1e-9


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0
    empty = whiten(table.where("false"))
    assert empty.count() == 0 and empty.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
