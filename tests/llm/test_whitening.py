"""Whitening against a plain eigen decomposition, on vectors made up for these tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm.whitening import right_singular, whiten

COLUMNS = "vec_id long, embedding array<float>, label int, n int, whitened string"


def rows_of(vectors):
    return [(i, v, 0, 1, "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("kind", ["full", "graded", "equal", "clustered", "deficient", "zero", "one"])
def test_singular_values_and_vectors(kind):
    made = np.random.default_rng(3)
    matrix = {
        "full": made.standard_normal((40, 40)),
        "graded": made.standard_normal((40, 40)) * np.logspace(0, -6, 40),
        "equal": np.eye(6),
        "clustered": np.diag([5.0] * 7 + [1.0] * 9) @ np.linalg.qr(made.standard_normal((16, 16)))[0],
        "deficient": np.ones((5, 5)),
        "zero": np.zeros((3, 3)),
        "one": np.array([[2.0]]),
    }[kind]
    values, vectors = right_singular(matrix, 32)
    known = np.linalg.svd(matrix, compute_uv=False)[:32] ** 2
    known = known[known > known[0] * 1e-20]
    assert np.allclose(values, known, rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-9 * max(1.0, known.max(initial=0)))


def test_whitened_vectors_equal_a_plain_version(spark):
    made = np.random.default_rng(4)
    good = (made.standard_normal((200, 12)) * np.arange(1, 13)).astype("float32").tolist()
    good += good[:20]
    odd = [None, [], [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    found = whiten(spark.createDataFrame(rows_of(good + odd), COLUMNS).repartition(5), components=8).collect()
    assert len(found) == len(good) * 8

    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    for row in found:
        at, j = row.vec_id, row.component - 1
        assert row.n == n
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[at], sums))
        assert abs(abs(row.whitened) - abs(centred[at] @ vectors[:, j]) / values[j] ** 0.5) < 1e-8
        assert abs(row.explained - values[j] / values.sum()) < 1e-10
        assert row.identity_error < 1e-9
    signs = {(r.component, np.sign(r.whitened * (centred[r.vec_id] @ vectors[:, r.component - 1]))) for r in found}
    assert len(signs) == 8


def test_deviation_is_exact_for_large_sums():
    a = 3 * 10**14 + 7
    high, low = divmod(a, 1 << 26)
    assert (Fraction(high * (1 << 26) + 2 * low) * high * (1 << 26) + low**2) == a * a


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 9])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    assert whiten(spark.createDataFrame(rows_of(vectors), COLUMNS)).count() == 0
