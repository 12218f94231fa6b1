"""Whitening against plain linear algebra, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from tickflow.llm import whitening as W

SCHEMA = "vec_id bigint, embedding array<float>, label int, deviation string, whitened string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "d", "w") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def _vectors(n: int, d: int) -> list[list[float]]:
    rng = np.random.default_rng(5)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) * 0.2).astype(np.float32).tolist()


def test_equals_plain_linear_algebra(spark):
    good = _vectors(300, 12)
    odd = [None, [], [0.5] * 11 + [None], [0.5] * 11 + [math.nan], [math.inf] + [0.1] * 11, [0.25] * 5]
    df = _frame(spark, [*good, *odd, good[0]])
    used = [*good, good[0]]
    ids = [*range(300), 306]
    model = W.fit(df)
    rows = W.whitened(df, model)
    got = {r.vec_id: r for r in rows.collect()}

    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in used]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert model.n == n and sorted(got) == ids
    for i, v in zip(ids, x):
        assert got[i].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums))
    centred = np.array(x) - np.mean(x, axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[i].whitened for i in ids])
    expected *= np.sign((found * expected).sum(0))
    assert np.abs(found - expected).max() < 1e-8
    assert np.allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-10)
    assert W.identity_error(rows, model) < 1e-9


def test_equal_eigenvalues_and_missing_variance(spark):
    corners = [[a, b, c, 0.5] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    df = _frame(spark, corners)
    model = W.fit(df)
    assert np.allclose(model.explained, [1 / 3, 1 / 3, 1 / 3, 0])
    assert np.allclose(model.components @ model.components.T, np.eye(4))
    rows = W.whitened(df, model)
    assert all(r.whitened[3] == 0 for r in rows.collect())
    assert W.identity_error(rows, model) < 1e-12


def test_sums_beyond_64_bits_stay_exact(spark):
    df = _frame(spark, [[3e15, 1.0], [-3e15, 2.0], [1e38, -5.0], [0.0, 0.0]])
    n, sums, products = W.product_sums(df, "embedding")
    x = [min(math.floor(1024 * float(np.float32(c))), 1 << 62) for c in (3e15, -3e15, 1e38, 0.0)]
    assert (n, sums[0], products[0, 0]) == (4, sum(x), sum(v * v for v in x))
    model = W.fit(df)
    assert [r.deviation for r in W.whitened(df, model).collect()] == [None] * 4


def test_polynomial_of_a_known_matrix(spark):
    assert W.characteristic_polynomial(spark, np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)) == [-15, 23, -9, 1]
    roots = W.largest_roots([-15, 23, -9, 1], 3, 20)
    assert all(abs(root - (exact << 20)) <= 1 for root, exact in zip(roots, (5, 3, 1)))


def test_equal_vectors_and_empty_tables(spark):
    for vectors, n in (([[0.5, 0.25]] * 3, 3), ([[0.5]], 1), ([], 0), ([None, []], 0)):
        df = _frame(spark, vectors)
        model = W.fit(df)
        rows = W.whitened(df, model).collect()
        assert len(rows) == n and all(r.deviation == 0 and set(r.whitened) == {0.0} for r in rows)
        assert W.identity_error(W.whitened(df, model), model) == 0
