"""Whitening against numpy and exact fractions. All vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from barsight.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, component string"


def _table(spark, vectors):
    return spark.createDataFrame(
        [(i, v, 0, "extra") for i, v in enumerate(vectors)], SCHEMA)


def _expected(points):
    fit = np.unique(np.array(points), axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    return fit, values[::-1], directions[:, ::-1]


def test_whitening_matches_numpy_and_ignores_unusable_rows_and_copies(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6))).tolist()
    vectors += [vectors[0]] * 40
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0], []]
    table = whitening.whole_numbers(_table(spark, vectors + odd))
    points = {r["vec_id"]: r["x"] for r in table.collect()}
    single = np.array(vectors, "f4").astype(float)
    assert points == {i: (np.floor(64 * v).astype(int) + 1_000_000).tolist()
                      for i, v in enumerate(single)}

    rows = whitening.whiten(table, components=4).collect()
    fit, values, directions = _expected(list(points.values()))
    n, sums = len(fit), fit.sum(axis=0)
    assert len(rows) == len(vectors) * 4
    for k in range(4):
        mine = sorted((r for r in rows if r["component"] == k + 1), key=lambda r: r["vec_id"])
        white = np.array([r["whitened"] for r in mine])
        wanted = (np.array([points[r["vec_id"]] for r in mine]) - sums / n) @ directions[:, k]
        wanted /= np.sqrt(values[k])
        assert min(abs(white - wanted).max(), abs(white + wanted).max()) < 1e-8
        assert mine[0]["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * x - int(s))**2 for x, s in zip(points[r["vec_id"]], sums))


def test_covariance_is_exact_for_large_values():
    points = [[2**39, -2**39, 5], [2**39 + 1, 2**39, 5], [3, -7, 6], [2**40, 1, 2**40]]
    n, columns = len(points), list(zip(*points))
    centre = [sum(c) // n for c in columns]
    centred = np.array([[v - m for v in c] for c, m in zip(columns, centre)], "i8")
    got = whitening.covariance([int(s) for s in whitening.polarised_squares(centred)],
                               [sum(c) % n for c in columns], n)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            exact = Fraction(sum(x * y for x, y in zip(a, b)), n) - Fraction(sum(a) * sum(b), n * n)
            assert got[i, j] == float(exact)


def test_tables_without_vectors_or_variance(spark):
    assert whitening.whiten(whitening.whole_numbers(_table(spark, []))).count() == 0
    assert whitening.whiten(whitening.whole_numbers(_table(spark, [None, None]))).count() == 0
    rows = whitening.whiten(whitening.whole_numbers(_table(spark, [[1.0, 2.0]] * 3))).collect()
    assert len(rows) == 6
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"])
            for r in rows} == {(1, 0, None, None, None)}


def test_directions_without_variance_hold_null(spark):
    rows = whitening.whiten(whitening.whole_numbers(
        _table(spark, [[a, 2 * a, 1.0] for a in (0.0, 1.0, 3.0)]))).collect()
    assert {r["component"] for r in rows if r["whitened"] is None} == {2, 3}
    assert all(r["identity_error"] < 1e-9 for r in rows)


def test_registered_query_on_odd_rows(spark, odd_dir):
    rows = whitening.whitened_embeddings(spark, odd_dir).collect()
    assert rows and {r["component"] for r in rows} == set(range(1, 17))
    assert rows[0]["identity_error"] < 1e-4
