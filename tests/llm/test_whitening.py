"""Whitened embeddings against numpy's eigenvectors, and the exact polynomial against known spectra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from netpulse.llm import exact_spectrum as es
from netpulse.llm import whitening as wh


def polynomial(matrix):
    primes = es.primes_for(matrix)
    return es.combine(es.polynomials_modulo(matrix, primes), primes)


def test_polynomial_has_the_given_roots():
    rng = np.random.default_rng(2)
    lower = np.tril(rng.integers(-3, 4, (6, 6)), -1) + np.eye(6, dtype=int)
    inverse = np.rint(np.linalg.inv(lower)).astype(int)
    matrix = (lower @ np.diag([7, 7, 3, 1, 0, 0]) @ inverse).tolist()
    assert polynomial(matrix) == np.rint(np.poly([7, 7, 3, 1, 0, 0])).astype(int)[::-1].tolist()
    assert [r / 2 ** es.ROOT_BITS for r in es.leading_roots(polynomial(matrix), 9)] == [7, 7, 3, 1]


def test_roots_that_doubles_cannot_tell_apart():
    big = 10 ** 20
    matrix = [[big, 1, 0], [1, big, 0], [0, 0, big]]
    roots = es.leading_roots(polynomial(matrix), 3)
    assert [r - (big << es.ROOT_BITS) for r in roots] == [1 << es.ROOT_BITS, 0, -1 << es.ROOT_BITS]
    vectors = np.array(list(es.eigenvectors(matrix, roots)))
    half = math.sqrt(0.5)
    assert np.allclose(np.abs(vectors), [[half, half, 0], [0, 0, 1], [half, half, 0]], atol=1e-15)


@pytest.mark.parametrize("matrix", [np.diag([4, 4, 4, 1]), np.array([[0, 0, 2], [0, 5, 0], [2, 0, 9]]) + 4 * np.eye(3, dtype=int)])
def test_vectors_are_unit_and_at_right_angles(matrix):
    cells = matrix.tolist()
    roots = es.leading_roots(polynomial(cells), 4)
    vectors = np.array(list(es.eigenvectors(cells, roots)))
    assert np.allclose(vectors @ vectors.T, np.eye(len(matrix)), atol=1e-15)
    assert np.allclose(vectors @ matrix, vectors * (np.array(roots, float) / 2 ** es.ROOT_BITS)[:, None], atol=1e-14)


def made_up_vectors():
    """Random correlated vectors and odd rows: NULL, NaN, infinite, huge and short ones, repeats."""
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6))).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(good)] + [(3, good[3], "clash"), (None, good[5], "clash")]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1e300] * 6, [1.0, 2.0], []]
    return rows, [(1000 + i, v, "clash") for i, v in enumerate(odd)]


def test_whitened_rows_match_numpy(spark):
    good, odd = made_up_vectors()
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, vector string")
    vectors = wh.fixed_point(table, offset=50)
    fitted = wh.fit_whitening(vectors, 4)
    out = wh.whiten(vectors, fitted)
    x = np.array([[math.floor(1024 * c) + 50 for c in v] for _, v, _ in good])
    assert fitted.n == len(x) and fitted.sums == x.sum(axis=0).tolist()
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = sorted(out.collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    order = sorted(range(len(good)), key=lambda i: (good[i][0] is None, good[i][0]))
    found = np.array([r.whitened for r in got])
    assert np.allclose(found * np.sign((found * want[order]).sum(axis=0)), want[order], atol=1e-10)
    assert [r.deviation for r in got] == [int(((len(x) * x[i] - x.sum(axis=0)) ** 2).sum()) for i in order]
    assert wh.identity_error(out, 4) < 1e-12
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())


def test_large_entries_stay_exact(spark):
    x = [[10 ** 14, 1], [-10 ** 14, 3], [10 ** 14 - 1, 1]]
    vectors = spark.createDataFrame(list(enumerate(x)), "vec_id int, vector array<long>")
    fitted = wh.fit_whitening(vectors)
    assert fitted.sums == [10 ** 14 - 1, 5]
    assert [r.deviation for r in wh.whiten(vectors, fitted).collect()] == [None] * 3  # beyond a long
    assert wh.identity_error(wh.whiten(vectors, fitted), 1) < 1e-12


def test_without_rows_or_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    for rows, n in ((table, 2), (table.limit(0), 0)):
        vectors = wh.fixed_point(rows)
        fitted = wh.fit_whitening(vectors)
        assert fitted.n == n and not fitted.explained
        assert [r.whitened for r in wh.whiten(vectors, fitted).collect()] == [[]] * n
        assert wh.identity_error(wh.whiten(vectors, fitted), 0) is None
