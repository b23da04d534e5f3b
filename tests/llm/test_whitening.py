"""Whitened components against NumPy's full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from chainyard.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table_of(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in vectors], SCHEMA)


def made_up_vectors(width=12):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, width)) @ np.diag(np.linspace(3, 0.5, width)) + 5
    return [[float(np.float32(c)) for c in v] for v in base]


def check(rows, vectors, components=4):
    """``rows`` are those of usable ``vectors``, a list of (vec_id, entries)."""
    x = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = sorted((r.vec_id is None, r.vec_id, r.component, r.n, r.deviation) for r in rows)
    deviations = [int(((n * row - sums) ** 2).sum()) for row in x]
    assert found == sorted((i is None, i, c + 1, n, d) for (i, _), d in zip(vectors, deviations) for c in range(components))
    by_id = {(r.vec_id, r.component): r for r in rows}
    for c in range(components):
        e, axis = values[-1 - c], axes[:, -1 - c]
        want = (x - sums / n) @ axis / np.sqrt(e)
        got = np.array([by_id[i, c + 1].whitened for i, _ in vectors])
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-10
        assert by_id[vectors[0][0], c + 1].explained == pytest.approx(e / values.sum(), rel=1e-12)
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-12


def test_matches_full_decomposition(spark):
    vectors = list(enumerate(made_up_vectors()))
    usable = vectors + [(500 + i, v) for i, v in vectors[:40]] + [(7, vectors[7][1]), (901, [0.0] * 12), (None, vectors[3][1])]
    odd = [(902, None), (903, []), (904, [float("nan")] * 12), (905, [float("inf")] + [1.0] * 11), (906, [None] + [1.0] * 11), (907, [1.0] * 3)]
    check(whitening.whitened(table_of(spark, usable + odd)).collect(), usable)


def test_fewer_dimensions_than_components(spark):
    vectors = [(i, v[:2]) for i, v in enumerate(made_up_vectors())]
    check(whitening.whitened(table_of(spark, vectors)).collect(), vectors, components=2)


def test_without_variance_there_are_no_rows(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened(table_of(spark, vectors)).isEmpty()


def test_deviation_beyond_a_long_is_null(spark):
    vectors = [(1, [1e12, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.0])]
    rows = whitening.whitened(table_of(spark, vectors)).collect()
    assert {r.vec_id: r.deviation for r in rows}[1] is None and len(rows) == 3


@pytest.mark.parametrize("width, scales", [(64, np.ones(64)), (300, np.logspace(0, -6, 300)), (400, np.ones(400)), (6, np.zeros(6))])
def test_search_reaches_double_precision(width, scales):
    x = np.random.default_rng(4).normal(size=(1000, width)) * scales
    matrix = np.cov(x.T, bias=True)
    values, vectors = whitening.leading_pairs(lambda columns: matrix @ columns, width, 4)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:4]).max() <= 1e-13 * values[0]
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-13 * values[0]
