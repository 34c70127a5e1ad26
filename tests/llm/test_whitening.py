"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from docshift.llm import whitening


def test_minres_solves_an_indefinite_system():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((12, 12))
    a = a + a.T
    b = rng.standard_normal((12, 3))
    assert np.allclose(a @ whitening.minres(lambda x: a @ x, b, 40), b, atol=1e-6)


@pytest.mark.parametrize("size, count", [(200, 10), (5, 16), (1, 1), (40, 16)])
def test_axes_have_residuals_at_rounding_error(size, count):
    rng = np.random.default_rng(size)
    x = rng.standard_normal((3 * size, size)) * np.linspace(1, 3, size)
    a = x.T @ x / len(x)
    values, axes = whitening.leading_axes(lambda u: a @ u, size, count)
    exact = np.linalg.eigvalsh(a)[::-1][:count]
    assert np.allclose(values, exact, rtol=1e-12)
    assert np.abs(a @ axes - axes * values).max() < 1e-13 * size * exact[0] and np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12


def test_equal_variances_and_axes_without_variance():
    a = np.diag([4.0, 4, 4, 2, 0, 0])
    values, axes = whitening.leading_axes(lambda u: a @ u, 6, 5)
    assert np.allclose(values, [4, 4, 4, 2, 0], atol=1e-12) and np.allclose(a @ axes, axes * values, atol=1e-12)


@pytest.mark.parametrize("kind, offset", [("bigint", 1_000_000), ("double", 0)])
def test_whitened_vectors_equal_a_dense_decomposition(spark, kind, offset):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 9) + offset
    x[:, 5] = x[:, 4]  # one axis without variance
    convert = int if kind == "bigint" else float
    rows = [(k, [convert(v) for v in r]) for k, r in enumerate(x)]
    rows += [(k + 1000, rows[7][1]) for k in range(50)]  # copies don't bend the axes
    odd = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [convert(1)])]
    if kind == "double":
        odd += [(2004, [float("nan")] * 12), (2005, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, f"vec_id bigint, vector array<{kind}>")
    model = whitening.fit(table, 16)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, axes = values[::-1][:11], axes[:, ::-1][:, :11]
    assert model.n == len(distinct) and np.allclose(model.variances, values, rtol=1e-9) and model.identity_error < 1e-9
    assert np.isclose(model.total, centred.var(0).sum())
    found = {r.vec_id: np.array(r.whitened) for r in whitening.whiten(table, model, ["vec_id"]).collect()}
    assert set(found) == {k for k, _ in rows}
    expected = (x - distinct.mean(0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs([found[k] for k in range(300)]), np.abs(expected), atol=1e-6)


def test_no_vectors_and_a_single_one(spark):
    none = spark.createDataFrame([(1, None)], "vec_id bigint, vector array<double>")
    assert whitening.fit(none, 4) is None
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], none.schema)
    model = whitening.fit(one, 4)
    assert model.n == 1 and len(model.variances) == 0
    assert [r.whitened for r in whitening.whiten(one, model, ["vec_id"]).collect()] == [[], []]
