"""Whitening against numpy's eigenvectors; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from landgate.llm.whitening import fit, identity_error, whiten


def frame(spark, vectors, kind="double"):
    rows = [(i, None if v is None else [None if x is None else float(x) if kind == "double" else int(x) for x in v])
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id int, vector array<{kind}>").repartition(3)


def check(spark, x, k, kind="double"):
    rows = frame(spark, x, kind)
    model = fit(rows, n_components=k)
    values, axes = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(np.abs(np.sum(model.components * axes.T, axis=1)), 1, atol=1e-9)
    whitened = whiten(rows, model)
    want = (np.array(x, float) - np.mean(x, axis=0)) @ model.components.T / np.sqrt(values)
    found = np.array([r.whitened for r in whitened.orderBy("id").collect()])
    assert np.allclose(found, want, atol=1e-8)
    assert identity_error(whitened, k) < 1e-6
    assert model.total == pytest.approx(np.var(np.array(x, float), axis=0).sum())


def test_components_with_a_flat_spectrum(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3_000, 48)) @ np.diag(np.linspace(2, 1, 48)) + 100
    check(spark, x, 8)


def test_whole_numbers_and_few_dimensions(spark):
    rng = np.random.default_rng(1)
    check(spark, np.floor(rng.standard_normal((200, 5)) * [50, 40, 30, 20, 10]).astype(int) + 1_000, 3, "long")


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = [list(v) for v in rng.standard_normal((30, 3)) * [3, 2, 0]]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    model = fit(frame(spark, good + odd + good[:3]), n_components=3)
    assert model.n == 33 and len(model.sums) == 3
    assert len(model.variances) == 2


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_no_variance_gives_no_component(spark, vectors):
    rows = frame(spark, vectors)
    model = fit(rows)
    whitened = whiten(rows, model)
    assert len(model.variances) == 0 and identity_error(whitened, 0) == 0
    assert all(r.whitened == [] for r in whitened.collect())
