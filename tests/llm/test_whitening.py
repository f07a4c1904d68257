"""Whitening against exact sums and a plain eigenvalue solver."""

import numpy as np
import pytest

from klinika.llm import jobs, whitening


def symmetric(values, seed=1):
    """A symmetric matrix with given eigenvalues, to extended precision."""
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis + basis @ (np.eye(len(values)) - basis.T @ basis) / 2
    return basis @ np.diag(np.array(values, np.longdouble)) @ basis.T, basis


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(3, 1, 20),
        [5, 5 - 1e-6, 5 - 2e-6, 2, 1, 1 - 1e-9, 0.5, 1e-7],
        [4, 4 - 1e-11, 4 - 2e-11, 1e-3],
        [2, 2, 2, 1, 0, 0],
        [7],
        [0, 0],
    ],
)
def test_eigenvectors_to_double_precision(values):
    matrix, basis = symmetric(values)
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(values) or 1
    assert np.abs(found - np.array(values)).max() < 1e-17 * scale * len(values) ** 2
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * scale
    for k in range(len(values)):
        gap = min((abs(values[k] - v) for j, v in enumerate(values) if j != k), default=1) / scale
        if gap > 0:
            assert min(np.abs(vectors[:, k] - s * basis[:, k]).max() for s in (1, -1)) < 1e-17 / gap + 1e-16


def test_job_matches_exact_sums(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    whole = [(i, tuple(int(np.floor(256 * float(c))) for c in v)) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({x for _, x in whole}), object)
    n, sums = len(fit), fit.sum(0)
    centred = n * fit - sums
    covariance = (centred.T @ centred).astype(np.longdouble).astype(float) / n**3
    values, vectors = np.linalg.eigh(covariance)
    found = jobs.whitened_vectors(spark, odd_dir).collect()
    assert len(found) == 4 * len(whole)
    by_id = dict(whole)
    signs = {}
    for r in found:
        x = np.array(by_id[r.vec_id], object)
        value, vector = values[-r.component], vectors[:, -r.component]
        want = float(((n * x - sums) / n).astype(float) @ vector / np.sqrt(value))
        if abs(want) > 0.01:
            assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * x - sums) ** 2))
        assert r.explained == pytest.approx(value / np.trace(covariance)) and r.identity_error < 1e-10


def test_odd_vectors(spark):
    """Vectors made up for the test: of other lengths, far from zero, repeated, and with clashing column names."""
    kind = "vec_id long, embedding array<double>, n string, x string"
    far = [[1e9 + a, 1e9 + b, 5.0] for a, b in ((0, 0), (1, 2), (2, 1), (3, 3), (3, 3))]
    bad = [None, [], [1.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [1e30, 0.0, 0.0]]
    docs = spark.createDataFrame([(k, v, "own", "own") for k, v in enumerate(far + bad)], kind)
    found = whitening.whiten(docs).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(k, c) for k in range(5) for c in (1, 2)]
    assert {r.n for r in found} == {4} and {r.x for r in found} == {"own"}
    assert max(r.identity_error for r in found) < 1e-9
    assert sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)
    for rows in (docs.where("vec_id > 4"), docs.where("vec_id = 0"), docs.where("false")):
        empty = whitening.whiten(rows)
        assert empty.isEmpty() and empty.schema.fieldNames() == whitening.whiten(docs).schema.fieldNames()
