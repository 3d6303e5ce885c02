"""Spectral divide and conquer against a library eigensolver, and whitened vectors against their definition."""

import numpy as np
import pytest

from rankcast.llm.whitening import fit_whitening, leading_eigenvectors, whitened

SPECTRA = {
    "falling steeply": 10.0 ** -np.arange(30), "equal ones": np.r_[5, 5, 5, np.ones(20)], "one component": np.r_[3.0, np.zeros(30)], "an eigenvalue at the mean": np.r_[1.0, 0.5, 0.5, 0.0],
    "no variance": np.zeros(6), "one dimension": np.ones(1), "even": np.linspace(1, 2, 64),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors(name):
    values = SPECTRA[name]
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    a = q * values @ q.T
    found, vectors = leading_eigenvectors(a, 8)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found / scale, np.sort(values)[::-1][:8] / scale, atol=1e-13)
    assert np.allclose(a @ vectors / scale, vectors * found / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * 1000).astype(int) + 10_000_000
    odd = [None, [], [1, None, 3, 4, 5, 6], [1, 2, 3]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "whitened int, embedding array<long>").repartition(5)
    model = fit_whitening(vectors, count=4)
    assert model.rows == 400 and model.sums == x.sum(axis=0).tolist()
    out = whitened(vectors, model, to="turned").collect()
    assert sorted(r["whitened"] for r in out) == list(range(400))
    turned = np.array([r["turned"] for r in sorted(out, key=lambda r: r["whitened"])])
    assert np.allclose(turned.T @ turned / 400, np.eye(4), atol=1e-9)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 400)
    assert np.allclose(np.abs(turned), np.abs(centred @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), atol=1e-8)


def test_vectors_that_cannot_be_used(spark):
    rows = [([1.0, float("nan")],), ([float("inf"), 0.0],), (None,), ([None, 1.0],)]
    assert fit_whitening(spark.createDataFrame(rows, "embedding array<double>")) is None
    model = fit_whitening(spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>"))
    assert model.rows == 3 and len(model.variances) == 0
    equal = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>")
    assert [r["whitened"] for r in whitened(equal, model).collect()] == [[], [], []]
