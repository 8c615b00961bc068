"""Incremental eigendecomposition against numpy's, and whitened vectors against their definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import whitening
from ledgerline.llm.whitening import Spectrum

RANDOM = np.random.default_rng(5)
TABLES = {
    "far from zero": RANDOM.normal(size=(300, 12)) * 50 + 1e5,
    "few directions": RANDOM.normal(size=(300, 3)) @ RANDOM.normal(size=(3, 12)),
    "repeated rows": np.repeat(RANDOM.normal(size=(5, 12)), 60, 0),
    "equal variances": np.tile(np.vstack([np.eye(12), -np.eye(12)]), (10, 1)),
    "no variance": np.ones((40, 12)),
}


@pytest.mark.parametrize("name", TABLES)
@pytest.mark.parametrize("cuts", [[1, 2, 3], [150], []])
def test_updates_and_merges_give_the_scatter(name, cuts):
    table = TABLES[name]
    total, *others = [Spectrum(12) for _ in range(len(cuts) + 1)]
    for spectrum, rows in zip([total, *others], np.split(table, cuts)):
        for part in np.array_split(rows, 4):
            if len(part):
                spectrum.add(part)
    for other in others:
        if other.n:
            total.merge(other)
    off = table - table.mean(0)
    size = max(np.linalg.norm(off.T @ off), 1)
    assert total.n == len(table) and np.allclose(total.mean, table.mean(0), rtol=1e-12)
    assert np.abs(total.vectors * total.values @ total.vectors.T - off.T @ off).max() < 1e-11 * size
    assert np.abs(total.vectors.T @ total.vectors - np.eye(12)).max() < 1e-11
    again = Spectrum.unpack(total.pack(), 12)
    assert again.n == total.n and (again.vectors == total.vectors).all()


def test_whitened_vectors_have_unit_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(TABLES["far from zero"])]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [1.0] * 11 + [float("nan")]), (903, [float("inf")] * 12), (904, []), (905, [1.0, 2.0])]
    df = whitening.usable(spark.createDataFrame(rows + odd, "part long, x array<double>").repartition(5), "x")
    model = whitening.fit(df, "x")
    assert model.n == 300
    got = np.array([r.whitened for r in whitening.whiten(df, "x", model, 8).orderBy("part").collect()])
    off = TABLES["far from zero"] - TABLES["far from zero"].mean(0)
    variances, directions = np.linalg.eigh(off.T @ off / 300)
    expected = (off @ directions / np.sqrt(variances))[:, ::-1][:, :8]
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(got.T @ got / 300 - np.eye(8)).max() < 1e-9
    assert np.allclose(model.variances, variances[::-1]) and model.total == pytest.approx(variances.sum())


def test_tables_without_variance_or_rows(spark):
    flat = spark.createDataFrame([([1.0, 2.0],)] * 3, "x array<double>")
    model = whitening.fit(flat, "x")
    assert model.n == 3 and not len(model.variances)
    assert [r.whitened for r in whitening.whiten(flat, "x", model, 8).collect()] == [[]] * 3
    assert whitening.fit(whitening.usable(flat.where(F.lit(False)), "x"), "x") is None
