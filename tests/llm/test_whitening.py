"""Whitened vectors against exact moments, and eigenvectors of matrices with close eigenvalues."""

import math

import numpy as np
import pytest

from riskweave.llm import jobs, whitening


def test_components_match_exact_moments(spark, tmp_path):
    draw = np.random.default_rng(1)
    cells = (draw.normal(0, 1, (300, 12)) @ draw.normal(0, 0.2, (12, 12)) + 3).astype(np.float32)
    rows = [(i, v, 1) for i, v in enumerate(cells.tolist())]
    bad = [(900, None, 1), (901, [math.nan] * 12, 1), (902, [None] * 12, 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, n int")
    table.repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert got.shape == (300 * 8, 7) and (got["n"] == 300).all() and got["identity_error"].max() < 1e-9

    x = [[math.floor(1024 * float(c)) + 100_000 for c in row] for row in cells]
    sums = [sum(c) for c in zip(*x)]
    deviation = [sum((300 * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    first = got[got["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == deviation
    centred = np.array(x, float) - np.array(sums) / 300
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    for k in range(1, 9):
        one = got[got["component"] == k].sort_values("vec_id")
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected @ one["whitened"])
        assert np.allclose(one["whitened"], sign * expected, atol=1e-8)
        assert np.isclose(one["explained"].iloc[0], values[-k] / values.sum(), rtol=1e-10)


@pytest.mark.parametrize("values", [
    [5, 3, 2, 1, 0.5], [1, 1, 1, 1, 1], [7, 1 + 1e-9, 1, 1 - 1e-9, 1e-7], [3, 2 + 1e-12, 2, 2, 0], [0, 0, 0, 0, 0],
    [1e6, 1 + 1e-6, 1, 1e-3, 1e-3]])
def test_eigenvectors_of_close_values(values):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(5) - 0.5 * turn.T @ turn)  # orthogonal beyond double precision
    a = turn @ np.diag(np.array(values, np.longdouble)) @ turn.T
    found, x = whitening.eigen((a + a.T) / 2)
    assert np.allclose(found, values, rtol=1e-13, atol=1e-15 * max(values))
    assert np.abs(x.T @ x - np.eye(5)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() <= 1e-14 * max(max(values), 1e-300)


def test_odd_tables(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3 + [(None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()] == [(4, 0, [])] * 4
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), -2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    got = whitening.whiten(line).collect()
    assert all(len(r.whitened) == 1 and r.explained == pytest.approx([1.0]) for r in got)
    short = spark.createDataFrame([(1, [1.0]), (2, []), (3, [2.0, 5.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(short).count() == 3
