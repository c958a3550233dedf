"""Whitened embeddings against whole-table arithmetic with exact numbers."""

from fractions import Fraction

import numpy as np
import pytest

from wakeline.llm.jobs import whitened_embeddings
from wakeline.llm.whitening import eigenvectors, whiten


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 90, 60),
        np.r_[np.full(20, 5.0), np.full(3, 7.0), np.linspace(1, 2, 17)],
        np.r_[100 + np.arange(12) * 1e-9, np.arange(1, 30) * 1e-3],
        np.r_[1e12, 1.0, 1.0 + 1e-13, 0.0],
        np.zeros(5),
        np.array([3.0]),
    ],
)
def test_eigenvectors_reach_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    a = turn * values @ turn.T
    found, x = eigenvectors(a)
    size = max(values.max(), 1e-300)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14 * len(values)
    assert np.abs((a + a.T) / 2 @ x - x * found).max() <= 1e-14 * size * len(values)
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-14 * size * len(values))


def test_whitened_rows_equal_exact_arithmetic(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 90).astype(int)
    rows[40:90] = rows[40]  # copies must not weigh more
    table = spark.createDataFrame([(i, r.tolist(), 0.5) for i, r in enumerate(rows)], "vec_id long, cells array<long>, n double")
    got = {(r["vec_id"], r["component"]): r for r in whiten(table.repartition(5)).collect()}
    assert len(got) == 1_200
    fit = np.unique(rows, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for c in range(1, 5):
        own = np.array([got[i, c]["whitened"] for i in range(300)])
        wanted = (rows - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(own - wanted).max(), np.abs(own + wanted).max()) < 1e-10
        assert got[0, c]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-10) and got[0, c]["identity_error"] < 1e-10
    for i in range(0, 300, 37):
        exact = sum((Fraction(int(x)) - Fraction(int(s), n)) ** 2 for x, s in zip(rows[i], sums)) * n * n
        assert got[i, 1]["deviation"] == exact and got[i, 1]["n"] == n


def test_odd_embeddings(spark, tmp_path):
    rows = [(1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [-2.0]), (8, [0.25, 3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, component string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in (1, 2, 7, 8) for c in (1, 2)]
    assert {r["n"] for r in got} == {3} and all(r["identity_error"] < 1e-9 for r in got)


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "vec_id long, cells array<long>")
    assert {tuple(r)[2:] for r in whiten(same).collect()} == {(1, 0, None, None, None)}
    assert whiten(same.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([(1, [])], "vec_id long, cells array<long>")).count() == 0
    far = spark.createDataFrame([(1, [2**40]), (2, [0])], "vec_id long, cells array<long>")
    assert {r["deviation"] for r in whiten(far).collect()} == {None}
