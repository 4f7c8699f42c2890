"""Whitening against a plain numpy version."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm.whitening import fixed_point, whitened_vectors

SCHEMA = "vec_id long, x array<long>, n long, component string, length long"


def _table(spark, rows):
    return spark.createDataFrame([(i, x, 5, "c", 9) for i, x in rows], SCHEMA)


def test_matches_numpy_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 10**9
    found = whitened_vectors(_table(spark, [(i, v.tolist()) for i, v in enumerate(x)]).repartition(5), components=4).collect()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 300 * 4 and {r.n for r in found} == {300}
    white = np.zeros((300, 4))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    for k in range(4):
        plain = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(white[:, k] - plain).max(), np.abs(white[:, k] + plain).max()) < 1e-8


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, None), (3, []), (4, [1, None]), (None, [5, 2]), (6, [7, 7, 7]), (7, [2**40, -(2**40), 0]), (8, [0, 1, 2])]
    found = {(r.vec_id, r.component): r for r in whitened_vectors(_table(spark, rows)).collect()}
    assert set(found) == {(i, c) for i in (1, None) for c in (1, 2)} | {(i, c) for i in (6, 7, 8) for c in (1, 2, 3)}
    assert found[1, 1].n == 3 and abs(found[None, 1].whitened) == pytest.approx(2**0.5)
    # The second dimension never changes, so there is no second component.
    assert found[1, 2].whitened is None and found[1, 2].explained == 0
    assert found[7, 1].deviation is None and found[7, 1].identity_error < 1e-6


def test_empty_table(spark):
    assert whitened_vectors(_table(spark, [(1, [1])]).limit(0)).count() == 0


def test_fixed_point(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [float("nan")]), (4, [None]), (5, [float("-inf")]), (6, [])]
    found = spark.createDataFrame(rows, "i int, v array<float>").select("i", fixed_point(F.col("v"), 64).alias("x"))
    assert {r.i: r.x for r in found.collect()} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
