"""Whitened vectors against covariances worked out directly."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffwise.llm import whitening


def _fitted(spark, vectors, most=None):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "x long, vector array<float>")
    grid = rows.select(F.col("x").alias("id"), whitening.grid_vector(F.col("vector")).alias("x"))
    return grid, whitening.fit_whitening(grid, "x", most)


def test_polarised_covariance_is_exact():
    draw = random.Random(1)
    for scale in (5, 3_000_000_000):  # squares of the larger ones don't fit 64 bits
        x = np.array([[draw.randint(-scale, scale) for _ in range(4)] for _ in range(30)])
        sums = [int(s) for s in x.astype(object).sum(axis=0)]
        found = whitening.polarised_covariance(30, sums, [int(s) for s in whitening.squared_sums(x)])
        for i in range(4):
            for k in range(4):
                mean = [Fraction(s, 30) for s in sums]
                exact = sum((int(r[i]) - mean[i]) * (int(r[k]) - mean[k]) for r in x) / 30
                assert found[i, k] == pytest.approx(float(exact), rel=1e-14)


def test_whitened_vectors_are_uncorrelated(spark):
    draw = random.Random(2)
    vectors = [[a := draw.gauss(0, 2), a / 2 + draw.gauss(0, 1), draw.gauss(3, 0.5)] for _ in range(200)]
    odd = [None, [], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 1.0, 1.0], vectors[0], vectors[0]]
    rows, fit = _fitted(spark, [*vectors, *odd])
    found = {r["id"]: r["w"] for r in rows.filter("x IS NOT NULL").select("id", fit.whitened(F.col("x")).alias("w")).collect()}
    assert sorted(found) == [*range(200), 205, 206] and found[205] == found[0]
    assert fit.count == 200 and fit.identity_error < 1e-9
    values = np.array([found[i] for i in range(200)])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(3), atol=1e-9)
    assert sum(fit.explained) == pytest.approx(1) and list(fit.explained) == sorted(fit.explained, reverse=True)


def test_vectors_without_variance(spark):
    assert _fitted(spark, [None, []])[1] is None
    assert len(_fitted(spark, [[1.0, 2.0]] * 3)[1].variances) == 0
    assert len(_fitted(spark, [[1.0, 2.0], [2.0, 4.0], [5.0, 10.0]])[1].variances) == 1  # all on one line
    assert len(_fitted(spark, [[1.0, 2.0], [2.0, 4.0], [5.0, 1.0]], most=1)[1].variances) == 1
    with pytest.raises(ValueError):
        _fitted(spark, [[1.0], [1.0, 2.0]])
