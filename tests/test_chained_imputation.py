"""Imputation with a fixed number of passes a round against regressions fitted one after the other."""

from __future__ import annotations

import numpy as np
import pytest

from kohort.operators import impute
from kohort.operators.impute import iterative_impute
from tests.numpy_models import chained_imputation


@pytest.mark.parametrize(("rounds", "floor", "block"), [(1, None, 8), (3, None, 2), (40, 0.0, 8)])
def test_equal_to_the_chained_version(spark, monkeypatch, rounds, floor, block):
    """Six related skewed columns with up to half of the values missing.

    Equal after any number of rounds without a floor; with one that many predictions
    fall below, equal once the rounds have settled.
    """
    monkeypatch.setattr(impute, "BLOCK", block)
    make = np.random.default_rng(12)
    factors = make.normal(size=(900, 3))
    values = np.exp(0.5 * factors @ make.normal(size=(3, 6)) + make.normal(scale=0.3, size=(900, 6)))
    values[make.random(values.shape) < np.array([0.0, 0.05, 0.1, 0.2, 0.35, 0.5])] = np.nan
    names = list("abcdef")
    rows = [(i, *(None if np.isnan(v) else float(v) for v in row)) for i, row in enumerate(values)]
    table = spark.createDataFrame(rows, "k int, " + ", ".join(f"{c} double" for c in names)).repartition(4)
    got = iterative_impute(table, names, max_iter=rounds, tol=1e-5, min_value=floor, decimals=None).toPandas().sort_values("k")[names].to_numpy()
    expected = chained_imputation(values, rounds, 1e-5, -np.inf if floor is None else floor)
    assert floor is None or (expected[np.isnan(values)] == 0).any()
    np.testing.assert_allclose(got, expected, atol=0.01)


def test_tables_without_rows_or_gaps(spark):
    empty = spark.createDataFrame([], "a double, b double")
    assert iterative_impute(empty, ["a", "b"]).count() == 0
    full = spark.createDataFrame([(1.0, 2.0), (3.0, 5.0)], "a double, b double")
    assert sorted(map(tuple, iterative_impute(full, ["a", "b"]).collect())) == [(1.0, 2.0), (3.0, 5.0)]
    blank = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    assert sorted(map(tuple, iterative_impute(blank, ["a", "b"]).collect())) == [(1.0, 0.0), (3.0, 0.0)]
