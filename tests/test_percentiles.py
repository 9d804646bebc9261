"""Percentiles by narrowed ranges against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from kohort.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.025, 0.5, 0.975, 0.9999, 1.0]


@pytest.mark.parametrize("accuracy", [20, 200, 10_000])
def test_equal_to_numpy(spark, accuracy):
    """Near-unique, heavily tied, tiny and constant variables; rough summaries leave more values to rank."""
    make = np.random.default_rng(8)
    data = {"unique": make.normal(size=20_000), "tied": make.integers(0, 5, 9000) * 1.0, "one": np.array([3.0]), "two": np.array([-1.0, 4.0]), "same": np.full(500, 7.0), "few": make.random(37)}
    rows = [(name, float(v)) for name, values in data.items() for v in values] + [("few", None), ("none", None)]
    got = {r["variable"]: r for r in exact_percentiles(spark.createDataFrame(rows, "variable string, value double").repartition(6), SHARES, accuracy=accuracy).collect()}
    assert set(got) == set(data)
    for name, values in data.items():
        assert got[name]["n"] == len(values)
        np.testing.assert_allclose(got[name]["percentiles"], np.quantile(values, SHARES), rtol=1e-12)
