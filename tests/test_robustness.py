"""Constant effects and overlap weights against row-level NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

from kohort.operators.logistic import fit_logistic
from kohort.plans import analysis_jobs, robustness_jobs
from tests.numpy_models import efron_loglik, fit


def test_proportionality_matches_numpy(spark, sf001):
    """Each death day's score and information come from a fit with that day alone dying."""
    d = analysis_jobs.frame(spark, sf001).select("time", "event", "sex_code", "icu_flag", "age").dropna().toPandas()
    x, time, event = d[["sex_code", "icu_flag", "age"]].to_numpy(float), d["time"].to_numpy(), d["event"].to_numpy()
    x = x - x.mean(0)
    beta = fit(x, time, event)
    info, score = np.zeros((6, 6)), np.zeros(6)
    for t in np.unique(time[event == 1]):
        _, g, i = efron_loglik(beta, x, time, event * (time == t))
        info += np.kron([[1, t], [t, t * t]], i)
        score += np.kron([1, t], g)
    want = {}
    for name, added in {"female": [3], "icu": [4], "age": [5], "GLOBAL": [3, 4, 5]}.items():
        used = [0, 1, 2, *added]
        want[name] = score[used] @ np.linalg.solve(info[np.ix_(used, used)], score[used])
    got = {r["term"]: r for r in robustness_jobs.cox_proportionality_test(spark, sf001).collect()}
    assert {k: (r["chisq"], r["dof"]) for k, r in got.items()} == {k: (pytest.approx(v, rel=1e-6), 3 if k == "GLOBAL" else 1) for k, v in want.items()}
    assert all(0 <= r["p_value"] <= 1 for r in got.values())


def test_probabilities_match_numpy(spark):
    """Newton steps on the rows themselves; a constant covariate and rows with gaps take no part."""
    make = np.random.default_rng(4)
    x = np.column_stack([make.normal(50, 9, 3000), make.integers(0, 2, 3000)])
    y = (make.random(3000) < 1 / (1 + np.exp(4 - 0.07 * x[:, 0] - x[:, 1]))).astype(int)
    rows = [(float(a), int(b), 1.0, int(c)) for (a, b), c in zip(x, y)] + [(None, 1, 1.0, 1)]
    df = spark.createDataFrame(rows, "a double, b int, same double, y int")
    got = df.select("a", "b", fit_logistic(df, "y", ["a", "b", "same"]).alias("p")).toPandas()
    design, beta = np.column_stack([np.ones(3000), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve((design.T * (p * (1 - p))) @ design, design.T @ (y - p))
    whole = got.dropna()
    assert len(whole) == 3000 and np.allclose(whole["p"], 1 / (1 + np.exp(-(beta[0] + whole["a"] * beta[1] + whole["b"] * beta[2]))), atol=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_weighted_groups_have_equal_ages(spark, tables, request):
    got = robustness_jobs.overlap_weighted_mortality(spark, request.getfixturevalue(tables)).collect()
    spark.catalog.clearCache()
    assert {r["vaccinated"] for r in got} == {0, 1}
    assert got[0]["weighted_age"] == pytest.approx(got[1]["weighted_age"], rel=1e-9)
    assert all(r["mortality"] == pytest.approx(r["deaths"] / r["patients"]) for r in got)
