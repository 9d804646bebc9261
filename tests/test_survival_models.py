"""Hazards models, curves and tests against independent NumPy versions and published values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kohort.functions import distributions as dist
from kohort.operators import cox as cx
from kohort.operators import significance as sg
from kohort.operators import survival as sv
from kohort.plans import analysis_jobs as aj
from kohort.plans import study
from tests import numpy_models as nm


@pytest.fixture(scope="module")
def frame_np(spark, sf001):
    rows = aj.frame(spark, sf001).filter(F.col("age").isNotNull()).select("time", "event", "sex_code", "icu_flag", "age").toPandas()
    return rows


def test_cox_fit_matches_row_level_numpy(spark, sf001, frame_np):
    x = frame_np[["sex_code", "icu_flag", "age"]].to_numpy(float)
    beta = nm.fit(x, frame_np["time"].to_numpy(), frame_np["event"].to_numpy())
    got = {r.term: r for r in aj.cox_fit(spark, sf001).collect()}
    for name, b in zip(["female", "icu", "age"], beta):
        assert math.isclose(got[name].coef, b, rel_tol=1e-6, abs_tol=1e-9)
    _, _, info = nm.efron_loglik(beta, x, frame_np["time"].to_numpy(), frame_np["event"].to_numpy())
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    for name, s in zip(["female", "icu", "age"], se):
        assert math.isclose(got[name].se, s, rel_tol=1e-5)
        assert got[name].lower < got[name].hr < got[name].upper


def test_model_tests_follow_their_definitions(spark, sf001, frame_np):
    x = frame_np[["sex_code", "icu_flag", "age"]].to_numpy(float)
    t, e = frame_np["time"].to_numpy(), frame_np["event"].to_numpy()
    beta = nm.fit(x, t, e)
    l1, _, i1 = nm.efron_loglik(beta, x, t, e)
    l0, u0, i0 = nm.efron_loglik(np.zeros(3), x, t, e)
    r = aj.cox_model_tests(spark, sf001).first()
    assert r.n == len(t) and r.events == int(e.sum())
    assert math.isclose(r.lr, 2 * (l1 - l0), rel_tol=1e-6)
    assert math.isclose(r.wald, beta @ i1 @ beta, rel_tol=1e-5)
    assert math.isclose(r.score, u0 @ np.linalg.solve(i0, u0), rel_tol=1e-6)


def test_stratified_fit_baseline_hazard_and_adjusted_curve(spark, sf001, frame_np):
    x = frame_np[["icu_flag", "age"]].to_numpy(float)
    t, e, s = frame_np["time"].to_numpy(), frame_np["event"].to_numpy(), frame_np["sex_code"].to_numpy()
    beta = nm.fit(x, t, e, s)
    got = {r.term: r.coef for r in aj.cox_stratified(spark, sf001).collect()}
    assert math.isclose(got["icu"], beta[0], rel_tol=1e-6) and math.isclose(got["age"], beta[1], rel_tol=1e-6)
    h_ref = nm.baseline_hazard(beta, x, t, e, s)
    h = {(r.sex_code, r.time): r.cum_hazard for r in aj.baseline_hazard(spark, sf001).collect()}
    assert set(h) == set(h_ref)
    for k, v in h_ref.items():
        assert math.isclose(h[k], v, rel_tol=1e-5)
    eta = x @ beta
    curve = aj.adjusted_survival(spark, sf001).collect()
    assert curve and all(r.time <= 90 for r in curve)
    for r in curve[:20]:
        expect = np.exp(-h_ref[(r.sex_code, r.time)] * np.exp(eta)).mean()
        assert math.isclose(r.surv, expect, rel_tol=1e-5)
    by_sex = {}
    for r in sorted(curve, key=lambda r: (r.sex_code, r.time)):
        by_sex.setdefault(r.sex_code, []).append(r.surv)
    assert all(all(a >= b for a, b in zip(v, v[1:])) for v in by_sex.values())


def test_subgroup_fits_each_group_alone(spark, sf001):
    rows = aj.cox_by_subgroup(spark, sf001).collect()
    groups = {r.min_age for r in rows}
    assert groups <= {80, 70, 60, 40, 18} and len(groups) >= 3
    assert len({(r.min_age, r.coef) for r in rows if r.term == "age"}) == len(groups)


def test_efron_equals_breslow_without_ties(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 1, 1.5), (3, 0, 0.2), (4, 1, 2.0), (5, 0, 1.0), (6, 1, 0.1)], "time int, event int, x double")
    a = cx.cox(df, "time", "event", ["x"], ties="efron")[0].coef
    b = cx.cox(df, "time", "event", ["x"], ties="breslow")[0].coef
    assert np.allclose(a, b)


def test_kaplan_meier_boundary_case(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (2, 0, 0), (3, 1, 0)], "time int, event int, g int")
    got = {r.time: r.surv for r in sv.kaplan_meier(df, "time", "event", "g").collect()}
    assert got == pytest.approx({1: 0.75, 2: 0.5, 3: 0.0})


def test_kaplan_meier_matches_numpy(spark, sf001):
    full = aj.frame(spark, sf001).select("time", "event", "sex_code").toPandas()
    f = full[full["sex_code"] == 1]
    ref = nm.kaplan_meier(f["time"].to_numpy(), f["event"].to_numpy())
    got = {r.time: r.surv for r in aj.kaplan_meier(spark, sf001).filter("sex_code = 1").collect()}
    for k, v in ref.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_logrank_matches_numpy(spark, sf001):
    pdf = aj.frame(spark, sf001).select("time", "event", "sex_code").toPandas()
    t, e, g = pdf["time"].to_numpy(), pdf["event"].to_numpy(), pdf["sex_code"].to_numpy()
    o = ex = v = 0.0
    for tt in np.unique(t[e == 1]):
        n, n0 = (t >= tt).sum(), ((t >= tt) & (g == 0)).sum()
        d = ((t == tt) & (e == 1)).sum()
        o += ((t == tt) & (e == 1) & (g == 0)).sum()
        ex += d * n0 / n
        v += d * (n0 / n) * (1 - n0 / n) * (n - d) / (n - 1) if n > 1 else 0.0
    r = {x.sex_code: x for x in aj.logrank_test(spark, sf001).collect()}
    assert r[0].observed == o and math.isclose(r[0].expected, ex, rel_tol=1e-9)
    assert math.isclose(r[0].chisq, (o - ex) ** 2 / v, rel_tol=1e-9)


def _expand(spark, table):
    """Rows from a 2x2 count table [[a, b], [c, d]] of (variable value, outcome)."""
    cells = [(0, 0, table[0][0]), (0, 1, table[0][1]), (1, 0, table[1][0]), (1, 1, table[1][1])]
    small = spark.createDataFrame(cells, "v int, e int, n int")
    return small.select("v", "e", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("one"))


@pytest.mark.parametrize("table, p", [([[4211, 17209], [2991, 12863]], 0.057), ([[643, 2834], [6559, 27238]], 0.201)])
def test_chi_square_golden_values(spark, table, p):
    df = _expand(spark, [[table[0][0], table[1][0]], [table[0][1], table[1][1]]])
    r = sg.chi_square_test(df, ["v"], "e").first()
    assert r.test == "chi2_yates" and round(r.p_value, 3) == p


def test_fisher_for_small_tables(spark):
    r = sg.chi_square_test(_expand(spark, [[8, 2], [1, 5]]), ["v"], "e").first()
    assert r.test == "fisher" and r.statistic is None
    assert math.isclose(r.p_value, 0.03496503496503495, rel_tol=1e-9)


def test_distribution_tails():
    assert math.isclose(dist.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(dist.chi2_sf(7.814727903251178, 3), 0.05, rel_tol=1e-9)
    assert math.isclose(dist.normal_two_sided(1.959963984540054)[()], 0.05, rel_tol=1e-9)
    assert math.isclose(dist.kolmogorov_sf([1.3580986393225505])[0], 0.05, rel_tol=1e-6)


def test_kruskal_wallis_matches_numpy(spark, sf001):
    import pandas as pd

    pdf = aj.frame(spark, sf001).select("age", "event").dropna().toPandas()
    ranks = pdf["age"].rank(method="average")
    n = len(pdf)
    h = 12 / (n * (n + 1)) * sum(ranks[pdf["event"] == g].sum() ** 2 / (pdf["event"] == g).sum() for g in (0, 1)) - 3 * (n + 1)
    ties = pd.Series(pdf["age"]).value_counts().to_numpy(float)
    h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
    r = aj.kruskal_wallis_test(spark, sf001).first()
    assert math.isclose(r.h, h, rel_tol=1e-9) and r.dof == 1


def test_ks_distance_matches_numpy(spark, sf001):
    pdf = aj.frame(spark, sf001).select("time").toPandas()
    x = np.sort(pdf["time"].to_numpy(float))
    n = len(x)
    phi = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in x])
    d = max((np.arange(1, n + 1) / n - phi).max(), (phi - np.arange(n) / n).max())
    r = {x.column_name: x for x in aj.ks_normality_test(spark, sf001).collect()}
    assert math.isclose(r["time"].d, d, rel_tol=1e-9) and r["time"].normal == 0


def test_results_do_not_depend_on_partitioning(spark):
    base = spark.createDataFrame(
        [(t, e, x, s) for t, e, x, s in zip(range(1, 61), [1, 0, 1, 1, 0] * 12, [float(i % 7) for i in range(60)], [i % 2 for i in range(60)])],
        "time int, event int, x double, s int",
    )
    a = cx.cox(base, "time", "event", ["x"], strata="s")[0].coef
    b = cx.cox(base.repartition(7), "time", "event", ["x"], strata="s")[0].coef
    assert np.allclose(a, b, rtol=1e-10)
    ka = sorted(sv.kaplan_meier(base, "time", "event", "s").collect())
    kb = sorted(sv.kaplan_meier(base.repartition(5), "time", "event", "s").collect())
    assert [r.surv for r in ka] == pytest.approx([r.surv for r in kb])


def test_session_conf_scales_with_input(spark, sf001):
    from kohort.session import input_bytes, recommended_conf

    n = input_bytes(spark, sf001)
    assert n > 0
    small = recommended_conf(n, 8)
    big = recommended_conf(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600 and big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_many_models_curves_equal_single_model_curves(spark, sf001):
    f = aj._model_frame(spark, sf001)
    g = f.withColumn("grp", (F.col("age") >= 60).cast("int"))
    terms = ["icu_flag", "age"]
    many = cx.cox(g, "time", "event", terms, strata="sex_code", model="grp")
    h = cx.baseline_hazard_by_model(g, many, "time", "event", terms, strata="sex_code", model="grp")
    curves = {(r.model, r.stratum, r.time): r.surv for r in cx.adjusted_survival_by_model(g, many, h, terms, model="grp").collect()}
    one = g.filter("grp = 1")
    m = cx.cox(one, "time", "event", terms, strata="sex_code")[0]
    assert np.allclose(m.coef, many[1].coef, rtol=1e-8)
    h1 = cx.baseline_hazard(one, m, "time", "event", terms, strata="sex_code")
    single = {(1, r.stratum, r.time): r.surv for r in cx.adjusted_survival(one, m, h1, terms).collect()}
    assert single and all(math.isclose(curves[k], v, rel_tol=1e-8) for k, v in single.items())


def test_count_based_tests_equal_row_based_ones(spark, sf001):
    from kohort.operators import describe as ds

    f = aj.frame(spark, sf001).withColumn("band", (F.col("age") / 20).cast("int"))
    counts = (
        ds.to_long(f, ["sex_code", "icu_flag", "band"], "event", value_type="string")
        .filter(F.col("value").isNotNull())
        .groupBy("variable", "value", "grp").agg(F.count(F.lit(1)).alias("n"))
    )
    a = {r.variable: r for r in sg.chi_square_test(f, ["sex_code", "icu_flag"], "event").collect()}
    b = {r.variable: r for r in sg.chi_square_from_counts(counts.filter("variable <> 'band'")).collect()}
    for v in a:
        assert a[v].test == b[v].test and math.isclose(a[v].p_value, b[v].p_value, rel_tol=1e-12)
    rc = sg.chi_square_rc(f, "band", "event").first()
    rc2 = {r.variable: r for r in sg.chi_square_rc_from_counts(counts).collect()}["band"]
    assert rc.dof == rc2.dof and math.isclose(rc.statistic, rc2.statistic, rel_tol=1e-12)
    cat = sorted(ds.categorical_summary(f, ["sex_code", "icu_flag"], "event").collect())
    cat2 = sorted(ds.categorical_from_counts(counts.filter("variable <> 'band'")).collect())
    assert cat == cat2


def test_vaccination_model_matches_numpy(spark, sf001):
    rep = {r.term: r for r in study.vaccination_hazard_ratios(spark, sf001).collect()}
    f, terms = study.model_covariates(study.analysis_table(spark, sf001), ["vaccinated"])
    pdf = f.select("followup_days", "hospital_outcome", *terms).dropna().toPandas()
    beta = nm.fit(pdf[terms].to_numpy(float), pdf["followup_days"].to_numpy(), pdf["hospital_outcome"].to_numpy())
    for t, b in zip(terms, beta):
        assert math.isclose(rep[t].coef, b, rel_tol=1e-5, abs_tol=1e-8)
    assert {r.effect for r in rep.values()} <= {"Adverse", "Protective", "Inconclusive"}


def test_tied_sums_equal_sums_over_single_deaths():
    """Each sum is compared at the scale with which it enters the score and the information."""
    days = np.array([[3e6, 1.2e6, 1_000_000], [5.0, 5.0, 1], [40.0, 38.0, 33], [900.0, 900.0, 900], [1e7, 0.5, 3], [1e5, 60.0, 64]])
    for (risk, tied, deaths), sums in zip(days, np.array(cx.tied_sums(*days.T)).T):
        c = np.arange(deaths) / deaths
        left = risk - c * tied
        expected = [np.log(left).sum(), (1 / left).sum(), (c / left).sum(), (left**-2).sum(), (c / left**2).sum(), (c**2 / left**2).sum()]
        scale = np.array([1, risk, tied, risk**2, risk * tied, tied**2])
        np.testing.assert_allclose(sums * scale, expected * scale, rtol=1e-9, atol=1e-10 * deaths)


def test_protection_model_and_curves_match_numpy(spark, sf001):
    t = study.Tables(spark, sf001)
    f = study.protection_frame(t, study.analysis_table(spark, sf001))
    full, terms = study.model_covariates(f, [c for c in f.columns if c.startswith("status_")])
    rows = full.select("followup_days", "hospital_outcome", "status", *terms).dropna().toPandas()
    time, event = rows["followup_days"].to_numpy(), rows["hospital_outcome"].to_numpy()
    got = {r["term"]: r["coef"] for r in study.protection_analysis(spark, sf001).collect()}
    np.testing.assert_allclose([got[x] for x in terms], nm.fit(rows[terms].to_numpy(float), time, event), rtol=1e-5, atol=1e-7)

    x = rows[[c for c in terms if not c.startswith("status_")]].to_numpy(float)
    levels = sorted(set(rows["status"]))
    level = rows["status"].map(levels.index).to_numpy()
    beta = nm.fit(x, time, event, level)
    hazard = nm.baseline_hazard(beta, x, time, event, level)
    curves = {(levels.index(r["status"]), r["time"]): r["surv"] for r in study.protection_survival_curves(spark, sf001).collect()}
    assert set(curves) == {k for k in hazard if k[1] <= 90}
    for key, surv in curves.items():
        assert math.isclose(surv, np.exp(-hazard[key] * np.exp(x @ beta)).mean(), rel_tol=1e-6)


def test_every_subgroup_model_matches_its_own_numpy_fit(spark, sf001):
    f = study.eligibility_membership(study.analysis_table(spark, sf001), study.ELIGIBILITY_GROUPS)
    f, terms = study.model_covariates(f, ["vaccinated"])
    rows = f.select("min_age", "followup_days", "hospital_outcome", *terms).dropna().toPandas()
    got = {(r["min_age"], r["term"]): r for r in study.subgroup_survival_study(spark, sf001).collect()}
    compared = 0
    for age, group in rows.groupby("min_age"):
        x = group[terms].to_numpy(float)
        assert got[age, terms[0]]["n"] == len(group)
        if np.linalg.matrix_rank(x - x.mean(0)) < len(terms):
            continue
        beta = nm.fit(x, group["followup_days"].to_numpy(), group["hospital_outcome"].to_numpy())
        if np.abs(beta).max() < 5:
            np.testing.assert_allclose([got[age, t]["coef"] for t in terms], beta, rtol=1e-4, atol=1e-6)
            compared += 1
    assert compared


def test_tasks_pass_on_one_row_of_sums_per_day(spark):
    """However many distinct rows a day has, one array leaves for it, equal to sums over its rows."""
    rows = [(i % 3 + 1, int(i % 4 == 0), i / 50.0) for i in range(300)]
    design = cx.compress_design(spark.createDataFrame(rows, "t int, e int, x double"), "t", "e", ["x"]).repartition(4)
    got = {r["__time"]: r["sums"] for r in cx._day_sums(design, {0: np.array([0.3])}, {0: np.array([1.0])}, 1).collect()}
    assert sorted(got) == [1, 2, 3]
    for day, sums in got.items():
        x, e = np.array([(x - 1.0, e) for t, e, x in rows if t == day]).T
        r = np.exp(0.3 * x)
        expected = [r.sum(), r @ x, r @ x**2, r @ e, r @ (x * e), r @ (x**2 * e), e.sum(), 0.3 * (x @ e), x @ e]
        np.testing.assert_allclose(sums, expected, atol=1e-9)
