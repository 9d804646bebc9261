"""Properties that must hold whatever the data: attrition adds up, curves never rise, the score vanishes at the optimum."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kohort.operators import cox as cx
from kohort.operators.lookups import maybe_broadcast
from kohort.plans import analysis_jobs as aj
from kohort.plans import cohort_jobs as cj
from kohort.plans import study
from tests import numpy_models as nm


def test_attrition_adds_up(spark, sf001):
    rows = sorted(cj.attrition_report(spark, sf001).collect())
    start, final = rows[0].remaining, rows[-1].remaining
    assert sum(r.removed for r in rows) == start - final
    assert all(a.remaining - b.removed == b.remaining for a, b in zip(rows, rows[1:]))
    assert final == cj.apply_exclusions(spark, sf001).count()


def test_cohort_flow_adds_up(spark, sf001):
    rows = sorted(study.cohort_flow(spark, sf001).collect())
    assert all(a.rows - b.removed == b.rows for a, b in zip(rows, rows[1:]))
    assert rows[-1].rows == study.prepare_survival_frame(spark, sf001).count()


def test_kaplan_meier_never_rises(spark, sf001):
    km = aj.kaplan_meier(spark, sf001).orderBy("sex_code", "time").collect()
    for s in {r.sex_code for r in km}:
        surv = [r.surv for r in km if r.sex_code == s]
        assert all(a >= b for a, b in zip(surv, surv[1:])) and 0 <= surv[-1] <= surv[0] <= 1


def test_score_vanishes_at_the_optimum(spark, sf001):
    f = aj._model_frame(spark, sf001)
    m = cx.cox(f, "time", "event", ["sex_code", "icu_flag", "age"])[0]
    pdf = f.select("time", "event", "sex_code", "icu_flag", "age").toPandas()
    x = pdf[["sex_code", "icu_flag", "age"]].to_numpy(float)
    _, grad, info = nm.efron_loglik(m.coef, x, pdf["time"].to_numpy(), pdf["event"].to_numpy())
    assert float(grad @ np.linalg.solve(info, grad)) < 1e-8


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(10**9)
    assert maybe_broadcast(big, max_bytes=1024) is big
    assert maybe_broadcast(small, max_bytes=10**9) is not small


def test_subgroup_sanity_counts_members(spark, sf001):
    rows = {r.min_age: r for r in aj.subgroup_sanity(spark, sf001).collect()}
    from kohort.plans.cohort_jobs import eligibility_membership

    members = eligibility_membership(aj.frame(spark, sf001).filter(F.col("age").isNotNull())).groupBy("min_age").count().collect()
    for m in members:
        assert rows[str(m.min_age)].rows == m["count"]
    assert rows["All"].rows == sum(m["count"] for m in members)


def test_winsorized_panel_stays_within_clip_limits(spark, sf001):
    limits = {r.lab_name: (r.lower, r.upper) for r in study.lab_clip_limits(spark, sf001).collect()}
    raw = {r.patient_id: r for r in study.lab_panel_wide(spark, sf001).collect()}
    for r in study.winsorized_lab_panel(spark, sf001).collect():
        for lab, (lo, hi) in limits.items():
            v, orig = getattr(r, lab), getattr(raw[r.patient_id], lab)
            assert (v is None) == (orig is None)
            if v is not None:
                assert lo - 1e-9 <= v <= hi + 1e-9
                assert v == orig or (orig < lo and v == lo) or (orig > hi and v == hi)
