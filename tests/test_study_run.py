"""The whole study in one run, resumed after a stop, and refined models against separate fits."""

from __future__ import annotations

import numpy as np

from kohort.operators import cox as cx
from kohort.plans import study, study_run


def test_second_run_builds_nothing_and_a_stopped_one_goes_on(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "study")
    with monkeypatch.context() as stopped:
        stopped.setattr(study_run, "STEPS", study_run.STEPS[:2])
        first = study_run.run_study(spark, sf001, path).collect()
    assert [(r["result"], r["reused"]) for r in first] == [("cohort", False), ("analysis_table", False)]
    second = study_run.run_study(spark, sf001, path).collect()
    assert [r["reused"] for r in second] == [True, True] + [False] * (len(second) - 2)
    assert [r["result"] for r in second] == [name for names, _ in study_run.STEPS for name in names]
    assert all(r["rows"] > 0 for r in second)
    third = study_run.run_study(spark, sf001, path).collect()
    assert all(r["reused"] for r in third) and [r["rows"] for r in third] == [r["rows"] for r in second]
    spark.catalog.clearCache()

    frame = spark.read.parquet(f"{path}/analysis_table")
    rows = spark.read.parquet(f"{path}/subgroups").collect()
    f, terms = study.model_covariates(study.eligibility_membership(frame, study.ELIGIBILITY_GROUPS), ["vaccinated"])
    for age in (18, 60):
        report = {r["term"]: r for r in rows if r["min_age"] == age and r["term"]}
        kept = [t for t in terms if report[t]["refined_coef"] is not None]
        assert set(terms) - set(kept) == {t for t in terms if t.startswith("pmhx_") and not report[t]["p_value"] < 0.05}
        alone = cx.cox(f.filter(f.min_age == age), "followup_days", "hospital_outcome", kept)[0]
        if alone.converged and np.abs(alone.coef).max() < 5:
            np.testing.assert_allclose([report[t]["refined_coef"] for t in kept], alone.coef, rtol=1e-5, atol=1e-7)
        assert {r["vaccinated"] for r in rows if r["min_age"] == age and r["time"] is not None} == {0, 1}
    assert {r["status"] for r in spark.read.parquet(f"{path}/protection").collect() if r["status"]} == set(study.PROTECTION_LEVELS)


def test_version_follows_the_extracts(spark, sf001, sf0001):
    assert study_run.extracts_version(spark, sf001) == study_run.extracts_version(spark, sf001) != study_run.extracts_version(spark, sf0001)
