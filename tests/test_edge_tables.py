"""Constant covariates, bins on an edge, contained stays and provinces of alias spellings."""

from __future__ import annotations

import pytest

from kohort.operators.describe import stratified_histogram
from kohort.operators.episodes import resolve_episode_pairs
from kohort.operators.significance import chi_square_test
from kohort.plans.study import build_cohort


def test_constant_covariate_and_outcome_have_no_association(spark):
    df = spark.createDataFrame([(0, i % 2, 0) for i in range(40)], "flag int, died int, none int")
    assert chi_square_test(df, ["flag"], "died").first()["p_value"] == pytest.approx(1.0)
    assert chi_square_test(df, ["died"], "none").first()["p_value"] == pytest.approx(1.0)


def test_value_on_an_edge_opens_the_upper_bin(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (0, 23, 46)], "g string, x double")
    filled = {r["bin"]: r["rows"] for r in stratified_histogram(df, "x", "g").collect() if r["rows"]}
    assert filled == {1: 1, 16: 1, 30: 1}


def test_merged_stay_ends_last_and_keeps_both_icu_records(spark):
    stays = spark.createDataFrame(
        [(1, "p", "c1", "H", 20210101, 20210120, 1, 5.0), (2, "p", "c1", "H", 20210102, 20210105, 0, None)],
        "stay_id long, patient_id string, center_code string, center_name string, admission_date int, discharge_date int, icu_flag int, icu_days double",
    )
    people = spark.createDataFrame([("p", 19500101, 0, "Hombre", -1)], "patient_id string, birth_date int, sex_code int, sex_label string, death_date int")
    (row,) = resolve_episode_pairs(stays, people).collect()
    assert (str(row["admission_date"]), str(row["discharge_date"]), row["icu"], row["icu_days"]) == ("2021-01-01", "2021-01-20", 1, 5.0)


def test_every_province_is_a_known_one(spark, sf001):
    known = {r["province"] for r in spark.read.parquet(f"{sf001}/hospitals.parquet").select("province").distinct().collect()}
    assert {r["province"] for r in build_cohort(spark, sf001).select("province").distinct().collect()} <= known
