"""Thresholds and edge rules on small hand-built rows.

Patient ids, hospitals and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kohort.functions.dates import completed_years, ymd_date
from kohort.functions.text import decimal_comma_value
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators.outliers import trim_upper_tail
from kohort.operators.concordance import concordance_index

ADM = "stay_id bigint, patient_id string, center_code string, center_name string, admission_date int, discharge_date int, icu_flag int, icu_days double"
PAT = "patient_id string, birth_date int, sex_code int, sex_label string, death_date int"


def test_dates_parse_and_reject(spark):
    df = spark.createDataFrame([(20200229,), (20210229,), (20201301,), (-1,), (None,)], "d int")
    assert [r[0] for r in df.select(ymd_date("d")).collect()] == [dt.date(2020, 2, 29), None, None, None, None]


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2020, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 2, 27)), (dt.date(1999, 2, 28), dt.date(2020, 2, 28))], "b date, a date")
    assert [r[0] for r in df.select(completed_years("b", "a")).collect()] == [19, 21, 20, 21]


def test_decimal_comma_values(spark):
    df = spark.createDataFrame([("1,5",), ("<5",), ("-2",), (" 3,25 ",), ("",), ("-",), (None,), ("NaN",), (">1000",)], "v string")
    assert [r[0] for r in df.select(decimal_comma_value("v")).collect()] == [1.5, None, None, 3.25, None, None, None, None, None]


def test_recurrence_threshold_and_last_known_icu_days(spark):
    adm = spark.createDataFrame(
        [(1, "A", "c", "H1", 20210101, 20210105, 1, 5.0), (2, "A", "c", "H1", 20210220, 20210225, 0, None),
         (3, "B", "c", "H1", 20210101, 20210105, 0, None), (4, "B", "c", "H1", 20210219, 20210221, 0, None)], ADM)
    pat = spark.createDataFrame([("A", 19500101, 1, "Mujer", -1), ("B", 19500101, 0, "Hombre", -1)], PAT)
    rows = {r.patient_id: r for r in ep.index_stays(adm, pat).collect()}
    assert rows["A"].recurrent == 1 and rows["B"].recurrent == 0
    assert rows["A"].icu_days_last == 5.0 and rows["A"].icu_days is None and rows["A"].stay_id == 2


def test_outcome_window_edges(spark):
    rows = [(i, dt.date(2021, 1, 1), dt.date(2021, 1, 11), None if g is None else dt.date(2021, 1, 11) + dt.timedelta(days=g)) for i, g in enumerate([-366, -365, 30, 31, None])]
    df = spark.createDataFrame(rows, "k int, admission_date date, discharge_date date, death_date date")
    got = {r.k: r.hospital_outcome for r in ep.outcome_window(df).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0}


def test_length_of_stay_and_followup(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), dt.date(2021, 1, 11), dt.date(2021, 1, 16)), (2, dt.date(2021, 1, 1), dt.date(2021, 1, 11), dt.date(2021, 2, 11))],
        "k int, admission_date date, discharge_date date, death_date date",
    )
    got = {r.k: (r.inpatient_days, r.followup_days) for r in ep.length_of_stay(ep.outcome_window(df)).collect()}
    assert got == {1: (15, 15), 2: (10, 40)}


def test_wave_edges(spark):
    waves = spark.createDataFrame([("Wave 2", dt.date(2020, 5, 11), dt.date(2020, 12, 20)), ("Wave 3", dt.date(2020, 12, 21), dt.date(2021, 3, 7))], "period_name string, start_date date, end_date date")
    df = spark.createDataFrame([(dt.date(2020, 12, 20),), (dt.date(2020, 12, 21),), (dt.date(2023, 1, 1),)], "admission_date date")
    assert [r.wave for r in lk.assign_wave(df, waves).collect()] == ["2", "3", "Unknown"]


def test_any_number_of_periods(spark):
    """100,000 periods of three days, each beginning a day after the one before: the earliest that holds a date counts."""
    first = F.date_from_unix_date(F.col("id").cast("int"))
    periods = spark.range(100_000).select(F.concat(F.lit("Period "), F.col("id")).alias("period_name"), first.alias("start_date"), F.date_add(first, 2).alias("end_date"))
    dates = spark.createDataFrame([(0,), (1,), (70_000,), (100_001,), (100_002,), (None,)], "n int").withColumn("admission_date", F.date_from_unix_date("n"))
    got = {r["n"]: r["wave"] for r in lk.with_wave(dates, periods).collect()}
    assert got == {0: "0", 1: "0", 70_000: "69998", 100_001: "99999", 100_002: "Unknown", None: "Unknown"}


def test_prior_dose_lag_and_protection_levels(spark):
    adm = dt.date(2022, 6, 30)
    idx = spark.createDataFrame([(p, p + "_s", adm) for p in ["P3a", "P3b", "P2a", "P2b", "N", "L14", "L15"]], "patient_id string, stay_id string, admission_date date")
    def ymd(d):
        return int(d.strftime("%Y%m%d"))
    def before(days):
        return ymd(adm - dt.timedelta(days=days))
    vacc = [("P3a", before(d)) for d in (400, 300, 180)] + [("P3b", before(d)) for d in (400, 300, 181)]
    vacc += [("P2a", before(d)) for d in (300, 180)] + [("P2b", before(d)) for d in (300, 181)]
    vacc += [("L14", before(14)), ("L15", before(15))]
    v = spark.createDataFrame([(p, d, "x", dt.datetime(2022, 1, 1)) for p, d in vacc], "patient_id string, dose_date int, product string, extracted_at timestamp")
    shots = {r.patient_id: r.num_shots for r in lk.count_prior_doses(idx, v).collect()}
    assert shots["L14"] == 0 and shots["L15"] == 1
    status = {r.patient_id: r.status for r in lk.protection_status(idx, v).collect()}
    assert status.get("P3a") == "Protected" and "P3b" not in status
    assert "P2a" not in status and status.get("P2b") == "Incomplete" and status.get("N") == "Unprotected"


def test_trim_constant_column_drops_everything(spark):
    df = spark.createDataFrame([(5,)] * 10, "t int")
    kept, lim = trim_upper_tail(df, "t")
    assert lim == 5.0 and kept.count() == 0


def test_concordance_on_a_tiny_table(spark):
    # (time, event, age): deaths at 1 and 2; the tie at time 2 counts the death as earlier
    df = spark.createDataFrame([(1, 1, 80), (2, 1, 70), (2, 0, 60), (3, 0, 70), (4, 1, 50)], "time int, event int, age int")
    r = concordance_index(df, "time", "event", "age").first()
    # death at 1 (80) vs 4 partners: all concordant; death at 2 (70) vs censored 2 (60), 3 (70), 4 (50): 2 concordant, 1 tied
    assert (r.comparable, r.concordant, r.tied, r.discordant) == (7, 6, 1, 0)
    assert r.c == pytest.approx(6.5 / 7)


def test_resolve_episode_pairs_cases(spark):
    # (patient, stay, hospital, admission, discharge)
    stays = [
        ("T1", 1, "H1", 20210101, 20210110), ("T1", 2, "H2", 20210110, 20210120),  # transfer: both dropped
        ("M", 3, "H1", 20210101, 20210110), ("M", 4, "H1", 20210102, 20210115),  # same hospital next day: merged
        ("O", 5, "H1", 20210101, 20210110), ("O", 6, "H2", 20210102, 20210115),  # other hospital next day: dropped
        ("S", 7, "H1", 20210101, 20210105), ("S", 8, "H2", 20210101, 20210109),  # same day, other hospital: longer kept
        ("E", 9, "H1", 20210101, 20210105), ("E", 10, "H1", 20210101, 20210105),  # identical dates: dropped
        ("D", 11, "H1", 20210101, 20210105), ("D", 12, "H1", 20210301, 20210305),  # death > 30 days after first stay
        ("K", 13, "H1", 20210101, 20210105), ("K", 14, "H1", 20210201, 20210205), ("K", 15, "H1", 20210301, 20210305),
    ]
    adm = spark.createDataFrame([(s, p, "c", h, a, d, 0, None) for p, s, h, a, d in stays], ADM)
    pat = spark.createDataFrame([(p, 19500101, 1, "Mujer", 20210310 if p == "D" else -1) for p in {x[0] for x in stays}], PAT)
    out = {r.stay_id: r for r in ep.resolve_episode_pairs(adm, pat).collect()}
    assert not {1, 2, 5, 6, 9, 10, 3, 7} & set(out)
    assert out[4].admission_date == dt.date(2021, 1, 1) and out[4].case == "2_a"
    assert out[8].case == "4_b"
    assert out[11].death_date is None and out[12].death_date == dt.date(2021, 3, 10)
    assert {out[i].case for i in (13, 14, 15)} == {"review"}


def test_partitioning_does_not_change_index_stays(spark, sf001):
    from kohort.sources.extracts import Tables

    t = Tables(spark, sf001)
    a = sorted(ep.index_stays(t.admissions, t.patients).collect())
    b = sorted(ep.index_stays(t.admissions.repartition(3, "stay_id"), t.patients.repartition(5)).collect())
    assert a == b


def test_collapse_flags_leaves_no_wave_null(spark):
    df = spark.createDataFrame([(0, 1, 0), (0, 0, 0), (1, 0, 0)], "wave_3 int, wave_4 int, wave_5 int")
    assert [r.wave for r in lk.collapse_flags(df, ["wave_3", "wave_4", "wave_5"]).collect()] == ["4", None, "3"]


def test_conditions_after_admission_do_not_count_as_of(spark):
    idx = spark.createDataFrame([("A", dt.date(2021, 1, 10))], "patient_id string, admission_date date")
    cc = spark.createDataFrame([("A", "c1", "Asma", 20210101, -1), ("A", "c2", "EPOC", 20210301, -1)], "patient_id string, condition_code string, condition_desc string, onset_date int, end_date int")
    groups = spark.createDataFrame([("Asma", "pmhx_asthma"), ("EPOC", "pmhx_copd")], "condition_desc string, group_name string")
    r = lk.comorbidity_flags_as_of(idx, cc, groups).first()
    assert (r.pmhx_asthma, r.pmhx_copd) == (1, 0)


def test_correlation_matrix(spark):
    from kohort.operators.describe import correlation_matrix

    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 3.0), (3.0, 6.0, 1.0)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0) and got[("a", "c")] == pytest.approx(-1.0)


def test_prefix_counts_with_several_buckets(spark):
    from kohort.operators.ranks import prefix_counts

    df = spark.createDataFrame([(float(v), (v % 3) + 1) for v in range(200)], "v double, c int")
    one = {r.v: r.below for r in prefix_counts(df, "v", "c").collect()}
    many = {r.v: r.below for r in prefix_counts(df, "v", "c", rows_per_bucket=17).collect()}
    expect, acc = {}, 0
    for v in range(200):
        expect[float(v)] = acc
        acc += (v % 3) + 1
    assert one == expect and many == expect


def test_generic_column_operators(spark):
    from kohort.operators.columns import coerce_types, conform_columns, frequency_table, recode_values

    df = spark.createDataFrame([("a", " 1,5", "x", 1, 0), ("b", ".", "y", 0, 1)], "id string, v string, h string, pmhx_b int, pmhx_a int")
    c = conform_columns(df, rename={"h": "center"}, drop=["v"], order=["center", "id", "missing"], prefixes=["pmhx_"])
    assert c.columns == ["center", "id", "pmhx_a", "pmhx_b"]
    t = coerce_types(df.withColumn("v", F.regexp_replace("v", ",", ".")), {"v": "double"})
    assert [r.v for r in t.collect()] == [1.5, None]
    names = spark.createDataFrame([(" H1 ",), ("H2",), ("H3",)], "c string")
    keep = [r.c for r in recode_values(names, "c", {"H1": "Hospital one", "H2": "Hospital two"}).collect()]
    strict = [r.c for r in recode_values(names, "c", {"H1": "Hospital one"}, keep_unmatched=False).collect()]
    assert keep == ["Hospital one", "Hospital two", "H3"] and strict == ["Hospital one", None, None]
    f = frequency_table(spark.createDataFrame([("x",), ("y",), ("y",), ("z",)], "c string"), "c", limit=2).collect()
    assert [(r.c, r.patients, r.rank) for r in f] == [("y", 2, 1), ("x", 1, 2)]
