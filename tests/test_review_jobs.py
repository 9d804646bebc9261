"""Extracts read back from text lose nothing, and rows with impossible dates are set aside."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from kohort.operators.linkage import collapse_flags
from kohort.plans import review_jobs, study
from kohort.plans.cohort_jobs import ymd_date
from kohort.sources.extracts import EXTRACTS, SCHEMAS, Tables, read_delimited
from kohort.sources.storage import export_table, new_output_path, shared_dir


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delimited_extracts_keep_every_value(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["table_name"], r["column_name"]): r[2:] for r in review_jobs.read_delimited_extracts(spark, root).collect()}
    for name in (*EXTRACTS, "waves"):
        df = getattr(Tables(spark, root), name)
        for c, kind in df.dtypes:
            value = ymd_date(c) if kind == "int" and c.endswith("_date") else F.when(~F.isnan(c), F.col(c)) if kind == "double" else F.col(c)
            assert got[name, c] == tuple(df.agg(F.count("*"), F.count(value), F.count_distinct(value)).first()), (name, c)


def test_text_with_separators_quotes_breaks_and_blanks_survives(spark):
    """The values are made up for the test."""
    rows = [("a|b", "say \"x\""), ("", None), (" c ", "one\ntwo"), (None, "\\"), ("NaN", "d\r\ne")]
    df = spark.createDataFrame(rows, "alias_name string, center_name string")
    path = new_output_path(spark, "texts")
    export_table(df, path, "|")
    assert sorted(map(str, read_delimited(spark, path, SCHEMAS["hospital_aliases"]).collect())) == sorted(map(str, df.collect()))


def test_impossible_events_are_set_aside_with_their_reason(spark, sf001):
    before = set(glob.glob(f"{shared_dir(spark)}/kohort-exports/impossible-events-*"))
    counts = review_jobs.impossible_event_dates(spark, sf001).collect()
    (path,) = set(glob.glob(f"{shared_dir(spark)}/kohort-exports/impossible-events-*")) - before
    rows = spark.read.parquet(path)
    for reason in ("before_birth", "after_death"):
        assert rows.filter(F.col("reason").contains(reason)).count() == sum(r[reason] for r in counts)


def test_wave_labels_equal_the_waves_behind_the_flags(spark, sf001):
    cohort = study.build_cohort(spark, sf001)
    labelled = collapse_flags(cohort, [c for c in cohort.columns if c.startswith("wave_")], out="label")
    assert labelled.filter("label is not null and label != wave").count() == 0
    assert sum(r["patients"] for r in review_jobs.cohort_by_wave_label(spark, sf001).collect()) == cohort.count()
