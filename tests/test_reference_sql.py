"""Each job that has a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from kohort.plans import analysis_jobs, cohort_jobs, lab_jobs, population_jobs, review_jobs, study
from kohort.plans.reference_sql import load_reference_sql
from tests.compare import assert_same_rows, duck_tables

SQL = load_reference_sql()


def _job(name):
    for mod in (cohort_jobs, analysis_jobs, study, review_jobs, lab_jobs, population_jobs):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, root, name):
    df = _job(name)(spark, root)
    got = df.collect()
    con = duck_tables(root)
    res = con.execute(SQL[name])
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    assert_same_rows(got, res.fetchall(), cols)
