"""Export round trip, staged extracts that later runs reuse, and imputation properties.

The ids below are made up for the tests; they carry delimiters, quotes and line breaks on purpose.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kohort.operators.impute import bayesian_ridge_from_moments, iterative_impute
from kohort.plans import analysis_jobs as aj
from kohort.plans import study
from kohort.sources import storage

SCHEMA = StructType([StructField("stay_id", LongType()), StructField("patient_id", StringType()), StructField("time", IntegerType()), StructField("event", IntegerType())])


def test_export_round_trip_keeps_every_value(spark):
    ids = ['plain', 'with,comma', 'with "quote"', 'line\nbreak', ' padded ', '', None, '"', 'ünïcode;|']
    df = spark.createDataFrame([(i, v, i * 3, i % 2) for i, v in enumerate(ids)], SCHEMA)
    path = storage.new_output_path(spark, "roundtrip")
    storage.export_table(df, path)
    back = storage.read_exported(spark, path, SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.stay_id) == sorted(df.collect(), key=lambda r: r.stay_id)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    assert '"plain"' in text and ',0,0' in text


def test_export_job_reads_back_the_frame(spark, sf001):
    got = aj.export_analysis_frame(spark, sf001)
    want = aj.frame(spark, sf001).select("stay_id", "patient_id", "time", "event")
    assert sorted(got.collect()) == sorted(want.collect())


def test_stage_extracts_reuses_complete_copies(spark, sf0001):
    first = sorted(study.stage_extracts(spark, sf0001).collect())
    path = storage.staging_path(spark, sf0001, "patients")
    assert storage.is_complete(spark, path)
    staged, reused = storage.stage_table(spark, spark.read.parquet(path), path)
    assert reused
    assert sorted(study.stage_extracts(spark, sf0001).collect()) == first
    for r in first:
        assert r.rows_staged <= r.rows_read


def test_stage_rewrites_a_partial_copy(spark, sf0001):
    path = storage.new_output_path(spark, "partial")
    spark.range(5).write.parquet(path)
    os.remove(os.path.join(path, storage.SUCCESS_MARKER))
    assert not storage.is_complete(spark, path)
    staged, reused = storage.stage_table(spark, spark.range(7), path)
    assert not reused and staged.count() == 7 and storage.is_complete(spark, path)


def test_bayesian_ridge_recovers_a_clean_line():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 2))
    y = 1.5 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.01, size=500)
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    b0, b = bayesian_ridge_from_moments(xc.T @ xc, xc.T @ yc, yc @ yc, xm, ym, 500)
    assert np.allclose(b, [2.0, -1.0], atol=1e-2) and abs(b0 - 1.5) < 1e-2


def test_imputation_keeps_observed_values(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(10, 2, 200)
    b = 2 * a + rng.normal(0, 0.1, 200)
    rows = [(i, float(a[i]) if i % 7 else None, float(b[i]) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    out = {r.k: r for r in iterative_impute(df, ["a", "b"], max_iter=5).collect()}
    for k, va, vb in rows:
        if va is not None:
            assert out[k].a == round(va, 2)
        if vb is not None:
            assert out[k].b == round(vb, 2)
        assert out[k].a is not None and out[k].b is not None and out[k].a >= 0
    filled = [(out[k].a, out[k].b) for k, va, vb in rows if va is None and vb is not None]
    assert all(abs(fa - fb / 2) < 0.5 for fa, fb in filled)


def test_one_pass_rounds_land_near_the_chained_result(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(10, 2, 300)
    b = 2 * a + rng.normal(0, 0.1, 300)
    c = a - b / 4 + rng.normal(0, 0.1, 300)
    rows = [(i, float(a[i]) if i % 7 else None, float(b[i]) if i % 5 else None, float(c[i]) if i % 3 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, a double, b double, c double")
    seq = {r.k: r for r in iterative_impute(df, ["a", "b", "c"], max_iter=10).collect()}
    one = {r.k: r for r in iterative_impute(df, ["a", "b", "c"], max_iter=10, sequential=False).collect()}
    # on average an imputed cell moves by less than a tenth of its column's spread
    for col, spread in (("a", a.std()), ("b", b.std()), ("c", c.std())):
        diffs = [abs(getattr(seq[k], col) - getattr(one[k], col)) for k, *vals in rows if vals["abc".index(col)] is None]
        assert np.mean(diffs) < 0.1 * spread


def test_export_cuts_long_tables_into_files_of_bounded_size(spark, monkeypatch):
    """Each file has its own header, and line breaks inside text never part a row."""
    monkeypatch.setattr(storage, "FILE_CHARS", 400)
    df = spark.range(200, numPartitions=1).select("id", F.concat(F.lit("one\ntwo;"), F.col("id").cast("string")).alias("note"))
    path = storage.new_output_path(spark, "bounded-files")
    storage.export_table(df, path, ";")
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 5 and max(sizes) < 500
    assert sorted(map(tuple, storage.read_exported(spark, path, df.schema, ";").collect())) == sorted(map(tuple, df.collect()))


def test_labs_are_clipped_and_imputed_from_one_run_of_their_plan(spark):
    seen = spark.sparkContext.accumulator(0)

    def value(i):
        seen.add(1)
        return None if i % 5 == 0 else float(i)

    df = spark.range(100).select("id", F.udf(value, "double")("id").alias("lab_a"), (F.col("id") % 7).cast("double").alias("lab_b"))
    out = study._imputed_labs(df)
    assert out.filter("lab_a is null").count() == 0 and seen.value == 100
