"""Incremental staging takes each arriving file once and never stages a row twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kohort.plans import review_jobs
from kohort.sources.storage import staging_path
from kohort.streaming.incremental import stage_incrementally, staged_rows
from kohort.sources.extracts import SCHEMAS


def test_files_are_staged_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="kohort-stream-")
    src, dst, ck = (os.path.join(base, x) for x in ("in", "out", "ck"))
    vacc = spark.read.schema(SCHEMAS["vaccinations"]).parquet(f"{sf0001}/vaccinations.parquet")
    first, second = vacc.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/part1")
    assert stage_incrementally(spark, f"{src}/*", "vaccinations", dst, ck) >= 1
    n1 = staged_rows(spark, dst, "vaccinations").count()
    assert n1 == first.distinct().count()
    second.unionByName(first.limit(5)).write.parquet(f"{src}/part2")
    stage_incrementally(spark, f"{src}/*", "vaccinations", dst, ck)
    assert stage_incrementally(spark, f"{src}/*", "vaccinations", dst, ck) == 0
    got = staged_rows(spark, dst, "vaccinations")
    assert got.count() == vacc.distinct().count() == got.distinct().count()


def test_replayed_batch_keeps_its_rows(spark, sf0001):
    base = tempfile.mkdtemp(prefix="kohort-stream-")
    src, dst = os.path.join(base, "in"), os.path.join(base, "out")
    spark.read.schema(SCHEMAS["vaccinations"]).parquet(f"{sf0001}/vaccinations.parquet").write.parquet(f"{src}/part1")
    stage_incrementally(spark, f"{src}/*", "vaccinations", dst, os.path.join(base, "first"))
    before = staged_rows(spark, dst, "vaccinations").count()
    # a lost commit: the same files come again under the same batch id
    stage_incrementally(spark, f"{src}/*", "vaccinations", dst, os.path.join(base, "second"))
    assert staged_rows(spark, dst, "vaccinations").count() == before > 0


def test_a_batch_reads_only_its_months_and_a_later_call_goes_on(spark, sf0001, tmp_path):
    src, dst, progress = (str(tmp_path / x) for x in ("in", "out", "progress"))
    labs = spark.read.schema(SCHEMAS["lab_results"]).parquet(f"{sf0001}/lab_results.parquet")
    early = labs.filter("extracted_at < '2021-06-01'")
    early.write.parquet(f"{src}/part1")
    stage_incrementally(spark, f"{src}/*", "lab_results", dst, progress, month_of="extracted_at")
    labs.filter("extracted_at >= '2021-05-01'").withColumn("value_text", F.when(F.col("value_text") != "-", F.col("value_text"))).unionByName(early).write.parquet(f"{src}/part2")
    stage_incrementally(spark, f"{src}/*", "lab_results", dst, progress, month_of="extracted_at")
    whole = spark.read.schema(SCHEMAS["lab_results"]).parquet(f"{src}/*").distinct()
    got = staged_rows(spark, dst, "lab_results")
    assert got.count() == whole.count() == got.intersect(whole).count()
    assert stage_incrementally(spark, f"{src}/*", "lab_results", dst, progress, month_of="extracted_at") == 0


def test_the_job_continues_where_it_stopped(spark, odd):
    first = sorted(map(tuple, review_jobs.incremental_lab_staging(spark, odd).collect()))
    folder = staging_path(spark, odd, "arriving_lab_results")
    batches = spark.read.parquet(f"{folder}/rows").select("batch").distinct().count()
    assert first == sorted(map(tuple, review_jobs.incremental_lab_staging(spark, odd).collect()))
    assert batches == spark.read.parquet(f"{folder}/rows").select("batch").distinct().count()
