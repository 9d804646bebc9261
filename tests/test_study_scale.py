"""What the study's shared steps pass on does not grow with repeated rows, doses or tasks."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from kohort.functions.dates import ymd_date
from kohort.operators import cox as cx
from kohort.operators import linkage as lk
from kohort.plans import study
from kohort.sources.extracts import SCHEMAS, Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_usual_days_are_dates_without_text(spark):
    """Every day from 1999 to 2001 and impossible neighbours; the plan makes dates from numbers."""
    days = [y * 10000 + m * 100 + d for y in (1999, 2000, 2001) for m in range(0, 14) for d in range(0, 33)] + [-1, None, 0, 2000101, 120000101]
    df = spark.createDataFrame([(d,) for d in days], "d int").select("d", ymd_date("d").alias("day"))

    def expected(d):
        try:
            return dt.date(d // 10000, d // 100 % 100, d % 100) if d and 10000101 <= d <= 99991231 else None
        except ValueError:
            return None

    assert all(r.day == expected(r.d) for r in df.collect())
    assert "make_date" in _plan(df)


def test_cohort_neither_drops_repeats_of_whole_records_nor_keeps_them(spark, tmp_path):
    """Stays and conditions are reduced per patient, so no table of distinct whole records is made or kept."""
    for name, schema in SCHEMAS.items():
        rows = [("Asthma", "pmhx_asthma")] if name == "condition_groups" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = study.cohort_table(Tables(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    assert "onset_date" not in plan and "center_code" not in plan


def test_stays_meet_one_row_of_doses_per_patient(spark):
    """Doses repeated and on many days: stays join on the patient alone, and each keeps one row."""
    stays = spark.createDataFrame([("a", dt.date(2021, 6, 1)), ("a", dt.date(2021, 1, 20)), ("b", dt.date(2021, 6, 1)), ("a", None), (None, dt.date(2021, 6, 1))], "patient_id string, admission_date date")
    doses = spark.createDataFrame([("a", 20210101), ("a", 20210101), ("a", 20210105), ("a", 20210518), ("b", None), (None, 20210101)], "patient_id string, dose_date int")
    out = lk.with_prior_doses(stays, doses)
    got = {(r.patient_id, r.admission_date): (r.num_shots, r.last_dose, r.dosed) for r in out.collect()}
    assert got == {
        ("a", dt.date(2021, 6, 1)): (2, dt.date(2021, 1, 5), True),
        ("a", dt.date(2021, 1, 20)): (2, dt.date(2021, 1, 5), True),
        ("b", dt.date(2021, 6, 1)): (0, None, True),
        ("a", None): (0, None, False),
        (None, dt.date(2021, 6, 1)): (0, None, False),
    }
    assert _plan(out).count("Join") == 1


def test_blocks_of_a_day_lie_in_few_partitions(spark):
    """Rows of one day from 40 tasks: their sums leave at most ``DAY_PARTS`` tasks, and whole numbers take one byte each."""
    rows = spark.range(4000).select((F.col("id") % 2 + 1).cast("int").alias("t"), F.lit(1).alias("e"), (F.col("id") % 90).alias("x"), (F.col("id") % 7).alias("y"))
    packed = cx.packed_design(cx.compress_design(rows, "t", "e", ["x", "y"]).repartition(40), 2)
    tasks = packed.withColumn("task", F.spark_partition_id()).groupBy("__time").agg(F.countDistinct("task").alias("n")).collect()
    assert len(tasks) == 2 and all(r.n <= cx.DAY_PARTS for r in tasks)
    cells = np.concatenate([np.frombuffer(r.block, r.kind).reshape(-1, 4) for r in packed.collect()])
    assert set(packed.select("kind").distinct().toPandas()["kind"]) == {"i1"} and cells[:, 0].sum() == 4000
