"""Jobs over laboratory results: another network's results in the study's units, and the course of each stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.functions.text import decimal_comma_value, trimmed
from kohort.operators import episodes as ep
from kohort.operators.lookups import maybe_broadcast
from kohort.plans.cohort_jobs import typed_labs
from kohort.sources.extracts import Tables
from kohort.sources.storage import new_output_path

MICRO_SIGN, GREEK_MU = "µ", "μ"


def unit_key(col: str) -> Column:
    """A unit as it compares: without outer white space and case, the micro sign as the Greek letter."""
    return F.translate(F.lower(trimmed(col)), MICRO_SIGN, GREEK_MU)


def in_standard_units(results: DataFrame, analytes: DataFrame, units: DataFrame) -> DataFrame:
    """``results`` with ``lab_name``, ``value`` in the analyte's standard unit, and ``status``.

    ``status`` says why a result has no value: ``unknown analyte``, ``no number`` or
    ``unknown unit``, the first that applies.  No unit is guessed.
    """
    known = units.select(
        F.col("lab_name").alias("__lab"), unit_key("standard_unit").alias("__standard"), unit_key("other_unit").alias("__other"), F.col("factor").alias("__factor")
    )
    names = analytes.select(F.col("analyte_desc").alias("__analyte"), "lab_name").join(known, F.col("lab_name") == F.col("__lab"), "left")
    rows = results.join(maybe_broadcast(names), trimmed("analyte_desc") == F.col("__analyte"), "left")
    number, unit = decimal_comma_value("value_text"), unit_key("unit_text")
    factor = F.when(unit == F.col("__standard"), 1.0).when(unit == F.col("__other"), F.col("__factor"))
    status = (
        F.when(F.col("__lab").isNull(), "unknown analyte").when(number.isNull(), "no number").when(factor.isNull(), "unknown unit").otherwise("ok")
    )
    return rows.withColumn("status", status).withColumn("value", F.when(F.col("status") == "ok", number * factor)).select(
        *results.columns, "lab_name", "value", "status"
    )


def harmonize_lab_units(spark: SparkSession, root: str) -> DataFrame:
    """Every result of the partner network under the study's analyte and in its unit, or the reason why it has none.

    Results without a value are also set aside whole, in a new folder ``unconverted-labs-...`` of the shared working folder.
    """
    t = Tables(spark, root)
    rows = in_standard_units(t.partner_labs, t.analytes, t.lab_units)
    rows.filter("status != 'ok'").write.parquet(new_output_path(spark, "unconverted-labs"))
    return rows.select("result_id", "lab_name", "value", "status")


def lab_course_by_stay(spark: SparkSession, root: str) -> DataFrame:
    """Per stay and analyte: results drawn during it, first and last day's value, extremes and change per day.

    Results are reduced to one row per patient, analyte and day, and stays to one row
    per day with its date, so that both meet on patient and day and no patient's
    results are compared with all their stays.
    """
    t = Tables(spark, root)
    results = typed_labs(t.lab_results.distinct(), t.analytes).filter("lab_name IS NOT NULL AND value IS NOT NULL")
    daily = results.groupBy("patient_id", F.col("draw_date").alias("day"), "lab_name").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    stays = ep.typed_admissions(t.admissions).filter("discharge_date >= admission_date")
    nights = stays.select("stay_id", "patient_id", "admission_date", F.explode(F.sequence("admission_date", "discharge_date")).alias("day"))
    slope = F.regr_slope("mean", F.datediff("day", "admission_date").cast("double"))
    return nights.join(daily, ["patient_id", "day"]).groupBy("stay_id", "lab_name").agg(
        F.sum("n").alias("results"), F.count("*").alias("draw_days"), F.min_by("mean", "day").alias("first_value"), F.max_by("mean", "day").alias("last_value"),
        F.min("low").alias("lowest"), F.max("high").alias("highest"), F.round(slope, 6).alias("slope"),
    )
