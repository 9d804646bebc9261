"""Jobs about all patients of the hospitals: beds in use, conditions that go together, tables fit to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.functions.dates import days_between
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators.disclosure import coarsened_classes
from kohort.operators.itemsets import frequent_sets
from kohort.operators.lookups import maybe_broadcast
from kohort.operators.occupancy import daily_occupancy
from kohort.sources.extracts import Tables

MIN_CLASS_SIZE = 10
MIN_PATTERN_SHARE = 0.01


def hospital_census(spark: SparkSession, root: str) -> DataFrame:
    """Patients in each hospital's beds every night, and those of them in intensive care.

    The day of discharge does not count.  Stays that overlap or were sent twice count a patient once.
    """
    t = Tables(spark, root)
    stays = lk.canonical_center(ep.typed_admissions(t.admissions), t.hospital_aliases)
    marks = {"patients": F.lit(True), "icu_patients": F.col("icu") == 1}
    return daily_occupancy(stays, "center", "patient_id", "admission_date", "discharge_date", marks)


def multimorbidity_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Condition groups that at least 1 % of all patients have together, how much more often than by chance, and how many of them died."""
    t = Tables(spark, root)
    people = ep.typed_patients(t.patients).select("patient_id", F.col("death_date").isNotNull().cast("long").alias("deaths"))
    pairs = lk.condition_groups_of(t.chronic_conditions, t.condition_groups).join(people, "patient_id")
    total = people.count()
    sets = frequent_sets(pairs, "patient_id", "group_name", total, MIN_PATTERN_SHARE, "deaths")
    return sets.select(
        F.array_join("items", "+").alias("pattern"), F.size("items").alias("size"), F.col("people").alias("patients"),
        (F.col("people") / total / F.col("chance")).alias("lift"), "deaths",
    )


def anonymized_release(spark: SparkSession, root: str) -> DataFrame:
    """Patients and deaths per class of sex, birth years, admission period and place, each class of ten patients or more.

    Level 1 has 5 birth years, the month and the hospital; level 2 has 10 years, the quarter
    and the province; level 3 has 20 years and the year.  Patients still in smaller classes form one last row.
    """
    t = Tables(spark, root)
    stays = lk.canonical_center(ep.with_patient_facts(ep.index_stays(t.admissions, t.patients), t.patients), t.hospital_aliases)
    provinces = maybe_broadcast(t.hospitals.select(F.col("center_name").alias("center"), "province"))
    died = F.coalesce(days_between("discharge_date", "death_date").between(-365, 30), F.lit(False))
    rows = stays.join(provinces, "center", "left").withColumn("deaths", died.cast("long"))

    def level(years: int, period: str, place):
        return {
            "sex_code": F.col("sex"), "born_from": (F.floor(F.year("birth_date") / years) * years).cast("int"),
            "period_from": F.trunc("admission_date", period), "place": place,
        }

    levels = [level(5, "month", F.col("center")), level(10, "quarter", F.col("province")), level(20, "year", F.lit(None).cast("string"))]
    return coarsened_classes(rows, levels, MIN_CLASS_SIZE, ["deaths"]).select(
        "level", "sex_code", "born_from", "period_from", "place", F.col("people").alias("patients"), "deaths"
    )
