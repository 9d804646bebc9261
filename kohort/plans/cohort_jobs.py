"""Jobs over the raw extracts: ingestion, linkage, index stays and quality reports.

Each job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding ``{table}.parquet`` files.  The result is lazy; nothing is
collected here except the bounded lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kohort.functions.dates import completed_years, days_between, ymd_date
from kohort.functions.text import decimal_comma_value, trimmed
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators import quality as qa
from kohort.operators.lookups import maybe_broadcast
from kohort.sources.extracts import EXTRACTS, Tables

# Vaccination-eligibility subgroups: (minimum age, campaign start date) per age band.
ELIGIBILITY_GROUPS = [(80, "2020-12-27"), (70, "2021-04-05"), (60, "2021-05-03"), (40, "2021-06-01"), (18, "2021-07-20")]
PRE_VACCINE_WAVES = ("1", "2")


# ----------------------------------------------------------------------------- ingestion


def ingest_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient rows with parsed dates and a flag for malformed ones."""
    t = Tables(spark, root)
    return ep.typed_patients(t.patients.distinct())


def malformed_date_report(spark: SparkSession, root: str) -> DataFrame:
    """How many patients carry a birth or death value that is not a real date."""
    return ingest_patients(spark, root).agg(F.count(F.lit(1)).alias("patients"), F.sum("bad_date").cast("long").alias("malformed"))


def ingest_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Every stay, typed: parsed dates, trimmed hospital, ICU days without NaN."""
    t = Tables(spark, root)
    return ep.typed_admissions(t.admissions).drop("center_name")


def ingest_chronic_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct condition rows with parsed dates and their condition group."""
    t = Tables(spark, root)
    g = maybe_broadcast(t.condition_groups.select(F.col("condition_desc").alias("__d"), "group_name"))
    rows = t.chronic_conditions.distinct()
    return rows.join(g, F.col("condition_desc") == F.col("__d"), "left").select(
        "patient_id",
        "condition_desc",
        ymd_date("onset_date").alias("onset_date"),
        ymd_date("end_date").alias("end_date"),
        "group_name",
    )


def typed_labs(labs: DataFrame, analytes: DataFrame) -> DataFrame:
    """Lab rows with trimmed analyte, its lab column name and the parsed value."""
    a = maybe_broadcast(analytes.select(F.col("analyte_desc").alias("__a"), "lab_name"))
    d = labs.withColumn("analyte", trimmed("analyte_desc"))
    return d.join(a, F.col("analyte") == F.col("__a"), "left").select(
        "patient_id",
        ymd_date("draw_date").alias("draw_date"),
        "analyte_desc",
        "analyte",
        "lab_name",
        decimal_comma_value("value_text").alias("value"),
        "value_text",
        "extracted_at",
    )


def ingest_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lab rows, analyte mapped to its lab column, decimal-comma values parsed."""
    t = Tables(spark, root)
    return typed_labs(t.lab_results.distinct(), t.analytes).select(
        "patient_id", "draw_date", "analyte", "lab_name", "value",
        F.col("value").isNotNull().cast("int").alias("is_numeric"), "extracted_at",
    )


def ingest_vaccinations(spark: SparkSession, root: str) -> DataFrame:
    """One row per dose record (patient, date, product) with its first arrival time."""
    t = Tables(spark, root)
    return t.vaccinations.groupBy("patient_id", ymd_date("dose_date").alias("dose_date"), "product").agg(
        F.min("extracted_at").alias("first_extracted_at")
    )


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeats of every extract."""
    t = Tables(spark, root)
    return qa.duplicate_counts({name: getattr(t, name) for name in EXTRACTS})


def lab_late_arrivals(spark: SparkSession, root: str, late_days: int = 14) -> DataFrame:
    """Lab rows per analyte that reached the extract more than ``late_days`` after the draw."""
    t = Tables(spark, root)
    return qa.late_arrivals(t.lab_results, late_days).select("analyte", "rows", "late_rows", "late_pct", "max_delay_days")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per admissions column (NaN ICU days and ``-1`` dates count as NULL)."""
    t = Tables(spark, root)
    adm = t.admissions
    extra = {"icu_days": F.isnan("icu_days"), "admission_date": F.col("admission_date") == -1, "discharge_date": F.col("discharge_date") == -1}
    return qa.null_profile(adm, extra)


# ----------------------------------------------------------------------------- per stay


def admission_wave(spark: SparkSession, root: str) -> DataFrame:
    """Wave label and one 0/1 flag per wave for every stay."""
    t = Tables(spark, root)
    a = t.admissions.select("stay_id", ymd_date("admission_date").alias("admission_date"))
    return lk.assign_wave(a, t.waves).drop("admission_date")


def age_at_admission(spark: SparkSession, root: str) -> DataFrame:
    """Completed years at each admission of a known patient."""
    t = Tables(spark, root)
    a = ep.typed_admissions(t.admissions).select("stay_id", "patient_id", "admission_date")
    p = ep.typed_patients(t.patients).select("patient_id", "birth_date")
    return a.join(p, "patient_id").select("stay_id", completed_years("birth_date", "admission_date").alias("age"))


def hospital_province(spark: SparkSession, root: str) -> DataFrame:
    """Province of each stay's hospital by trimmed name (no alias lookup)."""
    t = Tables(spark, root)
    a = ep.typed_admissions(t.admissions).select("stay_id", "center")
    return lk.map_province(a, t.hospitals).select("stay_id", "center", "province")


def _canonical_stays(t: Tables) -> DataFrame:
    return lk.canonical_center(ep.typed_admissions(t.admissions), t.hospital_aliases)


def hospital_type_join(spark: SparkSession, root: str) -> DataFrame:
    """Stays of known hospitals with their hospital type, after alias normalisation."""
    t = Tables(spark, root)
    return lk.attach_facility(_canonical_stays(t), t.hospitals).select("stay_id", "center", "center_type")


def hospital_type_losses(spark: SparkSession, root: str) -> DataFrame:
    """The stays that the hospital-type join loses, counted per unmatched hospital name."""
    t = Tables(spark, root)
    lost = lk.attach_facility(_canonical_stays(t), t.hospitals, how="left_anti")
    return lost.groupBy("center").agg(F.count(F.lit(1)).alias("stays_lost"))


def center_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each raw hospital spelling, its canonical name, stays and whether it is a known hospital."""
    t = Tables(spark, root)
    return lk.center_name_map(t.admissions, t.hospital_aliases, t.hospitals)


def prior_dose_count(spark: SparkSession, root: str, lag_days: int = 14) -> DataFrame:
    """Doses given more than ``lag_days`` before each admission and a vaccinated flag."""
    t = Tables(spark, root)
    a = ep.typed_admissions(t.admissions).select("stay_id", "patient_id", "admission_date")
    return lk.count_prior_doses(a, t.vaccinations, lag_days).select("stay_id", "num_shots", "vaccinated")


def repeat_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stays of patients admitted twice or more, with the count and the discharge-to-death gap."""
    t = Tables(spark, root)
    return ep.repeat_episodes(t.admissions, t.patients)


def unlinked_patients(spark: SparkSession, root: str) -> DataFrame:
    """Ids found only in patients or only in admissions."""
    t = Tables(spark, root)
    return lk.key_differences(t.patients, t.admissions)


def cohort_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Rows, admission range, missing dates and hospitals per wave and overall."""
    t = Tables(spark, root)
    a = ep.typed_admissions(t.admissions)
    a = lk.with_wave(a, t.waves)
    return qa.cohort_sanity(a, "wave", "admission_date", "discharge_date", "center")


def icu_days_null_rate_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Percent of stays per hospital without an ICU-days value."""
    t = Tables(spark, root)
    a = t.admissions.select(trimmed("center_name").alias("center"), "icu_days")
    return qa.null_rate_by_group(a, "center", "icu_days")


def multi_stay_share_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each hospital's patients who have more than one stay anywhere."""
    t = Tables(spark, root)
    a = t.admissions.select(trimmed("center_name").alias("center"), "patient_id")
    return qa.multi_stay_share(a)


# ----------------------------------------------------------------------------- index stay


def _index(t: Tables) -> DataFrame:
    return ep.index_stays(t.admissions, t.patients)


def index_stay(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's last stay with stay count, last known ICU days and readmission flag."""
    t = Tables(spark, root)
    return _index(t).select(
        "patient_id", "stay_id", "admission_date", "discharge_date", "stays",
        F.col("icu_days_last").alias("icu_days"), "recurrent",
    )


def recurrence_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of patients readmitted 50 or more days after their first stay."""
    t = Tables(spark, root)
    return qa.level_shares(_index(t), "recurrent", decimals=3, count_name="patients")


def _index_outcome(t: Tables) -> DataFrame:
    return ep.outcome_window(ep.with_patient_facts(_index(t), t.patients))


def outcome_window(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each index stay from the death-minus-discharge gap."""
    t = Tables(spark, root)
    return _index_outcome(t).select("patient_id", "stay_id", "g", "hospital_outcome")


def length_of_stay_and_followup(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient days, delay to death and follow-up of each index stay."""
    t = Tables(spark, root)
    return ep.length_of_stay(_index_outcome(t)).select(
        "patient_id", F.col("hospital_outcome").alias("outcome"), "inpatient_days", "delta_days_death", "followup_days"
    )


def comorbidity_flags(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per condition group for every patient."""
    t = Tables(spark, root)
    return lk.comorbidity_flags(t.patients, t.chronic_conditions, t.condition_groups)


def _protection(t: Tables) -> DataFrame:
    return lk.protection_status(_index(t), t.vaccinations)


def protection_status(spark: SparkSession, root: str) -> DataFrame:
    """Unprotected, Protected or Incomplete at the index stay; other patients drop out."""
    t = Tables(spark, root)
    return _protection(t).select("patient_id", "stay_id", "num_shots", "status")


def protection_level_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of patients per protection level."""
    t = Tables(spark, root)
    return qa.level_shares(_protection(t), "status", decimals=2, count_name="patients")


def eligibility_membership(df: DataFrame, groups=ELIGIBILITY_GROUPS, lag_days: int = 14) -> DataFrame:
    """One row per (row, subgroup) it belongs to: age at least the minimum and admitted
    ``lag_days`` after the subgroup's start.  A narrow explode, no join."""
    members = F.array(
        *[
            F.when((F.col("age") >= a) & (F.col("admission_date") >= F.date_add(F.lit(s).cast("date"), lag_days)), F.lit(a))
            for a, s in groups
        ]
    )
    return df.withColumn("min_age", F.explode(F.filter(members, lambda x: x.isNotNull())))


def eligibility_subcohorts(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping age and calendar subgroups each index-stay patient belongs to."""
    t = Tables(spark, root)
    idx = ep.with_patient_facts(_index(t), t.patients)
    return eligibility_membership(idx).select("patient_id", F.col("min_age").cast("int"))


def _eligibility_rules(waves_col: str = "wave"):
    w = F.col(waves_col)
    return [
        ("adult", F.col("age") >= 18),
        ("stay_nonnegative", days_between("admission_date", "discharge_date") >= 0),
        ("death_window", F.col("death_date").isNull() | (days_between("discharge_date", "death_date") >= -365)),
        ("known_wave", w != "Unknown"),
        ("post_vaccine_wave", ~w.isin(*PRE_VACCINE_WAVES)),
    ]


def apply_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Index stays that pass every eligibility rule, with age, wave and outcome."""
    t = Tables(spark, root)
    idx = lk.with_wave(ep.with_patient_facts(_index(t), t.patients), t.waves)
    keep = None
    for _, cond in _eligibility_rules():
        keep = cond if keep is None else keep & cond
    kept = idx.filter(F.coalesce(keep, F.lit(False)))
    g = days_between("discharge_date", "death_date")
    return kept.select("patient_id", "stay_id", "age", "wave", F.when(g.between(-365, 30), 1).otherwise(0).alias("hospital_outcome"))


def attrition_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and left after each ordered eligibility rule."""
    t = Tables(spark, root)
    idx = lk.with_wave(ep.with_patient_facts(_index(t), t.patients), t.waves)
    return qa.attrition_report(idx, _eligibility_rules())


def small_hospitals(spark: SparkSession, root: str, min_rows: int = 150) -> DataFrame:
    """Hospitals with fewer than ``min_rows`` index-stay patients."""
    t = Tables(spark, root)
    return _index(t).groupBy("center").agg(F.count(F.lit(1)).alias("patients")).filter(F.col("patients") < min_rows)


def _ranked(df: DataFrame, partition: list[str], value: str) -> DataFrame:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return df.withColumn("rank", F.row_number().over(w.orderBy(F.desc("patients"), F.col(value).asc_nulls_last())))


def hospital_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients per canonical hospital from their index stays, largest first."""
    t = Tables(spark, root)
    idx = lk.canonical_center(_index(t), t.hospital_aliases)
    counts = idx.groupBy("center").agg(F.count(F.lit(1)).alias("patients"))
    return _ranked(counts, [], "center").select("center", "patients", "rank")


def province_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients per province and per hospital type from their index stays, largest first."""
    t = Tables(spark, root)
    idx = lk.canonical_center(_index(t), t.hospital_aliases)
    h = maybe_broadcast(t.hospitals.select(F.col("center_name").alias("__h"), "province", "center_type"))
    j = idx.join(h, F.col("center") == F.col("__h"), "left")
    levels = F.explode(
        F.array(
            F.struct(F.lit("province").alias("level"), F.col("province").alias("value")),
            F.struct(F.lit("center_type").alias("level"), F.col("center_type").alias("value")),
        )
    )
    long = j.select(levels.alias("lv")).select("lv.level", "lv.value")
    counts = long.groupBy("level", "value").agg(F.count(F.lit(1)).alias("patients"))
    return _ranked(counts, ["level"], "value").select("level", "value", "patients", "rank")


def condition_coverage_by_hospital(spark: SparkSession, root: str, threshold_pct: float = 50.0) -> DataFrame:
    """Per hospital: index-stay patients and percent with no chronic-condition record."""
    t = Tables(spark, root)
    idx = lk.map_province(_index(t).select("patient_id", "center"), t.hospitals)
    return qa.coverage_by_group(idx, t.chronic_conditions, "center", threshold_pct)
