"""Typed stays and patients, the per-stay survival frame and the index stay.

Everything here is keyed by ``patient_id``: the joins and aggregates shuffle
once on that key and reuse the partitioning.  Per-patient picks use
aggregates with partial (map-side) combining instead of windows, so one
patient with a huge share of rows never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.functions.dates import completed_years, days_between, is_bad_ymd, ymd_date
from kohort.functions.text import nan_to_null, trimmed


def typed_admissions(admissions: DataFrame) -> DataFrame:
    """Stays with parsed dates, trimmed hospital name and NaN-free ICU days."""
    return admissions.select(
        "stay_id",
        "patient_id",
        trimmed("center_name").alias("center"),
        "center_name",
        ymd_date("admission_date").alias("admission_date"),
        ymd_date("discharge_date").alias("discharge_date"),
        F.col("icu_flag").alias("icu"),
        nan_to_null("icu_days").alias("icu_days"),
    )


def typed_patients(patients: DataFrame) -> DataFrame:
    """Patients with parsed birth and death dates and a malformed-date flag."""
    return patients.select(
        "patient_id",
        ymd_date("birth_date").alias("birth_date"),
        F.col("sex_code").alias("sex"),
        ymd_date("death_date").alias("death_date"),
        F.greatest(is_bad_ymd("birth_date"), is_bad_ymd("death_date")).alias("bad_date"),
    )


def survival_frame(admissions: DataFrame, patients: DataFrame, tail_days: int = 30) -> DataFrame:
    """One right-censored row per stay with a valid date span.

    Stays join their patient; stays whose discharge precedes admission (or with
    a missing date) are left out.  ``event`` is 1 for a death from admission up
    to ``tail_days`` after discharge; ``time`` is the days to that death, else
    the stay plus ``tail_days``.  ``age`` is completed years at admission.
    """
    a = typed_admissions(admissions)
    p = typed_patients(patients)
    f = a.join(p, "patient_id").filter(F.col("discharge_date") >= F.col("admission_date"))
    event = F.when(
        F.col("death_date").between(F.col("admission_date"), F.date_add("discharge_date", tail_days)), 1
    ).otherwise(0)
    return (
        f.withColumn("event", event)
        .withColumn(
            "time",
            F.when(F.col("event") == 1, days_between("admission_date", "death_date")).otherwise(
                days_between("admission_date", "discharge_date") + tail_days
            ),
        )
        .withColumn("age", completed_years("birth_date", "admission_date"))
        .withColumnRenamed("sex", "sex_code")
        .withColumnRenamed("icu", "icu_flag")
    )


def _stay_order() -> list:
    """Latest admission first; ties to the later discharge (missing last), then the larger stay key."""
    return [
        F.col("admission_date").alias("o_adm"),
        F.col("discharge_date").isNotNull().alias("o_has_dis"),
        F.col("discharge_date").alias("o_dis"),
        F.col("stay_id").alias("o_stay"),
    ]


INDEX_PAYLOAD = ("stay_id", "center", "center_name", "admission_date", "discharge_date", "icu", "icu_days")
INDEX_KEYS = ("stay_id", "admission_date", "discharge_date")


def index_stays(admissions: DataFrame, patients: DataFrame, recurrence_days: int = 50, payload=INDEX_PAYLOAD) -> DataFrame:
    """Each patient's last stay (the index stay) with per-patient episode facts.

    Only patients present in ``patients`` and stays with an admission date
    count.  Besides the index stay's own columns it carries ``stays`` (stays
    with an admission date), ``first_admission``, ``icu_days_last`` (ICU days of
    the latest stay that has a value) and ``recurrent`` (last minus first
    admission at least ``recurrence_days``).  ``payload`` narrows the stay
    columns carried (``INDEX_KEYS`` for jobs that need only keys and dates),
    so the scan reads no more columns than the job uses.
    """
    a = typed_admissions(admissions).filter(F.col("admission_date").isNotNull())
    a = a.join(patients.select("patient_id"), "patient_id", "left_semi")
    order = _stay_order()
    names = list(payload)
    payload = [F.col(c).alias(c) for c in names]
    agg = a.groupBy("patient_id").agg(
        F.max(F.struct(*order, *payload)).alias("last"),
        F.count(F.lit(1)).alias("stays"),
        F.min("admission_date").alias("first_admission"),
        F.max(F.when(F.col("icu_days").isNotNull(), F.struct(*order, F.col("icu_days").alias("v")))).alias("icu_last"),
    )
    return agg.select(
        "patient_id",
        *[F.col(f"last.{c}").alias(c) for c in names],
        "stays",
        "first_admission",
        F.col("icu_last.v").alias("icu_days_last"),
        (days_between("first_admission", "last.admission_date") >= recurrence_days).cast("int").alias("recurrent"),
    )


def with_patient_facts(index: DataFrame, patients: DataFrame) -> DataFrame:
    """Attach birth, sex and death dates and age at admission to index stays."""
    p = typed_patients(patients).select("patient_id", "birth_date", "sex", "death_date")
    return index.join(p, "patient_id").withColumn("age", completed_years("birth_date", "admission_date"))


def outcome_window(df: DataFrame, lo: int = -365, hi: int = 30) -> DataFrame:
    """In-hospital outcome from the death-minus-discharge gap ``g``.

    Outcome 1 when ``lo <= g <= hi``; 0 otherwise, also without a death.  Stays
    whose death lies more than ``-lo`` days before discharge are dropped.
    """
    g = days_between("discharge_date", "death_date")
    return (
        df.withColumn("g", g)
        .filter(F.col("g").isNull() | (F.col("g") >= lo))
        .withColumn("hospital_outcome", F.when(F.col("g").between(lo, hi), 1).otherwise(0))
    )


def length_of_stay(df: DataFrame, outcome_col: str = "hospital_outcome", tail_days: int = 30) -> DataFrame:
    """Inpatient days, delay to death and follow-up under the outcome window.

    With outcome 1 the stay runs to the death (even a death after discharge)
    and follow-up is the delay to death; otherwise the stay ends at discharge
    and follow-up adds ``tail_days``.
    """
    died = F.col(outcome_col) == 1
    to_death = days_between("admission_date", "death_date")
    return (
        df.withColumn("inpatient_days", F.when(died, to_death).otherwise(days_between("admission_date", "discharge_date")))
        .withColumn("delta_days_death", F.when(died, to_death))
        .withColumn("followup_days", F.when(died, F.col("delta_days_death")).otherwise(F.col("inpatient_days") + tail_days))
    )


def repeat_episodes(admissions: DataFrame, patients: DataFrame, min_count: int = 2, review_above: int = 2) -> DataFrame:
    """Stays of patients admitted at least ``min_count`` times, for review.

    The per-patient count is an aggregate joined back on the patient key (the
    join reuses the aggregate's partitioning), not a window over a possibly
    huge patient group.
    """
    a = typed_admissions(admissions)
    counts = a.groupBy("patient_id").agg(F.count(F.lit(1)).alias("stay_count")).filter(F.col("stay_count") >= min_count)
    p = typed_patients(patients).select("patient_id", "death_date")
    return (
        a.join(counts, "patient_id")
        .join(p, "patient_id", "left")
        .select(
            "stay_id",
            "patient_id",
            "stay_count",
            days_between("discharge_date", "death_date").alias("days_discharge_to_death"),
            (F.col("stay_count") > review_above).cast("int").alias("review"),
        )
    )


MERGED = ("discharge_date", "icu", "icu_days")


def resolve_episode_pairs(admissions: DataFrame, patients: DataFrame, death_gap_days: int = 30) -> DataFrame:
    """Resolve the two stays of patients admitted exactly twice by ordered case rules.

    With the stays ordered by admission (then discharge, then key), first
    match wins:

    * ``5``: same admission and discharge days: both dropped;
    * ``4_b``: same admission day, different discharge, different hospitals: the longer stay kept;
    * ``1``: second admission on the first discharge day in another hospital (a transfer): both dropped;
      in the same hospital nothing changes;
    * ``2_a``: readmitted 0 or 1 day after the first admission in the same hospital: merged into
      one stay running from the first admission to the later discharge, with the ICU data of both;
    * ``2_b``: the same in another hospital: both dropped;
    * ``X``: death more than ``death_gap_days`` after the first discharge: the death is cleared
      on the first stay;
    * ``none``: both kept.

    Single stays pass through (``single``); patients with three or more stays
    pass through unchanged for manual review (``review``).
    """
    a = typed_admissions(admissions).select("stay_id", "patient_id", "center", "admission_date", "discharge_date", "icu", "icu_days")
    p = typed_patients(patients).select("patient_id", "death_date")
    key = F.struct(F.col("admission_date").alias("a"), F.col("discharge_date").alias("d"), F.col("stay_id").alias("s"), F.col("center").alias("c"))
    summary = a.groupBy("patient_id").agg(F.count(F.lit(1)).alias("__n"), F.min(key).alias("__f"), F.max(key).alias("__l"),
        *[F.max(c).alias(f"__{c}") for c in MERGED])
    j = a.join(summary, "patient_id").join(p, "patient_id", "left")
    f, l_ = F.col("__f"), F.col("__l")
    same_h = f["c"] == l_["c"]
    gap_adm = F.datediff(l_["a"], f["a"])
    first_death_gap = F.datediff(F.col("death_date"), f["d"])
    case = (
        F.when(F.col("__n") == 1, "single")
        .when(F.col("__n") > 2, "review")
        .when((gap_adm == 0) & (f["d"] == l_["d"]), "5")
        .when((gap_adm == 0) & (f["d"] != l_["d"]) & ~same_h, "4_b")
        .when(l_["a"] == f["d"], F.when(~same_h, "1").otherwise("none"))
        .when(gap_adm.isin(0, 1), F.when(same_h, "2_a").otherwise("2_b"))
        .when(F.col("death_date").isNotNull() & (first_death_gap > death_gap_days), "X")
        .otherwise("none")
    )
    j = j.withColumn("case", case)
    is_first = F.col("stay_id") == f["s"]
    shorter = F.col("discharge_date") == F.least(f["d"], l_["d"])
    drop = (
        F.col("case").isin("5", "1", "2_b")
        | ((F.col("case") == "4_b") & shorter)
        | ((F.col("case") == "2_a") & is_first)
    )
    out = j.filter(~drop)
    out = out.withColumn("admission_date", F.when(F.col("case") == "2_a", f["a"]).otherwise(F.col("admission_date")))
    out = out.withColumns({c: F.when(F.col("case") == "2_a", F.col(f"__{c}")).otherwise(F.col(c)) for c in MERGED})
    out = out.withColumn("death_date", F.when((F.col("case") == "X") & is_first, F.lit(None).cast("date")).otherwise(F.col("death_date")))
    return out.select("patient_id", "stay_id", "center", "admission_date", "discharge_date", "icu", "icu_days", "death_date", "case")
