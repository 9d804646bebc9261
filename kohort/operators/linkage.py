"""Joins of stays and patients to hospitals, waves, conditions and doses.

Dictionary tables are broadcast only after a size check
(:mod:`kohort.operators.lookups`); waves join on equal dates through a table
with one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.functions.dates import ymd_date
from kohort.functions.text import trimmed
from kohort.operators.lookups import collect_lookup, maybe_broadcast


def canonical_center(df: DataFrame, aliases: DataFrame, col: str = "center", out: str = "center") -> DataFrame:
    """Replace a (trimmed) hospital name by its canonical form where it is a known alias.

    Matching is exact: an upper-case spelling that is not itself listed stays as it is.
    """
    al = maybe_broadcast(aliases.select(F.col("alias_name").alias("__alias"), F.col("center_name").alias("__canon")))
    return (
        df.join(al, F.col(col) == F.col("__alias"), "left")
        .withColumn(out, F.coalesce(F.col("__canon"), F.col(col)))
        .drop("__alias", "__canon")
    )


def map_province(df: DataFrame, hospitals: DataFrame, col: str = "center") -> DataFrame:
    """Province of each hospital by exact name; an unknown hospital keeps its own name."""
    h = maybe_broadcast(hospitals.select(F.col("center_name").alias("__h"), F.col("province").alias("__prov")))
    return (
        df.join(h, F.col(col) == F.col("__h"), "left")
        .withColumn("province", F.coalesce(F.col("__prov"), F.col(col)))
        .drop("__h", "__prov")
    )


def attach_facility(df: DataFrame, hospitals: DataFrame, col: str = "center", how: str = "inner") -> DataFrame:
    """Hospital type and province by exact canonical name.

    ``how="inner"`` keeps only stays of known hospitals (the study's rule);
    ``how="left_anti"`` returns the stays that the inner join loses.
    """
    h = maybe_broadcast(
        hospitals.select(F.col("center_name").alias("__h"), F.col("province").alias("__prov"), F.col("center_type").alias("__type"))
    )
    joined = df.join(h, F.col(col) == F.col("__h"), how)
    if how == "left_anti":
        return joined
    return joined.withColumnRenamed("__prov", "hospital_province").withColumnRenamed("__type", "center_type").drop("__h")


def center_name_map(admissions: DataFrame, aliases: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every raw hospital spelling with its canonical name, stay count and whether it is known."""
    raw = admissions.groupBy(F.col("center_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("stays"))
    raw = canonical_center(raw.withColumn("center", trimmed("raw_name")), aliases)
    known = maybe_broadcast(hospitals.select(F.col("center_name").alias("__h")).distinct())
    return raw.join(known, F.col("center") == F.col("__h"), "left").select(
        "raw_name", "center", "stays", F.col("__h").isNotNull().cast("int").alias("matched")
    )


# ----------------------------------------------------------------------------- waves


def with_wave(df: DataFrame, waves: DataFrame, date_col: str = "admission_date", unknown: str | None = "Unknown") -> DataFrame:
    """Add ``wave``, the label of the period whose inclusive [start, end] holds the date.

    The label is the second word of ``period_name``, or the name if it has one word.
    Where periods overlap, the earliest start wins.  Periods are first turned into one
    row per day, so that any number of them joins on equal dates and the table that is
    joined grows with the calendar only.
    """
    label = F.coalesce(F.get(F.split(F.trim("period_name"), r"\s+"), F.lit(1)), F.col("period_name"))
    each = waves.filter("start_date <= end_date").select(
        F.explode(F.sequence("start_date", "end_date")).alias("__day"), F.struct("start_date", "period_name", label.alias("label")).alias("period")
    )
    days = each.groupBy("__day").agg(F.min("period")["label"].alias("__wave"))
    joined = df.join(maybe_broadcast(days), F.col(date_col) == F.col("__day"), "left")
    return joined.withColumn("wave", F.coalesce("__wave", F.lit(unknown))).drop("__day", "__wave")


def wave_labels(waves: DataFrame) -> list[str]:
    """Wave labels in calendar order."""
    rows = sorted(collect_lookup(waves.select("period_name", "start_date")), key=lambda r: (r.start_date, r.period_name))
    out = []
    for r in rows:
        words = r.period_name.split()
        label = words[1] if len(words) > 1 else r.period_name
        if label not in out:
            out.append(label)
    return out


def assign_wave(df: DataFrame, waves: DataFrame, date_col: str = "admission_date", flags: bool = True, prefix: str = "wave_") -> DataFrame:
    """Add the wave label and, optionally, one 0/1 column per wave."""
    out = with_wave(df, waves, date_col)
    if flags:
        out = out.withColumns({f"{prefix}{lab}": (F.col("wave") == lab).cast("int") for lab in wave_labels(waves)})
    return out


# ----------------------------------------------------------------------------- chronic conditions


def condition_groups_of(chronic_conditions: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (patient, group) pairs from exact description matches; unmapped rows are ignored."""
    g = maybe_broadcast(groups.select("condition_desc", "group_name"))
    return chronic_conditions.select("patient_id", "condition_desc").join(g, "condition_desc").select("patient_id", "group_name").distinct()


def with_comorbidity_flags(df: DataFrame, chronic_conditions: DataFrame, groups: DataFrame, group_names: list[str] | None = None) -> DataFrame:
    """Add one 0/1 column per condition group to rows with a ``patient_id``; no record means absent.

    Tasks combine their records to one row per patient before anything is shuffled.
    """
    names = group_names or sorted({r.group_name for r in collect_lookup(groups.select("group_name"))})
    g = maybe_broadcast(groups.select("condition_desc", "group_name"))
    records = chronic_conditions.select("patient_id", "condition_desc").join(g, "condition_desc")
    wide = records.groupBy("patient_id").agg(*[F.max((F.col("group_name") == n).cast("int")).alias(n) for n in names])
    return df.join(wide, "patient_id", "left").fillna(0, subset=names)


def comorbidity_flags(patients: DataFrame, chronic_conditions: DataFrame, groups: DataFrame, group_names: list[str] | None = None) -> DataFrame:
    """One 0/1 column per condition group for every patient; no record means absent."""
    return with_comorbidity_flags(patients.select("patient_id").distinct(), chronic_conditions, groups, group_names)


# ----------------------------------------------------------------------------- vaccine doses


def with_prior_doses(stays: DataFrame, vaccinations: DataFrame, lag_days: int = 14, date_col: str = "admission_date") -> DataFrame:
    """Add ``num_shots`` and ``last_dose``, the doses given more than ``lag_days`` before each stay, and ``dosed``, whether any is on record.

    A dose sent twice counts once.  Each patient's doses become one list of days,
    no longer than the calendar, so stays join one row each, on the patient alone.
    """
    given = vaccinations.select("patient_id", ymd_date("dose_date").alias("__dose")).groupBy("patient_id").agg(F.collect_set("__dose").alias("__doses"))
    # a stay without a date has no doses before it, nor any record
    doses = F.when(F.col(date_col).isNotNull(), F.col("__doses"))
    before = F.filter(doses, lambda day: F.date_add(day, lag_days) < F.col(date_col))
    return (
        stays.join(given, "patient_id", "left")
        .withColumn("__before", before)
        .withColumns({
            "num_shots": F.coalesce(F.array_size("__before"), F.lit(0)).cast("long"),
            "last_dose": F.array_max("__before"),
            "dosed": doses.isNotNull(),
        })
        .drop("__doses", "__before")
    )


def count_prior_doses(stays: DataFrame, vaccinations: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per stay: doses more than ``lag_days`` before admission and a vaccinated flag."""
    return with_prior_doses(stays, vaccinations, lag_days).drop("dosed").withColumn("vaccinated", (F.col("num_shots") > 0).cast("int"))


def protection_status(
    index: DataFrame,
    vaccinations: DataFrame,
    min_doses: int = 3,
    recent_days: int = 180,
    lag_days: int = 14,
) -> DataFrame:
    """Three-level protection at the index stay; patients fitting no level are dropped.

    Unprotected: no dose record at all.  Protected: at least ``min_doses``
    counted doses, the last within ``recent_days`` of admission.  Incomplete:
    fewer counted doses (but some), the last more than ``recent_days`` before.
    """
    gap = F.datediff(F.col("admission_date"), F.col("last_dose"))
    status = (
        F.when(~F.col("dosed"), "Unprotected")
        .when((F.col("num_shots") >= min_doses) & (gap <= recent_days), "Protected")
        .when((F.col("num_shots") >= 1) & (F.col("num_shots") < min_doses) & (gap > recent_days), "Incomplete")
    )
    return with_prior_doses(index, vaccinations, lag_days).withColumn("status", status).filter(F.col("status").isNotNull()).drop("dosed")


# ----------------------------------------------------------------------------- linkage audit


def key_differences(patients: DataFrame, admissions: DataFrame, key: str = "patient_id") -> DataFrame:
    """Ids present in only one of the two sources, with the stay count of each."""
    stays = admissions.groupBy(key).agg(F.count(F.lit(1)).alias("stays"))
    ids = patients.select(key).distinct()
    left_only = ids.join(stays, key, "left_anti").select(key, F.lit("patients_only").alias("side"), F.lit(0).cast("long").alias("stays"))
    right_only = stays.join(ids, key, "left_anti").select(key, F.lit("admissions_only").alias("side"), "stays")
    return left_only.unionByName(right_only)


def collapse_flags(df: DataFrame, cols: list[str], out: str = "wave", strip_prefix: str = "wave_", label_prefix: str = "") -> DataFrame:
    """Name of the first 0/1 column holding the row maximum, as a label (``wave_3`` gives ``3``).

    A row with every flag 0 (outside every wave) gets NULL rather than the
    first column's label.
    """
    top = F.greatest(*[F.col(c) for c in cols])
    expr = None
    for c in cols:
        label = F.lit(label_prefix + c[len(strip_prefix):] if c.startswith(strip_prefix) else label_prefix + c)
        cond = (F.col(c) == top) & (top > 0)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(out, expr)


def align_annex(annex: DataFrame, cohort: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows of a side table (geography, hospital) for patients still in the cohort."""
    return annex.join(cohort.select(key), key, "left_semi")


def comorbidity_flags_as_of(index: DataFrame, chronic_conditions: DataFrame, groups: DataFrame, date_col: str = "admission_date", group_names: list[str] | None = None) -> DataFrame:
    """Like :func:`comorbidity_flags`, counting only conditions whose onset is on or before the index date.

    A condition recorded after admission then no longer counts as a
    pre-existing one.
    """
    names = group_names or sorted({r.group_name for r in collect_lookup(groups.select("group_name"))})
    g = maybe_broadcast(groups.select("condition_desc", "group_name"))
    conds = chronic_conditions.select("patient_id", "condition_desc", ymd_date("onset_date").alias("__onset")).join(g, "condition_desc")
    dated = conds.join(index.select("patient_id", F.col(date_col).alias("__at")), "patient_id").filter(F.col("__onset") <= F.col("__at"))
    pairs = dated.select("patient_id", "group_name").distinct()
    wide = pairs.groupBy("patient_id").agg(*[F.max((F.col("group_name") == n).cast("int")).alias(n) for n in names])
    return index.select("patient_id").distinct().join(wide, "patient_id", "left").fillna(0, subset=names)
