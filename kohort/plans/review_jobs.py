"""Jobs that load extracts from files and streams, review their dates and compare hospitals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kohort.functions.dates import ymd_date
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators.columns import coerce_types
from kohort.operators.outliers import trim_upper_tail
from kohort.plans.study import build_cohort
from kohort.sources.extracts import EXTRACTS, SCHEMAS, Tables, read_delimited
from kohort.sources.storage import export_table, new_output_path, staging_path
from kohort.streaming.incremental import stage_incrementally, staged_rows

EVENT_DATES = {"admissions": "admission_date", "chronic_conditions": "onset_date", "lab_results": "draw_date", "vaccinations": "dose_date"}


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: rows, filled values and distinct values, the text of every value compared exactly."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
    values = df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0)


def read_delimited_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the extracts as delimited text, load them with declared types and count what arrived per column."""
    t, out = Tables(spark, root), []
    for name in (*EXTRACTS, "waves"):
        path, sep = new_output_path(spark, f"delimited-{name}"), ";" if name == "waves" else "|"
        export_table(getattr(t, name), path, sep)
        schema = SCHEMAS[name]
        kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
        df = coerce_types(read_delimited(spark, path, schema, sep), {c: k for c, k in kinds.items() if k == "double"}, null_tokens=("NaN",))
        df = df.withColumns({c: ymd_date(c) for c, k in kinds.items() if k == "int" and c.endswith("_date")})
        out.append(column_counts(df).select(F.lit(name).alias("table_name"), "column_name", "rows", "filled", "distinct_values"))
    return reduce(DataFrame.unionByName, out)


def incremental_lab_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage the lab extract as a stream, every distinct row once, and count staged rows and patients per month of arrival.

    Rows and progress have a fixed place for each source, so a later call takes only files that arrived since.
    """
    path = staging_path(spark, root, "arriving_lab_results")
    source = f"{root.rstrip('/')}/lab_results.parque[t]"  # as a pattern it may be one file or a folder
    stage_incrementally(spark, source, "lab_results", f"{path}/rows", f"{path}/progress", month_of="extracted_at")
    arrived = F.to_utc_timestamp("extracted_at", F.current_timezone())
    return staged_rows(spark, f"{path}/rows", "lab_results").groupBy(F.date_format(arrived, "yyyy-MM").alias("month")).agg(
        F.count("*").alias("staged_rows"), F.count_distinct("patient_id").alias("patients")
    )


def dated_events(t: Tables) -> DataFrame:
    """Every row of the event extracts: its table, patient, event date and the whole record as JSON."""
    tables = [
        getattr(t, name).select(F.lit(name).alias("table_name"), "patient_id", ymd_date(date).alias("event_date"), F.to_json(F.struct("*")).alias("record"))
        for name, date in EVENT_DATES.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def impossible_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Count events dated before birth or after death per extract, and set these rows aside with the reason.

    The rows go to a new folder ``impossible-events-...`` of the shared working folder.
    """
    t = Tables(spark, root)
    events = dated_events(t)
    people = ep.typed_patients(t.patients).groupBy("patient_id").agg(F.max("birth_date").alias("birth"), F.max("death_date").alias("death"), F.lit(True).alias("known"))
    days = events.groupBy("table_name", "patient_id", "event_date").agg(F.count("*").alias("n")).join(people, "patient_id", "left")
    early, late = F.coalesce(F.col("event_date") < F.col("birth"), F.lit(False)), F.coalesce(F.col("event_date") > F.col("death"), F.lit(False))
    reasons = F.array_compact(F.array(F.when(early, "before_birth"), F.when(late, "after_death")))
    wrong = days.filter(early | late).select("table_name", "patient_id", "event_date", F.array_join(reasons, ",").alias("reason"))
    events.join(wrong, ["table_name", "patient_id", "event_date"]).write.parquet(new_output_path(spark, "impossible-events"))
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counts = days.groupBy("table_name").agg(
        F.sum("n").alias("rows"), rows(F.col("known").isNull()).alias("no_patient"), rows(F.col("known") & F.col("event_date").isNull()).alias("no_date"),
        rows(early).alias("before_birth"), rows(late).alias("after_death"),
    )
    return spark.createDataFrame([(name,) for name in EVENT_DATES], "table_name string").join(counts, "table_name", "left").fillna(0)


def _index_outcomes(t: Tables) -> DataFrame:
    """Index stays with patient facts and the outcome window, hospitals under their canonical names."""
    stays = ep.with_patient_facts(ep.index_stays(t.admissions, t.patients), t.patients.distinct())
    return ep.outcome_window(lk.canonical_center(stays, t.hospital_aliases))


def cohort_geography(spark: SparkSession, root: str) -> DataFrame:
    """Hospital and province of every patient left after the follow-up tail is trimmed."""
    t = Tables(spark, root)
    stays = _index_outcomes(t)
    cohort, _ = trim_upper_tail(ep.length_of_stay(stays.filter(F.col("discharge_date") >= F.col("admission_date"))), "followup_days")
    return lk.align_annex(lk.map_province(stays, t.hospitals).select("patient_id", "center", "province"), cohort)


def standardized_mortality_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Observed deaths of each hospital against those expected from its patients' sex and ten-year age band."""
    stays = _index_outcomes(Tables(spark, root)).filter(F.col("birth_date").isNotNull() & F.col("discharge_date").isNotNull())
    cells = stays.groupBy("center", "sex", F.floor(F.col("age") / 10).alias("band")).agg(F.count("*").alias("n"), F.sum("hospital_outcome").alias("died"))
    everywhere = Window.partitionBy("sex", "band")
    cells = cells.withColumn("share", F.sum("died").over(everywhere) / F.sum("n").over(everywhere))
    out = cells.groupBy("center").agg(F.sum("n").alias("patients"), F.sum("died").alias("deaths"), F.sum(F.col("n") * F.col("share")).alias("expected"))
    return out.withColumn("smr", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")))


def cohort_by_wave_label(spark: SparkSession, root: str) -> DataFrame:
    """Patients and deaths of the study cohort per pandemic wave, the wave read back from its 0/1 flags."""
    cohort = build_cohort(spark, root)
    labelled = lk.collapse_flags(cohort.drop("wave"), [c for c in cohort.columns if c.startswith("wave_")])
    return labelled.groupBy("wave").agg(F.count("*").alias("patients"), F.sum("hospital_outcome").alias("deaths"))
