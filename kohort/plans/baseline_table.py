"""The study's baseline table in its published layout: fixed rows, labels and decimals, as text.

All variables are reduced to counts per value and outcome in one pass.  Cells,
quartiles and tests are taken from these counts, which grow with the calendar and
the ages, not with the patients.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kohort.operators import describe as ds
from kohort.operators import episodes as ep
from kohort.operators import linkage as lk
from kohort.operators import significance as sg
from kohort.operators.lookups import collect_lookup
from kohort.sources.extracts import Tables
from kohort.sources.storage import new_output_path

ADULT = 18
WAVES = ("3", "4", "5", "6", "7")
CONDITIONS = {
    "Active Cancer": "activecancer", "Asthma": "asthma", "Congestive Heart Failure": "chf", "Chronic Liver": "chronicliver",
    "Chronic Kidney Disease": "ckd", "COPD": "copd", "Dementia": "dementia", "Diabetes": "diabetes", "Hyperlipidemia": "hld",
    "Hypertension": "htn", "Ischemic Heart Disease": "ihd", "Obesity": "obesity", "Stroke": "stroke",
}
CENTER_TYPE = "Medical Center Type"
NUMBERS = {"Age": "age", "Vaccine Doses Administered": "num_shots", "Inpatient Days": "inpatient_days", "followup_days": "followup_days"}
FLAGS = {
    "Sex": "sex", "Vaccination Status": "vaccinated", "ICU Stay": "icu",
    **{f"Wave {w}": f"wave_{w}" for w in WAVES}, **{f"Preexisting Condition {name}": f"pmhx_{group}" for name, group in CONDITIONS.items()},
}
LEVELS = {"Sex": {"1": "Female", "0": "Male"}, "Vaccination Status": {"0": "No", "1": "Yes"}}
ORDER = ["Sex", "Age", "Vaccine Doses Administered", CENTER_TYPE, "Vaccination Status", "ICU Stay", "Inpatient Days", "followup_days", *list(FLAGS)[3:]]


def baseline_cohort(t: Tables) -> DataFrame:
    """Last stays of adults in the waves since vaccination began, at a listed hospital, with outcome, doses and history."""
    patients = t.patients.distinct()
    stays = ep.with_patient_facts(ep.index_stays(t.admissions, patients), patients)
    stays = lk.assign_wave(stays.filter((F.col("age") >= ADULT) & (F.col("discharge_date") >= F.col("admission_date"))), t.waves)
    stays = lk.attach_facility(lk.canonical_center(stays.filter(F.col("wave").isin(*WAVES)), t.hospital_aliases), t.hospitals)
    stays = lk.count_prior_doses(ep.length_of_stay(ep.outcome_window(stays)), t.vaccinations)
    groups = [f"pmhx_{group}" for group in CONDITIONS.values()]
    return stays.join(lk.comorbidity_flags(patients, t.chronic_conditions, t.condition_groups, groups), "patient_id", "left")


def _in_column(column: str, value: Column | str) -> Column:
    """``value`` where the row belongs to a column of the table."""
    value = F.col(value) if isinstance(value, str) else value
    return value if column == "overall" else F.when(F.col("grp") == ("1" if column == "deceased" else "0"), value)


def _quartiles(column: str) -> Column:
    q = F.percentile(_in_column(column, F.col("value").cast("double")), [0.25, 0.5, 0.75], F.col("n"))
    q1, median, q3 = (F.round(q[i], 0) for i in range(3))
    return F.when(median.isNotNull(), F.format_string("%.0f [%.0f,%.0f]", median, q1, q3)).alias(column)


def baseline_rows(frame: DataFrame, outcome: str = "hospital_outcome") -> DataFrame:
    """The layout for a cohort that has the columns of :func:`baseline_cohort`.

    Percentages are of all patients of a column.  A flag that nobody has is shown as 0;
    quartiles of no patients are NULL.
    """
    spark, names = frame.sparkSession, {**NUMBERS, **FLAGS, CENTER_TYPE: "center_type"}
    values = frame.select(outcome, *[F.col(c).alias(name) for name, c in names.items()])
    path = new_output_path(spark, "baseline-counts")
    ds.to_long(values, list(names), outcome, value_type="string").groupBy("variable", "value", "grp").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.schema("variable string, value string, grp string, n long").parquet(path)
    columns = ["overall", "deceased", "survivor"]
    total = counts.filter(F.col("variable") == "Vaccination Status").agg(*[F.coalesce(F.sum(_in_column(c, "n")), F.lit(0)) for c in columns]).first()
    counts = counts.filter(F.col("value").isNotNull())
    types = counts.filter(F.col("variable") == CENTER_TYPE)

    rows = [("n", None, None)]
    for name in ORDER:
        levels = {r.value: r.value for r in sorted(collect_lookup(types.select("value").distinct()))} if name == CENTER_TYPE else LEVELS.get(name, {"1": "Yes"} if name in FLAGS else {None: None})
        rows += [(name, value, level) for value, level in levels.items()]
    first = {name: i for i, (name, *_) in reversed(list(enumerate(rows, 1)))}
    layout = spark.createDataFrame([(i, *row, first[row[0]] == i) for i, row in enumerate(rows, 1)], "position int, variable string, value string, level string, first boolean")

    numeric = counts.filter(F.col("variable").isin(*NUMBERS))
    sums = counts.filter(~F.col("variable").isin(*NUMBERS)).groupBy("variable", "value").agg(*[F.coalesce(F.sum(_in_column(c, "n")), F.lit(0)).alias(c) for c in columns])
    quartiles = numeric.groupBy("variable").agg(*map(_quartiles, columns))
    tests = [sg.chi_square_from_counts(counts.filter(F.col("variable").isin(*FLAGS))), sg.chi_square_rc_from_counts(types)]
    for name in NUMBERS:
        cells = numeric.filter(F.col("variable") == name).select(F.col("value").cast("double").alias("v"), F.col("grp").alias("g"), F.col("n").alias("c"))
        tests.append(sg.kruskal_wallis_from_counts(cells, name))
    p = reduce(DataFrame.unionByName, [test.select("variable", "p_value") for test in tests]).withColumn("first", F.lit(True))

    def cell(column: str, of: int) -> Column:
        n = F.coalesce(F.col(f"sums.{column}"), F.lit(0))
        share = F.format_string("%d (%.1f)", n, F.round(100.0 * n / max(of, 1), 1))
        return F.when(F.col("position") == 1, str(of)).when(F.col("value").isNull(), F.col(f"quartiles.{column}")).otherwise(share).alias(column)

    placed = layout.join(sums.withColumnsRenamed({"variable": "v", "value": "l"}).alias("sums"), (F.col("variable") == F.col("v")) & (F.col("value") == F.col("l")), "left")
    placed = placed.join(quartiles.withColumnRenamed("variable", "q").alias("quartiles"), F.col("variable") == F.col("q"), "left").join(p, ["variable", "first"], "left")
    text = F.when(F.col("p_value") < 0.001, "<0.001").when(F.col("p_value").isNotNull() & ~F.isnan("p_value"), F.format_string("%.3f", F.round("p_value", 3)))
    return placed.select("position", "variable", "level", *[cell(c, n) for c, n in zip(columns, total)], text.alias("p_value"))


def table_one_layout(spark: SparkSession, root: str) -> DataFrame:
    """Baseline characteristics overall and by mortality, in the fixed rows of the published table."""
    return baseline_rows(baseline_cohort(Tables(spark, root)))
