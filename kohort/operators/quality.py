"""Data-quality and attrition reports: null counts, repeats, coverage, shares.

Each report is one aggregate over the large input; the few resulting rows are
completed (zero cells, running totals, percents) on the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kohort.functions.dates import days_between, utc_date, ymd_date
from kohort.functions.text import trimmed


def null_profile(df: DataFrame, extra_null: dict[str, Column] | None = None, threshold: float = 0.5) -> DataFrame:
    """NULL count per column in one pass; ``extra_null`` adds per-column placeholder tests.

    ``over_half`` flags columns whose nulls exceed ``threshold`` of the rows.
    """
    extra_null = extra_null or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        test = F.col(c).isNull()
        if c in extra_null:
            test = test | F.coalesce(extra_null[c], F.lit(False))
        aggs.append(F.count(F.when(test, 1)).alias(c))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, nulls)", "__rows as rows")
    return long.withColumn("over_half", (F.col("nulls") > F.lit(threshold) * F.col("rows")).cast("int"))


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and repeats of each table."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_row.agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def percent(num: Column, den: Column, decimals: int, half_even: bool = False) -> Column:
    """``100 * num / den`` rounded (half-up by default); NULL when ``den`` is 0."""
    raw = F.lit(100.0) * num / F.when(den != 0, den)
    return F.bround(raw, decimals) if half_even else F.round(raw, decimals)


def level_shares(df: DataFrame, col: str, decimals: int = 2, count_name: str = "rows") -> DataFrame:
    """Count and percent of rows per level of ``col``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("pct", percent(F.col(count_name), total, decimals))


def crosstab_percent(
    df: DataFrame,
    row: str,
    col: str,
    row_levels: Sequence,
    col_levels: Sequence,
    decimals: int = 3,
    count_name: str = "rows",
) -> DataFrame:
    """Counts and percent within each ``row`` level over a complete grid of levels.

    Absent cells appear with count 0 and percent 0.  The grid is built from the
    given level lists (bounded by them, not by the data).
    """
    spark = df.sparkSession
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    row_type = dict(df.dtypes)[row]
    col_type = dict(df.dtypes)[col]
    grid = spark.createDataFrame([(r, c) for r in row_levels for c in col_levels], f"{row} {row_type}, {col} {col_type}")
    full = grid.join(counts, [row, col], "left").withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long"))
    total = F.sum(count_name).over(Window.partitionBy(row))
    return full.withColumn("pct", F.coalesce(percent(F.col(count_name), total, decimals), F.lit(0.0)))


def attrition_report(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows removed and left after each ordered rule, in one pass.

    Every row is tagged with its first failing rule (a NULL test fails), the
    tags are counted, and the running remainder is taken over the few counts.
    Step 0 is the start.
    """
    spark = df.sparkSession
    tag = None
    for i, (_, cond) in enumerate(rules, start=1):
        fails = ~F.coalesce(cond, F.lit(False))
        tag = F.when(fails, F.lit(i)) if tag is None else tag.when(fails, F.lit(i))
    tag = tag.otherwise(F.lit(0)) if tag is not None else F.lit(0)
    counts = df.select(tag.alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias("n"))
    steps = spark.createDataFrame([(0, "start")] + [(i, name) for i, (name, _) in enumerate(rules, start=1)], "step int, rule string")
    full = steps.join(counts, "step", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    removed = F.when(F.col("step") == 0, F.lit(0)).otherwise(F.col("n")).cast("long")
    cum_removed = F.sum(removed).over(Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return full.select("step", "rule", removed.alias("removed"), (total - cum_removed).cast("long").alias("remaining"))


def cohort_sanity(df: DataFrame, by: str, date_col: str, end_col: str, group_col: str, all_label: str = "All") -> DataFrame:
    """Rows, first and last date, missing dates and distinct groups, per ``by`` and overall."""
    agg = df.rollup(by).agg(
        F.grouping(by).alias("__g"),
        F.count(F.lit(1)).alias("rows"),
        F.min(date_col).alias("first_admission"),
        F.max(date_col).alias("last_admission"),
        F.count(F.when(F.col(date_col).isNull(), 1)).alias("missing_admission"),
        F.count(F.when(F.col(end_col).isNull(), 1)).alias("missing_discharge"),
        F.countDistinct(group_col).alias("hospitals"),
    )
    return agg.select(
        F.when(F.col("__g") == 1, F.lit(all_label)).otherwise(F.col(by)).alias(by),
        "rows", "first_admission", "last_admission", "missing_admission", "missing_discharge", "hospitals",
    )


def null_rate_by_group(df: DataFrame, group: str, col: str, decimals: int = 1) -> DataFrame:
    """Rows and half-even rounded percent NULL (or NaN) of ``col`` per group."""
    missing = F.col(col).isNull() | F.isnan(F.col(col))
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("stays"),
        percent(F.count(F.when(missing, 1)), F.count(F.lit(1)), decimals, half_even=True).alias("null_pct"),
    )


def multi_stay_share(admissions: DataFrame, group: str = "center", min_stays: int = 2) -> DataFrame:
    """Per hospital, distinct patients and how many have ``min_stays`` or more stays anywhere."""
    per_patient = admissions.groupBy("patient_id").agg((F.count(F.lit(1)) >= min_stays).cast("int").alias("__multi"))
    pairs = admissions.select(group, "patient_id").distinct().join(per_patient, "patient_id")
    return pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("__multi").cast("long").alias("multi_stay"),
    ).withColumn("multi_pct", percent(F.col("multi_stay"), F.col("patients"), 2))


def coverage_by_group(index: DataFrame, other: DataFrame, group: str = "center", threshold_pct: float = 50.0) -> DataFrame:
    """Per group: patients and percent without any row in ``other``; flags groups above the threshold."""
    present = other.select("patient_id").distinct().withColumn("__has", F.lit(1))
    j = index.join(present, "patient_id", "left")
    keys = [group, "province"] if "province" in index.columns else [group]
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(F.col("__has").isNull(), 1)).alias("__missing"),
    )
    share = F.lit(100.0) * F.col("__missing") / F.col("patients")
    return agg.select(*keys, "patients", F.round(share, 2).alias("missing_pct"), (share > threshold_pct).cast("int").alias("dropped"))


def late_arrivals(labs: DataFrame, late_days: int = 14) -> DataFrame:
    """Per analyte: distinct dated rows, those extracted more than ``late_days`` after the draw, and the longest delay."""
    d = labs.distinct().select(
        trimmed("analyte_desc").alias("analyte"),
        days_between(ymd_date("draw_date"), utc_date("extracted_at")).alias("delay"),
        ymd_date("draw_date").alias("__draw"),
    ).filter(F.col("__draw").isNotNull())
    return d.groupBy("analyte").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    ).withColumn("late_pct", percent(F.col("late_rows"), F.col("rows"), 2))
