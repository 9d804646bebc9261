"""Descriptive tables: numeric summaries, baseline-table cells, histograms, densities, profiles.

Variables are unpivoted to a long (variable, value, group) form so one
aggregate covers them all; the per-group and overall rows come from one
``rollup``.  Exact percentiles are taken with Spark's ``percentile``, which
combines value counts map-side, so memory grows with distinct values rather
than rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.operators.lookups import maybe_broadcast

OVERALL = "Overall"


def to_long(df: DataFrame, cols: Sequence[str], by: str | None = None, value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (variable, value[, grp]) rows with a narrow explode."""
    items = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast(value_type).alias("value")) for c in cols])
    extra = [F.col(by).cast("string").alias("grp")] if by else []
    return df.select(F.explode(items).alias("__kv"), *extra).select("__kv.variable", "__kv.value", *(["grp"] if by else []))


def _rollup_groups(long: DataFrame, *aggs) -> DataFrame:
    """Aggregate per (variable, grp) and per variable (grp = 'Overall') in one pass."""
    out = long.rollup("variable", "grp").agg(F.grouping_id().alias("__gid"), *aggs).filter(F.col("__gid") < 3)
    return out.withColumn("grp", F.when(F.col("__gid") == 1, F.lit(OVERALL)).otherwise(F.col("grp"))).drop("__gid")


def describe_numeric(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """n, mean, sample sd, min, quartiles and max per variable, per group and overall."""
    long = to_long(df, cols, by).filter(F.col("value").isNotNull())
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75])
    out = _rollup_groups(
        long,
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        q.alias("__q"),
        F.max("value").alias("max"),
    )
    return out.select(
        "variable", "grp", "n", "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max",
    )


def categorical_summary(df: DataFrame, cols: Sequence[str], by: str, groups: Sequence[str] = ("0", "1"), decimals: int = 1) -> DataFrame:
    """``n`` and percent of each level of each variable within each group and overall.

    Every level seen anywhere appears in every group (count 0 if absent);
    percents are over the variable's non-NULL values in the group.
    """
    long = to_long(df, cols, by, value_type="string").filter(F.col("value").isNotNull())
    counts = long.rollup("variable", "value", "grp").agg(F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("n"))
    cells = counts.filter(F.col("__gid") <= 1).withColumn(
        "grp", F.when(F.col("__gid") == 1, F.lit(OVERALL)).otherwise(F.col("grp"))
    ).drop("__gid")
    levels = cells.select("variable", "value").distinct()
    grid = levels.withColumn("grp", F.explode(F.array(*[F.lit(g) for g in (*groups, OVERALL)])))
    full = grid.join(cells, ["variable", "value", "grp"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    den = F.sum("n").over(Window.partitionBy("variable", "grp"))
    pct = F.round(F.lit(100.0) * F.col("n") / F.when(den > 0, den), decimals)
    return full.select("variable", F.col("value").alias("level"), "grp", "n", pct.alias("pct"))


def _fmt(col, decimals: int = 1):
    return F.format_string(f"%.{decimals}f", F.round(col, decimals))


def continuous_summary(df: DataFrame, cols: Sequence[str], by: str, decimals: int = 1) -> DataFrame:
    """Median and quartiles (linear interpolation) with a ``median [q1,q3]`` cell text."""
    long = to_long(df, cols, by)
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75])
    out = _rollup_groups(
        long,
        F.count("value").alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
        q.alias("__q"),
    )
    med, q1, q3 = F.col("__q")[1], F.col("__q")[0], F.col("__q")[2]
    cell = F.concat(_fmt(med, decimals), F.lit(" ["), _fmt(q1, decimals), F.lit(","), _fmt(q3, decimals), F.lit("]"))
    return out.select("variable", "grp", "n", "missing", med.alias("median"), q1.alias("q1"), q3.alias("q3"), cell.alias("cell"))


def stratified_histogram(df: DataFrame, col: str, by: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own [min, max]; the last bin is closed.

    A constant group is widened to [v - 0.5, v + 0.5].  Every bin is reported,
    empty ones with 0.
    """
    x = F.col(col).cast("double")
    ranges = df.groupBy(by).agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    ranges = ranges.select(
        by,
        F.when(F.col("__lo") == F.col("__hi"), F.col("__lo") - 0.5).otherwise(F.col("__lo")).alias("lo"),
        F.when(F.col("__lo") == F.col("__hi"), F.col("__hi") + 0.5).otherwise(F.col("__hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    values = df.select(by, x.alias("__x")).filter("__x is not null").groupBy(by, "__x").agg(F.count(F.lit(1)).alias("__n"))
    binned = values.join(maybe_broadcast(ranges), by)
    # multiplied before it is divided, so that whole numbers on an edge open the upper bin
    k = F.least(F.floor((F.col("__x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1, F.lit(bins))
    counts = binned.groupBy(by, k.alias("bin")).agg(F.sum("__n").alias("rows"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, [by, "bin"], "left").select(
        by, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def density_by_group(df: DataFrame, col: str, by: str, grid: int = 100) -> DataFrame:
    """Gaussian kernel density on ``grid`` evenly spaced points from min to max, per group.

    Bandwidth is Scott's rule ``sd * n^(-1/5)``.  Rows are reduced to value
    counts first, so the work is distinct values times grid points.
    """
    x = F.col(col).cast("double")
    counts = df.groupBy(by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    stats = df.groupBy(by).agg(
        F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"), F.min(x).alias("__lo"), F.max(x).alias("__hi")
    ).filter((F.col("__n") >= 2) & (F.col("__s") > 0))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    pts = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(grid)))).withColumn(
        "x", F.col("__lo") + (F.col("point") - 1) * (F.col("__hi") - F.col("__lo")) / F.lit(grid - 1)
    )
    j = counts.join(pts, by)
    z = (F.col("x") - F.col("__v")) / F.col("__h")
    kern = F.col("__c") * F.exp(F.lit(-0.5) * z * z)
    dens = j.groupBy(by, "point", "x", "__n", "__h").agg(F.sum(kern).alias("__k"))
    return dens.select(
        by, "point", "x",
        (F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing, distinct, mode (smallest on ties), mean, sample sd and skewness per column."""
    long = to_long(df, cols)
    v = F.col("value")
    out = long.groupBy("variable").agg(
        F.count(F.when(v.isNull(), 1)).alias("missing"),
        F.countDistinct(v).alias("distinct_values"),
        F.mode(v, deterministic=True).alias("mode"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.var_pop(v).alias("__m2"),
        F.skewness(v).alias("__sk"),
    )
    return out.select(
        F.col("variable").alias("column_name"), "missing", "distinct_values", "mode", "mean", "sd",
        F.when(F.col("__m2") > 0, F.col("__sk")).alias("skewness"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, in one aggregate (pairwise complete rows)."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, r double")
    row = df.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs])
    stack = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return row.selectExpr(f"stack({len(pairs)}, {stack}) as (column_a, column_b, r)")


def categorical_from_counts(cells: DataFrame, groups: Sequence[str] = ("0", "1"), decimals: int = 1) -> DataFrame:
    """:func:`categorical_summary` from counts (variable, value, grp, n) already reduced."""
    overall = cells.groupBy("variable", "value").agg(F.sum("n").alias("n")).withColumn("grp", F.lit(OVERALL))
    both = cells.select("variable", "value", "grp", "n").unionByName(overall.select("variable", "value", "grp", "n"))
    grid = cells.select("variable", "value").distinct().withColumn("grp", F.explode(F.array(*[F.lit(g) for g in (*groups, OVERALL)])))
    full = grid.join(both, ["variable", "value", "grp"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    den = F.sum("n").over(Window.partitionBy("variable", "grp"))
    pct = F.round(F.lit(100.0) * F.col("n") / F.when(den > 0, den), decimals)
    return full.select("variable", F.col("value").alias("level"), "grp", "n", pct.alias("pct"))
