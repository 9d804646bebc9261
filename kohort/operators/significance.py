"""Significance tests computed from aggregated counts.

Each test reduces the data to counts per (variable, value, group) on the
cluster; only those few rows are turned into statistics, and the tail
probabilities are evaluated by Arrow-batched UDFs on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.functions.distributions import chi2_sf_udf, fisher_exact_udf, kolmogorov_sf_udf, normal_cdf_udf
from kohort.operators.describe import to_long
from kohort.operators.ranks import prefix_counts


def chi_square_test(df: DataFrame, cols: Sequence[str], by: str, levels=(0, 1), by_levels=(0, 1), min_expected: float = 5.0) -> DataFrame:
    """Yates-corrected Pearson test on each 2x2 table, Fisher's exact test when any expected count is small."""
    items = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("value")) for c in cols])
    long = df.select(F.explode(items).alias("kv"), F.col(by).cast("int").alias("__b")).select("kv.variable", "kv.value", "__b")
    long = long.filter(F.col("value").isNotNull() & F.col("__b").isNotNull())
    v0, v1 = levels
    b0, b1 = by_levels

    def cell(v, b):
        return F.count(F.when((F.col("value") == v) & (F.col("__b") == b), 1)).cast("double")

    t = long.groupBy("variable").agg(
        cell(v0, b0).alias("a"), cell(v0, b1).alias("b"), cell(v1, b0).alias("c"), cell(v1, b1).alias("d")
    )
    return two_by_two(t, min_expected)


def two_by_two(tables: DataFrame, min_expected: float) -> DataFrame:
    """Test of each 2x2 table with counts a, b, c, d.

    Fisher's test runs only where an expected count is below ``min_expected``;
    a table with an empty row or column has no association, so its p-value is 1.
    """
    a, b, c, d = (F.col(x) for x in "abcd")
    n = a + b + c + d
    r0, r1, c0, c1 = a + b, c + d, a + c, b + d
    expected = [(a, F.try_divide(r0 * c0, n)), (b, F.try_divide(r0 * c1, n)), (c, F.try_divide(r1 * c0, n)), (d, F.try_divide(r1 * c1, n))]
    dev = lambda o, e: F.greatest(F.abs(o - e) - 0.5, F.lit(0.0))
    t = tables.withColumns(
        {
            "__small": F.coalesce(F.least(*[e for _, e in expected]) < min_expected, F.lit(True)),
            "__stat": sum((F.try_divide(dev(o, e) * dev(o, e), e) for o, e in expected), F.lit(0.0)),
        }
    )
    few = [F.when(F.col("__small"), x) for x in (a, b, c, d)]
    return t.select(
        "variable",
        F.when(F.col("__small"), F.lit("fisher")).otherwise(F.lit("chi2_yates")).alias("test"),
        F.when(~F.col("__small"), F.col("__stat")).alias("statistic"),
        F.when(F.col("__small"), fisher_exact_udf(*few)).otherwise(chi2_sf_udf(F.col("__stat"), F.lit(1.0))).alias("p_value"),
    )


def kruskal_wallis_test(df: DataFrame, col: str, by: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction, from counts per (value, group).

    Mid-ranks come from running counts over the distinct values
    (:func:`kohort.operators.ranks.prefix_counts`), never over rows.
    """
    d = df.select(F.col(col).cast("double").alias("v"), F.col(by).alias("g")).filter(F.col("v").isNotNull())
    return kruskal_wallis_from_counts(d.groupBy("v", "g").agg(F.count(F.lit(1)).alias("c")), col)


def kruskal_wallis_from_counts(cg: DataFrame, variable: str) -> DataFrame:
    """The test of :func:`kruskal_wallis_test` from counts ``c`` of every value ``v`` in every group ``g``."""
    cv = cg.groupBy("v").agg(F.sum("c").alias("t"))
    ranks = prefix_counts(cv, "v", "t").withColumn("midrank", F.col("below") + (F.col("t") + 1) / 2.0)
    # sum over groups of c * (t^2 - 1) equals t^3 - t for each distinct value
    per_group = cg.join(ranks.select("v", "midrank", "t"), "v").groupBy("g").agg(
        F.sum("c").alias("n_g"),
        F.sum(F.col("c") * F.col("midrank")).alias("r_g"),
        F.sum(F.col("c") * (F.col("t").cast("double") * F.col("t") - 1)).alias("tt_g"),
    )
    sums = per_group.agg(
        F.sum(F.col("r_g") * F.col("r_g") / F.col("n_g")).alias("s"),
        F.sum("n_g").cast("double").alias("N"),
        F.count(F.lit(1)).alias("k"),
        F.sum("tt_g").alias("tt"),
    )
    N = F.col("N")
    h_raw = F.lit(12.0) / (N * (N + 1)) * F.col("s") - 3 * (N + 1)
    corr = F.lit(1.0) - F.col("tt") / (N * N * N - N)
    out = sums.select(
        F.lit(variable).alias("variable"), F.try_divide(h_raw, corr).alias("h"), (F.col("k") - 1).cast("int").alias("dof")
    )
    return out.withColumn("p_value", chi2_sf_udf(F.col("h"), F.col("dof").cast("double")))


def ks_normality_test(df: DataFrame, cols: Sequence[str], alpha: float = 0.05, standardize: bool = False) -> DataFrame:
    """Two-sided Kolmogorov-Smirnov distance of each column to N(0, 1) with the asymptotic p-value.

    With ``standardize`` the values are centred and scaled first.  The ECDF is
    built from value counts with a running sum per column.
    """
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    if standardize:
        m = Window.partitionBy("variable")
        long = long.withColumn("value", (F.col("value") - F.avg("value").over(m)) / F.stddev_samp("value").over(m))
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    tot = Window.partitionBy("variable")
    e = prefix_counts(counts, "value", "c", group="variable").withColumn("cum", F.col("below") + F.col("c"))
    e = e.withColumn("n", F.sum("c").over(tot))
    e = e.withColumn("phi", normal_cdf_udf(F.col("value")))
    gap = F.greatest(F.col("cum") / F.col("n") - F.col("phi"), F.col("phi") - (F.col("cum") - F.col("c")) / F.col("n"))
    out = e.groupBy("variable").agg(F.first("n").alias("n"), F.max(gap).alias("d"))
    out = out.withColumn("p_value", kolmogorov_sf_udf(F.sqrt(F.col("n").cast("double")) * F.col("d")))
    return out.select(
        F.col("variable").alias("column_name"), F.col("n").cast("long").alias("n"), "d", "p_value",
        (F.col("p_value") > alpha).cast("int").alias("normal"),
    )


def chi_square_rc(df: DataFrame, col: str, by: str) -> DataFrame:
    """Pearson chi-square of an r-by-c table (Yates-corrected when it is 2 by 2).

    Only observed cells are materialised.  An empty cell contributes its
    expected count ``E`` (since ``(0 - E)^2 / E = E``), and the expected counts
    of all cells add up to ``n``, so the empty cells need no grid.  For 2 by 2
    tables every cell has the same ``|O - E|`` and the sum of ``1/E`` factorises
    over the margins, which gives the Yates statistic the same way.
    """
    d = df.select(F.col(col).cast("string").alias("v"), F.col(by).cast("string").alias("g")).dropna()
    cells = d.groupBy("v", "g").agg(F.count(F.lit(1)).cast("double").alias("o"))
    rv, cg = Window.partitionBy("v"), Window.partitionBy("g")
    full = (
        cells.withColumn("rt", F.sum("o").over(rv)).withColumn("kv", F.count(F.lit(1)).over(rv))
        .withColumn("ct", F.sum("o").over(cg)).withColumn("kg", F.count(F.lit(1)).over(cg))
        .withColumn("n", F.sum("o").over(Window.partitionBy(F.lit(0))))
        .withColumn("e", F.col("rt") * F.col("ct") / F.col("n"))
    )
    s = full.agg(
        F.countDistinct("v").alias("r"), F.countDistinct("g").alias("c"), F.first("n").alias("n"),
        F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e")).alias("obs_part"),
        F.sum("e").alias("obs_e"),
        F.max(F.abs(F.col("o") - F.col("e"))).alias("dev"),
        F.sum(F.lit(1.0) / F.col("rt") / F.col("kv")).alias("inv_r"),
        F.sum(F.lit(1.0) / F.col("ct") / F.col("kg")).alias("inv_c"),
    )
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    pearson = F.col("obs_part") + (F.col("n") - F.col("obs_e"))
    yates = F.pow(F.greatest(F.col("dev") - 0.5, F.lit(0.0)), 2) * F.col("n") * F.col("inv_r") * F.col("inv_c")
    stat = F.when(dof == 1, yates).otherwise(pearson)
    out = s.select(F.lit(col).alias("variable"), stat.alias("statistic"), dof.cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_sf_udf(F.col("statistic"), F.col("dof").cast("double"))))


def chi_square_from_counts(cells: DataFrame, levels=("0", "1"), groups=("0", "1"), min_expected: float = 5.0) -> DataFrame:
    """The 2x2 test of :func:`chi_square_test` from counts (variable, value, grp, n) already reduced."""
    v0, v1 = levels
    g0, g1 = groups

    def cell(v, g):
        return F.sum(F.when((F.col("value") == v) & (F.col("grp") == g), F.col("n")).otherwise(0)).cast("double")

    t = cells.groupBy("variable").agg(cell(v0, g0).alias("a"), cell(v0, g1).alias("b"), cell(v1, g0).alias("c"), cell(v1, g1).alias("d"))
    return two_by_two(t, min_expected)


def chi_square_rc_from_counts(cells: DataFrame) -> DataFrame:
    """The r-by-c test of :func:`chi_square_rc` for every variable of a count table (variable, value, grp, n)."""
    rv, cg = Window.partitionBy("variable", "value"), Window.partitionBy("variable", "grp")
    full = (
        cells.withColumn("o", F.col("n").cast("double"))
        .withColumn("rt", F.sum("o").over(rv)).withColumn("kv", F.count(F.lit(1)).over(rv))
        .withColumn("ct", F.sum("o").over(cg)).withColumn("kg", F.count(F.lit(1)).over(cg))
        .withColumn("nn", F.sum("o").over(Window.partitionBy("variable")))
        .withColumn("e", F.col("rt") * F.col("ct") / F.col("nn"))
    )
    s = full.groupBy("variable").agg(
        F.countDistinct("value").alias("r"), F.countDistinct("grp").alias("c"), F.first("nn").alias("nn"),
        F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e")).alias("obs_part"),
        F.sum("e").alias("obs_e"),
        F.max(F.abs(F.col("o") - F.col("e"))).alias("dev"),
        F.sum(F.lit(1.0) / F.col("rt") / F.col("kv")).alias("inv_r"),
        F.sum(F.lit(1.0) / F.col("ct") / F.col("kg")).alias("inv_c"),
    )
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    pearson = F.col("obs_part") + (F.col("nn") - F.col("obs_e"))
    yates = F.pow(F.greatest(F.col("dev") - 0.5, F.lit(0.0)), 2) * F.col("nn") * F.col("inv_r") * F.col("inv_c")
    out = s.select("variable", F.when(dof == 1, yates).otherwise(pearson).alias("statistic"), dof.cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_sf_udf(F.col("statistic"), F.col("dof").cast("double"))))
