"""Non-parametric survival: Kaplan-Meier, survival on given days, log-rank, risk tables.

Rows are first reduced to counts per (stratum, time); with times in whole days
that table is bounded by strata times distinct days, whatever the number of
patients.  Running products and sums are windows over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.functions.distributions import chi2_sf_udf

Z95 = 1.959964


def event_counts(df: DataFrame, time: str, event: str, by: str) -> DataFrame:
    """Rows and events per (stratum, time)."""
    return df.groupBy(by, time).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("long").alias("n_event")
    )


def kaplan_meier(df: DataFrame, time: str, event: str, by: str, z: float = Z95) -> DataFrame:
    """Product-limit curve per stratum with Greenwood error and a log-scale 95% interval."""
    c = event_counts(df, time, event, by)
    later = Window.partitionBy(by).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy(by).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("n_risk", F.sum("n_rows").over(later).cast("long"))
    step = F.lit(1.0) - F.col("n_event") / F.col("n_risk")
    gw_term = F.when(
        F.col("n_risk") > F.col("n_event"), F.col("n_event") / (F.col("n_risk") * (F.col("n_risk") - F.col("n_event")))
    ).otherwise(F.lit(float("inf")))
    c = c.withColumn("surv", F.product(step).over(upto)).withColumn("__gw", F.sum(gw_term).over(upto))
    alive = F.col("surv") > 0
    gw = F.when(alive, F.sqrt("__gw"))
    return c.select(
        by, time, "n_risk", "n_event", (F.col("n_rows") - F.col("n_event")).alias("n_censor"), "surv",
        gw.alias("greenwood"),
        F.when(alive, F.col("surv") * F.exp(-z * gw)).alias("lower"),
        F.when(alive, F.least(F.lit(1.0), F.col("surv") * F.exp(z * gw))).alias("upper"),
    )


def survival_at(df: DataFrame, time: str, event: str, by: str, days: Sequence[int]) -> DataFrame:
    """At risk, cumulative events and KM survival per stratum on each given day."""
    km = kaplan_meier(df, time, event, by)
    d = km.withColumn("day", F.explode(F.array(*[F.lit(int(x)) for x in days])))
    return d.groupBy(by, "day").agg(
        F.sum(F.when(F.col(time) >= F.col("day"), F.col("n_event") + F.col("n_censor")).otherwise(0)).cast("long").alias("n_risk"),
        F.sum(F.when(F.col(time) <= F.col("day"), F.col("n_event")).otherwise(0)).cast("long").alias("events"),
        F.coalesce(F.max_by(F.when(F.col(time) <= F.col("day"), F.col("surv")), F.when(F.col(time) <= F.col("day"), F.col(time))), F.lit(1.0)).alias("surv"),
    )


def risk_table(df: DataFrame, time: str, by: str, breaks: Sequence[int]) -> DataFrame:
    """Rows still at risk (time >= t) per stratum at each break, zeros included."""
    c = df.groupBy(by, time).agg(F.count(F.lit(1)).alias("__n"))
    d = c.withColumn("day", F.explode(F.array(*[F.lit(int(x)) for x in breaks])))
    return d.groupBy(by, "day").agg(F.sum(F.when(F.col(time) >= F.col("day"), F.col("__n")).otherwise(0)).cast("long").alias("n_risk"))


def logrank_test(df: DataFrame, time: str, event: str, by: str, levels: Sequence) -> DataFrame:
    """Log-rank test across the given stratum levels (two groups): observed, expected, chi-square.

    Counts per time carry one column pair per level; at-risk numbers are
    reverse running sums over the distinct times.
    """
    cols = []
    for i, g in enumerate(levels):
        in_g = F.col(by) == F.lit(g)
        cols += [F.count(F.when(in_g, 1)).alias(f"c{i}"), F.count(F.when(in_g & (F.col(event) == 1), 1)).alias(f"d{i}")]
    t = df.groupBy(time).agg(*cols)
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, 0)
    for i in range(len(levels)):
        t = t.withColumn(f"n{i}", F.sum(f"c{i}").over(later))
    n = sum((F.col(f"n{i}") for i in range(len(levels))), F.lit(0))
    dd = sum((F.col(f"d{i}") for i in range(len(levels))), F.lit(0))
    t = t.filter(dd > 0).withColumn("__n", n.cast("double")).withColumn("__d", dd.cast("double"))
    aggs = []
    for i in range(len(levels)):
        share = F.col(f"n{i}") / F.col("__n")
        aggs += [F.sum(f"d{i}").alias(f"o{i}"), F.sum(F.col("__d") * share).alias(f"e{i}")]
    share0 = F.col("n0") / F.col("__n")
    var0 = F.when(
        F.col("__n") > 1, F.col("__d") * share0 * (1 - share0) * (F.col("__n") - F.col("__d")) / (F.col("__n") - 1)
    ).otherwise(0.0)
    s = t.agg(*aggs, F.sum(var0).alias("v"))
    chisq = (F.col("o0") - F.col("e0")) * (F.col("o0") - F.col("e0")) / F.col("v")
    s = s.withColumn("chisq", chisq).withColumn("p_value", chi2_sf_udf(F.col("chisq"), F.lit(1.0)))
    per = F.explode(
        F.array(*[F.struct(F.lit(g).alias(by), F.col(f"o{i}").alias("observed"), F.col(f"e{i}").alias("expected")) for i, g in enumerate(levels)])
    )
    return s.select(per.alias("r"), "chisq", "p_value").select(
        F.col(f"r.{by}").alias(by), F.col("r.observed").cast("long").alias("observed"), F.col("r.expected").alias("expected"), "chisq", "p_value"
    )
