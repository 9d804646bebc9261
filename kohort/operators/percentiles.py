"""Exact percentiles of any number of values, without holding the values of a variable in one task.

A summary of bounded size first gives two values around each percentile.  Only the
values between them, a small part of all, are then counted and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_percentiles(long: DataFrame, shares: Sequence[float], by: str = "variable", value: str = "value", accuracy: int = ACCURACY) -> DataFrame:
    """Per ``by``: ``n`` values and, in the order of ``shares``, their ``percentiles`` with linear interpolation.

    NULLs do not count.  The summary's ranks are off by at most ``n / accuracy``, so the
    two values lie twice that far apart from the percentile and always enclose it;
    about ``4 n / accuracy`` values are ranked for each share.
    """
    rows = long.select(F.col(by).alias("by"), F.col(value).cast("double").alias("v")).filter("v is not null")
    margin = 2.0 / accuracy
    around = [min(max(share + side * margin, 0.0), 1.0) for share in shares for side in (-1, 1)]
    edges = rows.groupBy("by").agg(F.count("*").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), F.percentile_approx("v", around, accuracy).alias("edges"))
    # near either end the outermost value closes the range; few values are all ranked
    few = F.col("n") <= 4 * accuracy
    low = lambda i, share: F.when(few | F.lit(share <= 2 * margin), F.col("min")).otherwise(F.col("edges")[2 * i])
    high = lambda i, share: F.when(few | F.lit(1 - share <= 2 * margin), F.col("max")).otherwise(F.col("edges")[2 * i + 1])
    ranges = edges.select("by", "n", F.posexplode(F.array(*[
        F.struct(low(i, s).alias("low"), high(i, s).alias("high"), ((F.col("n") - 1) * F.lit(float(s))).alias("rank")) for i, s in enumerate(shares)
    ])).alias("i", "range")).select("by", "n", "i", "range.*")

    per_variable = ranges.groupBy("by").agg(F.collect_list(F.struct("i", "low", "high")).alias("ranges"))
    counts = rows.groupBy("by", "v").agg(F.count("*").alias("c")).join(per_variable, "by").select("by", "v", "c", F.inline("ranges")).filter("v <= high")
    below = counts.filter("v < low").groupBy("by", "i").agg(F.sum("c").alias("below"))
    inside = counts.filter("v >= low").select("by", "i", "v", "c").join(below, ["by", "i"], "left")
    upto = F.sum("c").over(Window.partitionBy("by", "i").orderBy("v")) + F.coalesce("below", F.lit(0))
    placed = inside.withColumn("upto", upto).join(ranges.select("by", "n", "i", "rank"), ["by", "i"])
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("v")))
    part = F.first(F.col("rank") - F.floor("rank"))
    found = placed.groupBy("by", "n", "i").agg(at(F.floor("rank")).alias("one"), at(F.ceil("rank")).alias("two"), part.alias("part"))
    exact = F.struct("i", ((1 - F.col("part")) * F.col("one") + F.col("part") * F.col("two")).alias("p"))
    return found.groupBy("by", "n").agg(F.sort_array(F.collect_list(exact)).getField("p").alias("percentiles")).withColumnRenamed("by", by)
