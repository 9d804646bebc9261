"""Running counts over sorted distinct values without a single-task window.

Rank statistics need, for each distinct value, how many rows lie below it.
A window ordered over all values runs in one task; here the distinct values
are cut into range buckets (boundaries from an approximate quantile pass),
each bucket runs its own window, and the bucket offsets come from a running
sum over the few bucket totals.  Small inputs use one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def _bucket_expr(value: str, splits: list) -> "F.Column":
    expr = F.lit(0)
    for s in splits:
        expr = expr + (F.col(value) > F.lit(s)).cast("int")
    return expr


def prefix_counts(counts: DataFrame, value: str, count: str, group: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``below`` (sum of ``count`` over smaller values, within ``group``) to one row per distinct value."""
    keys = [group] if group else []
    n = counts.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets > 1:
        qs = [i / buckets for i in range(1, buckets)]
        splits = sorted(set(counts.agg(F.percentile_approx(F.col(value).cast("double"), qs, 10_000)).first()[0] or []))
    else:
        splits = []
    b = counts.withColumn("__bucket", _bucket_expr(value, splits))
    inner = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__in", F.coalesce(F.sum(count).over(inner), F.lit(0)))
    totals = b.groupBy(*keys, "__bucket").agg(F.sum(count).alias("__tot"))
    before = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    totals = totals.withColumn(
        "__off", F.coalesce(F.sum("__tot").over(before.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    out = b.join(totals.select(*keys, "__bucket", "__off"), [*keys, "__bucket"])
    return out.withColumn("below", F.col("__off") + F.col("__in")).drop("__bucket", "__in", "__off")
