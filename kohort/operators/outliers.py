"""Tail trimming and percentile clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upper_tail_limit(df: DataFrame, col: str, pct: float = 99.5) -> float | None:
    """Interpolated ``pct`` percentile of ``col`` over the whole table (one scalar aggregate)."""
    return df.agg(F.percentile(F.col(col).cast("double"), pct / 100.0).alias("v")).first()["v"]


def trim_upper_tail(df: DataFrame, col: str, pct: float = 99.5, return_outliers: bool = False, limit: float | None = None):
    """Rows strictly below the ``pct`` percentile (or, on request, the rows at or above it).

    Returns ``(rows, limit)``.  A constant column loses every row, since each
    value equals the limit.
    """
    lim = upper_tail_limit(df, col, pct) if limit is None else limit
    if lim is None:
        return (df.limit(0) if return_outliers else df), None
    cond = F.col(col) >= F.lit(lim)
    return (df.filter(cond) if return_outliers else df.filter(~cond | F.col(col).isNull())), lim


def trim_report(df: DataFrame, col: str, pct: float = 99.5) -> DataFrame:
    """One row: limit, rows before, rows removed and rows left."""
    lim = upper_tail_limit(df, col, pct)
    removed = F.count(F.when(F.col(col) >= F.lit(lim), 1)) if lim is not None else F.lit(0)
    return df.agg(
        F.lit(lim).cast("double").alias("limit_value"),
        F.count(F.lit(1)).alias("rows_before"),
        removed.cast("long").alias("removed"),
    ).withColumn("rows_after", F.col("rows_before") - F.col("removed"))


def clip_limits(df: DataFrame, cols: Sequence[str], coverage: float = 0.95) -> dict:
    """Lower and upper percentiles leaving ``coverage`` in the middle, per column, NULLs skipped."""
    lo, hi = (1 - coverage) / 2, 1 - (1 - coverage) / 2
    if not cols:
        return {}
    row = df.agg(*[F.percentile(F.col(c), [lo, hi]).alias(c) for c in cols]).first()
    return {c: (row[c][0], row[c][1]) if row[c] is not None else (None, None) for c in cols}


def winsorize(df: DataFrame, limits: dict) -> DataFrame:
    """Clip each column to its limits; NULLs stay NULL."""
    out = {}
    for c, (lo, hi) in limits.items():
        if lo is None:
            continue
        x = F.col(c)
        out[c] = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
    return df.withColumns(out) if out else df
