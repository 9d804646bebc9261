"""Guards for the small lookup tables (waves, hospitals, dictionaries).

A lookup is broadcast or turned into an expression only after its size has
been checked; a table over the bound falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

DEFAULT_MAX_LOOKUP_ROWS = 10_000


class LookupTooLarge(ValueError):
    """A table expected to be a small dictionary holds more rows than allowed."""


def collect_lookup(df: DataFrame, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> list[Row]:
    """Collect a dictionary table after checking that it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"lookup has more than {max_rows} rows")
    return rows


DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimised plan (from file sizes for a scan), without running a job."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def maybe_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, max_rows: int = DEFAULT_MAX_LOOKUP_ROWS) -> DataFrame:
    """Hint a broadcast for a side whose size is checked against a bound.

    The planner's size estimate decides; only when no estimate is available is
    the side counted.  Beyond the bound the DataFrame is returned unhinted, so
    the planner (and AQE at run time) picks a shuffle join instead.
    """
    size = estimated_bytes(df)
    if size is not None:
        return F.broadcast(df) if size <= max_bytes else df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
