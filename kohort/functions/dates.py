"""Date helpers for extracts that deliver days as ``yyyyMMdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ymd_date(col: str | Column) -> Column:
    """``yyyyMMdd`` integer to DATE.

    NULL, the ``-1`` "none" sentinel and impossible dates (30 February, month 13)
    all become NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    month, day = F.call_function("div", c, F.lit(100)) % 100, c % 100
    # days that every month has need no look at the calendar; a date pattern is slower than a cast, most of all where it does not match
    usual = c.between(10000101, 99991231) & month.between(1, 12) & day.between(1, 28)
    text = c.cast("string")
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    plain = F.make_date(F.call_function("div", c, F.lit(10000)).cast("int"), month.cast("int"), day.cast("int"))
    return F.when(usual, plain).when(c != -1, F.when(F.length(text) == 8, dashed.try_cast("date")).otherwise(F.try_to_date(text, "yyyyMMdd")))


def is_bad_ymd(col: str | Column) -> Column:
    """1 when a value other than NULL or ``-1`` does not parse as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & (c != -1) & ymd_date(c).isNull(), 1).otherwise(0)


def completed_years(birth: str | Column, at: str | Column) -> Column:
    """Completed calendar years from ``birth`` to ``at``.

    The year difference, less one when ``at`` comes before the birthday in its
    year; someone born on 29 February has it on 28 February in non-leap years.
    NULL if either date is NULL.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(at) if isinstance(at, str) else at
    years = F.year(a) - F.year(b)
    return (years - (a < F.add_months(b, years * 12)).cast("int")).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
