"""Generic column handling: conforming, type coercion, recoding and frequency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.functions.text import trimmed


def conform_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    order: Sequence[str] = (),
    prefixes: Sequence[str] = (),
) -> DataFrame:
    """Rename, drop and order columns in one projection.

    The ``order`` columns come first, then each prefix family sorted by name,
    then everything else in its current order.  Names that are absent are
    skipped rather than failing.
    """
    rename = dict(rename or {})
    cols = [rename.get(c, c) for c in df.columns if c not in drop and rename.get(c, c) not in drop]
    src = {rename.get(c, c): c for c in df.columns}
    first = [c for c in order if c in cols]
    families = [sorted(c for c in cols if c.startswith(p) and c not in first) for p in prefixes]
    placed = set(first) | set(chain.from_iterable(families))
    rest = [c for c in cols if c not in placed]
    return df.select(*[F.col(src[c]).alias(c) for c in [*first, *chain.from_iterable(families), *rest]])


def coerce_types(df: DataFrame, rules: Mapping[str, str], null_tokens: Sequence[str] = (".", "")) -> DataFrame:
    """Cast columns to the given types; placeholder tokens and unparsable values become NULL."""
    out = {}
    for col, dtype in rules.items():
        text = trimmed(F.col(col).cast("string"))
        out[col] = F.when(text.isin(*null_tokens), F.lit(None)).otherwise(F.col(col)).try_cast(dtype) if null_tokens else F.col(col).try_cast(dtype)
    return df.withColumns(out)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str], keep_unmatched: bool = True, out: str | None = None) -> DataFrame:
    """Map trimmed values through a dictionary.

    ``keep_unmatched=True`` keeps a value that is not in the dictionary (a
    replacement); ``False`` makes it NULL (a strict mapping).
    """
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    key = trimmed(F.col(col))
    mapped = F.try_element_at(lookup, key)
    return df.withColumn(out or col, F.coalesce(mapped, key) if keep_unmatched else mapped)


def frequency_table(df: DataFrame, col: str, limit: int | None = None, count_name: str = "patients") -> DataFrame:
    """Rows per value, largest first (ties by value), with rank; ``limit`` keeps the top rows as a report."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc(count_name), F.col(col).asc_nulls_last())))
    return ranked.filter(F.col("rank") <= limit) if limit is not None else ranked
