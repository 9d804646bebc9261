"""Model design: treatment contrasts for categorical covariates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contrast_name(col: str, level: str) -> str:
    slug = re.sub(r"[^0-9A-Za-z]+", "_", str(level)).strip("_").lower()
    return f"{col}_{slug}"


def treatment_contrasts(df: DataFrame, col: str, levels: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per non-reference level; the first level is the reference.

    A NULL or unlisted value gives NULL indicators, so the row drops out of a
    complete-case fit instead of silently joining the reference level.
    """
    names = []
    known = F.col(col).isin(*levels)
    out = {}
    for lv in levels[1:]:
        n = contrast_name(col, lv)
        names.append(n)
        out[n] = F.when(known, (F.col(col) == lv).cast("int"))
    return df.withColumns(out), names
