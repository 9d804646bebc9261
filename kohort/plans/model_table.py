"""Load a wide study table that arrives as text, for modelling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from kohort.operators.columns import coerce_types
from kohort.operators.linkage import collapse_flags

TYPES = {r".*_id": "bigint", r"uci|num_shots|.*_days|wave_\d+|pmhx_.*": "int", r"u_stay|age|lab_.*": "double"}
PLACEHOLDERS = (".", "")


def typed_model_table(text: DataFrame, types: dict[str, str] | None = None, placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Columns typed by family, placeholders as NULL, and the flags ``wave_1``, ``wave_2``, ... folded into one label.

    ``types`` maps patterns of column names to types; the first that fits counts, and
    other columns stay text.  ``wave`` names the first flag that is 1, as ``Wave 3``, and
    is NULL without one.  Every row is kept.
    """
    patterns = (TYPES if types is None else types).items()
    rules = {c: kind for c in text.columns for kind in [next((k for p, k in patterns if re.fullmatch(p, c)), None)] if kind}
    flags = sorted((c for c in text.columns if re.fullmatch(r"wave_\d+", c)), key=lambda c: int(c[5:]))
    typed = coerce_types(text, rules, placeholders)
    return collapse_flags(typed, flags, label_prefix="Wave ").drop(*flags) if flags else typed
