"""Text cleanup for values typed by hand in the extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

# A plain decimal number after the decimal comma has been read as a point:
# digits with an optional fraction, or a bare fraction; only zero may have a minus.
DECIMAL_PATTERN = r"^([+]?([0-9]+([.][0-9]*)?|[.][0-9]+)|-(0+([.]0*)?|[.]0+))$"


def trimmed(col: str | Column) -> Column:
    """Remove leading and trailing white space; case and inner spaces are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def decimal_comma_value(col: str | Column) -> Column:
    """Parse a measurement written with a decimal comma (``"1,27"``).

    NULL for NULL, empty, censored (``"<5"``, ``">1000"``), placeholder
    (``"-"``), NaN and negative values; surrounding white space is allowed.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = trimmed(F.translate(c, ",", "."))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(col: str | Column) -> Column:
    """Turn a floating NaN into NULL so that it counts as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
