"""Laboratory results around the index admission: nearest draws, wide panels, clip limits.

Lab rows are reduced to one row per patient and draw day (and analyte) before they
meet the index stays.  Repeats cannot change a nearest value, and a patient with a
huge share of the rows reaches the join with no more rows than days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.functions.dates import days_between
from kohort.operators.lookups import collect_lookup


def _near_stays(days: DataFrame, index: DataFrame, max_days_after: int, min_days_before: int | None) -> DataFrame:
    """Draw days of each index stay within the allowed ``gap`` (draw minus admission, in days)."""
    stays = index.select("patient_id", "stay_id", "admission_date")
    near = days.join(stays, "patient_id").withColumn("gap", days_between("admission_date", "draw_date")).filter(F.col("gap") <= max_days_after)
    return near if min_days_before is None else near.filter(F.col("gap") >= -min_days_before)


def nearest_draws(index: DataFrame, labs: DataFrame, max_days_after: int = 2, min_days_before: int | None = None) -> DataFrame:
    """Per stay: all draws of the admission day if there are any, else the single nearest draw.

    Nearest is the smallest absolute gap, ties to the later draw, then the
    larger lab name, then the larger raw value, then the later extraction.
    Repeated rows count once, and a single draw is one row however often its name is
    spelled.  Only rows of the chosen day are looked up again.
    """
    known = labs.filter(F.col("lab_name").isNotNull() & F.col("draw_date").isNotNull())
    last = F.struct("lab_name", "value_text", "extracted_at")
    days = _near_stays(known.groupBy("patient_id", "draw_date").agg(F.max(last).alias("last")), index, max_days_after, min_days_before)
    nearest = F.max(F.struct((-F.abs("gap")).alias("near"), "gap", "draw_date", "last")).alias("day")
    chosen = days.groupBy("patient_id", "stay_id").agg(nearest).select("patient_id", "stay_id", "day.gap", "day.draw_date", "day.last")
    rows = known.join(chosen, ["patient_id", "draw_date"]).filter((F.col("gap") == 0) | last.eqNullSafe(F.col("last")))
    return rows.drop("last").withColumn("analyte_desc", F.when(F.col("gap") == 0, F.col("analyte_desc"))).distinct()


def nearest_per_analyte(index: DataFrame, labs: DataFrame, max_days_after: int = 2, min_days_before: int | None = None) -> DataFrame:
    """Per (stay, analyte): the numeric value nearest admission, ties to the later draw, then the smaller value."""
    numeric = labs.filter(F.col("lab_name").isNotNull() & F.col("draw_date").isNotNull() & F.col("value").isNotNull())
    days = _near_stays(numeric.groupBy("patient_id", "lab_name", "draw_date").agg(F.min("value").alias("value")), index, max_days_after, min_days_before)
    nearest = F.min(F.struct(F.abs("gap").alias("near"), (-F.col("gap")).alias("later"), "value")).alias("day")
    return days.groupBy("patient_id", "stay_id", "lab_name").agg(nearest).select("patient_id", "stay_id", "lab_name", "day.value")


def lab_names(analytes: DataFrame) -> list[str]:
    """Lab column names of the analyte dictionary, sorted."""
    return sorted({r.lab_name for r in collect_lookup(analytes.select("lab_name"))})


def pivot_panel(long: DataFrame, names: Sequence[str], keys: Sequence[str] = ("patient_id", "stay_id")) -> DataFrame:
    """Long (keys, lab_name, value) to one row per key with one column per lab name."""
    return long.groupBy(*keys).agg(*[F.max(F.when(F.col("lab_name") == n, F.col("value"))).alias(n) for n in names])
