"""How many people are somewhere each day, counted from the stays that begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_occupancy(stays: DataFrame, place: str, person: str, start: str, end: str, marks: dict) -> DataFrame:
    """One row per place and day that a stay covers, with the distinct people there.

    A stay covers the days from ``start`` up to, not including, ``end``; rows with a
    NULL date or ``end`` not after ``start`` cover none.  ``marks`` names the counts
    and gives each the condition its stays must meet; the first should hold for every
    stay, since days on which it counts no one are left out.

    A person's stays that begin on one day are reduced to the longest.  Each of them
    adds only the days that no earlier one reaches, so a day counts a person once.
    Then only the changes per place and day are added up, and a day becomes a row at
    the very end: work grows with the stays, not with their nights.
    """
    kinds = F.explode(F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in marks.items()])))
    longest = stays.filter(F.col(end) > F.col(start)).select(
        F.col(place).alias("place"), F.col(person).alias("person"), F.col(start).alias("start"), F.col(end).alias("end"), kinds.alias("kind")
    ).groupBy("place", "person", "kind", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("place", "person", "kind").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = longest.withColumn("start", F.greatest("start", F.max("end").over(earlier))).filter("start < end")
    ends = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n"))))
    changes = added.select("place", "kind", ends.alias("at")).groupBy("place", "at.day").agg(
        *[F.sum(F.when(F.col("kind") == name, F.col("at.n")).otherwise(0)).alias(name) for name in marks]
    )
    days = Window.partitionBy("place").orderBy("day")
    there = changes.select("place", "day", F.lead("day").over(days).alias("until"), *[F.sum(name).over(days).alias(name) for name in marks])
    each = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return there.filter(F.col(next(iter(marks))) > 0).select(F.col("place").alias(place), each.alias("day"), *marks)
