"""Classes large enough to publish: details are given up only where too few people share them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coarsened_classes(df: DataFrame, levels: Sequence[dict[str, Column]], min_people: int, sums: Sequence[str] = ()) -> DataFrame:
    """One row per published class: its ``level``, the columns that describe it, ``people`` and the ``sums``.

    Each level describes a row by the same columns, from the finest to the coarsest, and a
    class of one level must lie within one class of the next.  Classes of at least
    ``min_people`` are published and the rest goes on to the next level.  Whoever is left
    after the last forms one class without any description.  NULLs are equal.

    Rows are counted once, by their finest class; the levels only compare these counts.
    """
    names = list(levels[0])
    keys = [f"__level{i}" for i in range(len(levels))]
    described = df.select(*sums, *[F.struct(*[column.alias(name) for name, column in level.items()]).alias(key) for key, level in zip(keys, levels)])
    cells = described.groupBy(*keys).agg(F.count("*").alias("people"), *[F.sum(c).alias(c) for c in sums]).withColumn("level", F.lit(None).cast("int"))
    for i, key in enumerate(keys):
        left = F.sum(F.when(F.col("level").isNull(), F.col("people"))).over(Window.partitionBy(key))
        cells = cells.withColumn("__left", left).withColumn("level", F.coalesce("level", F.when(F.col("__left") >= min_people, i + 1)))
    own = F.coalesce(*[F.when(F.col("level") == i + 1, F.col(key)) for i, key in enumerate(keys)])
    classes = cells.select(F.coalesce("level", F.lit(len(levels) + 1)).alias("level"), own.alias("own"), "people", *sums)
    return classes.groupBy("level", *[F.col(f"own.{name}").alias(name) for name in names]).agg(F.sum("people").alias("people"), *[F.sum(c).alias(c) for c in sums])
