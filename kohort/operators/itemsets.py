"""Sets of items that many people have together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.operators.lookups import maybe_broadcast
from kohort.sources.storage import written


def frequent_sets(pairs: DataFrame, person: str, item: str, total: int, min_share: float, count: str) -> DataFrame:
    """Every set of two or more items that at least ``min_share`` of ``total`` people have in full.

    ``pairs`` has distinct rows of person and item, and in ``count`` a number that is the same
    in all rows of a person and is added up.  Returns ``items`` (sorted), ``people``, the sum
    ``count`` and ``chance``, the product of the single items' shares.

    People with the same items become one row first.  Sets grow by one item at a time, in
    order, and only those that are frequent grow on, since no set is more frequent than its
    parts.  Each size is written to the shared folder and read again.
    """
    enough = F.col("people") >= F.lit(total * min_share) - 1e-9
    singles = pairs.groupBy(item).agg(F.count("*").alias("people")).filter(enough).select(item, (F.col("people") / total).alias("share"))
    own = pairs.join(maybe_broadcast(singles), item).groupBy(person).agg(
        F.sort_array(F.collect_list(F.struct(F.col(item).alias("name"), "share"))).alias("left"), F.first(count).alias(count)
    )
    rows = own.groupBy("left").agg(F.count("*").alias("people"), F.sum(count).alias(count))
    rows = rows.select(F.array().cast("array<string>").alias("items"), F.lit(1.0).alias("chance"), "left", "people", count)
    found = []
    while True:
        rows = written(rows.select("*", F.posexplode("left").alias("at", "next")).select(
            F.array_append("items", F.col("next.name")).alias("items"), (F.col("chance") * F.col("next.share")).alias("chance"),
            F.expr("slice(left, at + 2, size(left))").alias("left"), "people", count,
        ).groupBy("items", "chance", "left").agg(F.sum("people").alias("people"), F.sum(count).alias(count)), "itemsets")
        sets = rows.groupBy("items").agg(F.first("chance").alias("chance"), F.sum("people").alias("people"), F.sum(count).alias(count)).filter(enough)
        found.append(sets)
        rows = rows.filter(F.size("left") > 0).join(sets.select("items"), "items", "left_semi")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found).filter(F.size("items") > 1)
