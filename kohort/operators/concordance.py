"""Harrell's concordance index without a pairwise join.

For each death, the comparable partners are the rows that leave later (or are
censored on the same day).  Counting partners with a smaller risk score is a
two-dimensional dominance count.  Scores are dense-ranked and the "smaller
rank" condition is split into O(log R) disjoint dyadic rank blocks; within one
block the count is a reverse running sum over days.  The work is cells
(distinct day, score, status) times log R, and no pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.operators.ranks import prefix_counts


def concordance_index(df: DataFrame, time: str, event: str, risk: str, by: str | None = None, count: str | None = None) -> DataFrame:
    """comparable, concordant, discordant, tied and c for a risk score (higher = earlier death expected).

    With ``by`` there is one row per value of that column, and only rows that share it are compared.
    ``count`` names a column that tells how many rows each row stands for.  ``c`` is NULL where no two rows can be compared.
    """
    group = [by] if by else []
    d = df.select(*group, F.col(time).cast("long").alias("t"), F.col(event).cast("int").alias("e"), F.col(risk).alias("v"), (F.col(count) if count else F.lit(1)).alias("n")).dropna()
    cells = d.groupBy(*group, "t", "v").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("e")).alias("nd")
    ).withColumn("nc", F.col("n") - F.col("nd"))
    # dense rank of the distinct scores: the number of smaller distinct scores
    ranks = prefix_counts(cells.select("v").distinct().withColumn("__one", F.lit(1)), "v", "__one").select(
        "v", F.col("below").cast("long").alias("r")
    )
    cells = cells.join(ranks, "v")
    levels = ranks.agg(F.max("r").alias("m")).first()["m"]
    nlev = max(1, int(levels).bit_length()) if levels is not None else 1
    deaths = cells.filter(F.col("nd") > 0)

    # partners of a death at (t, r): rows with t' > t, or t' = t and censored
    def later_count(keyed: DataFrame, queries: DataFrame, key_cols: list[str]) -> DataFrame:
        """Sum over queries of q * (#cells in the same key with t' > t, plus censored at t)."""
        key_cols = [*group, *key_cols]
        contrib = keyed.groupBy(*key_cols, "t").agg(F.sum("n").alias("n_all"), F.sum("nc").alias("n_cens"))
        qs = queries.groupBy(*key_cols, "t").agg(F.sum("q").alias("q"))
        both = contrib.join(qs, [*key_cols, "t"], "full").fillna(0, subset=["n_all", "n_cens", "q"])
        w = Window.partitionBy(*key_cols).orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)
        later = F.coalesce(F.sum("n_all").over(w), F.lit(0))
        return both.withColumn("__c", F.col("q") * (later + F.col("n_cens"))).groupBy(*group).agg(F.sum("__c").alias("s"))

    lv = F.explode(F.sequence(F.lit(0), F.lit(nlev)))
    shifted = F.expr("shiftright(r, lvl)")
    blocks = cells.select(*group, "t", "n", "nc", "r", lv.alias("lvl")).withColumn("blk", shifted)
    q = deaths.select(*group, "t", F.col("nd").alias("q"), "r", lv.alias("lvl")).filter(shifted % 2 == 1).withColumn("blk", shifted - 1)
    conc = later_count(blocks, q, ["lvl", "blk"])
    tied = later_count(cells.select(*group, "t", "n", "nc", "r"), deaths.select(*group, "t", F.col("nd").alias("q"), "r"), ["r"])
    total = later_count(
        cells.select(*group, "t", "n", "nc", F.lit(0).alias("k")), deaths.select(*group, "t", F.col("nd").alias("q"), F.lit(0).alias("k")), ["k"]
    )
    parts = (
        conc.select(*group, F.lit("concordant").alias("k"), "s")
        .unionByName(tied.select(*group, F.lit("tied").alias("k"), "s"))
        .unionByName(total.select(*group, F.lit("comparable").alias("k"), "s"))
    )
    out = parts.groupBy(*group).agg(*[F.sum(F.when(F.col("k") == k, F.col("s"))).alias(k) for k in ("concordant", "tied", "comparable")])
    return out.select(
        *group, F.col("comparable").cast("long"), F.col("concordant").cast("long"),
        (F.col("comparable") - F.col("concordant") - F.col("tied")).cast("long").alias("discordant"),
        F.col("tied").cast("long"),
        F.try_divide(F.col("concordant") + F.col("tied") / 2.0, F.col("comparable")).alias("c"),
    )
