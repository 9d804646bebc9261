"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group, in order of their ids, are hashed in
runs of eight, level by level, up to the group's subroot; the subroots are hashed
likewise up to the root.  Whoever knows the root can check one row with the few
digests beside its path.

The work is divided into superblocks of 4,096 neighbouring leaves.  A first pass
reduces each to its head, and the small trees above the heads are built level by
level.  Then each superblock meets the outer nodes that its rows' proofs need, and
one task finishes its levels, joins the proofs and folds the received rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kohort.llm.tables import written

RUN_BITS = 3
RUN = 1 << RUN_BITS
BLOCK_LEVELS = 4
BLOCK = RUN**BLOCK_LEVELS
ABOVE_GROUPS = 100
OUTER = "tree long, block long, level int, place long, nodes array<string>"


def row_digest(*fields: str) -> Column:
    """SHA-256 of the fields, each as ``-`` if null and else its UTF-8 size, a colon and its text."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``at``, the row's place within its group, ``size``, the group's rows, and ``tree``, a number that orders groups.

    Rows are sorted over the whole cluster; places come from the counts of each
    sorted partition, so no task sees a whole group.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = written(ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ordered-rows")
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"), F.min("first").over(whole).alias("tree"),
    )
    placed = ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("_group", "_part", "part", "row", "shift")


def digest(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def block_levels(leaves: list[str], size: int) -> list[list[str]]:
    """Nodes of every level of one superblock, from its leaves to its head, in a tree of ``size`` leaves."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS if size > BLOCK else len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + RUN])) for i in range(0, len(levels[-1]), RUN)])
    return levels


def block_head(block: pd.DataFrame) -> pd.DataFrame:
    size = int(block["size"].iloc[0])
    head = block_levels(list(block.sort_values("at")["leaf"]), size)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["block"].iloc[:1], "size": -(-size // BLOCK), "node": head})


def climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The root of each tree over ``nodes`` (tree, at, size, node), and each node's runs on the way up.

    The second table has, for every node (``block``) and level, the run that its
    ancestor lies in and the ancestor's place in it.
    """
    widest = nodes.agg(F.max("size")).first()[0] or 0
    bottom, level, outer = nodes.select("tree", F.col("at").alias("block")), 0, nodes.sparkSession.createDataFrame([], OUTER)
    while widest > 1:
        level, widest = level + 1, -(-widest // RUN)
        runs = nodes.filter("size > 1").groupBy("tree", F.shiftright("at", RUN_BITS).alias("at"), F.ceil(F.col("size") / RUN).alias("size"))
        runs = written(runs.agg(F.sort_array(F.collect_list(F.struct("at", "node"))).getField("node").alias("nodes")), "runs")
        above = bottom.withColumn("at", F.shiftright("block", RUN_BITS * level)).join(runs, ["tree", "at"])
        place = F.shiftright("block", RUN_BITS * (level - 1)) % RUN
        outer = outer.unionByName(above.select("tree", "block", F.lit(level).alias("level"), place.alias("place"), "nodes"))
        raised = runs.select("tree", "at", "size", F.sha2(F.array_join("nodes", ""), 256).alias("node"))
        nodes = raised.unionByName(nodes.filter("size = 1"))
    return nodes.select("tree", "node"), outer


def block_proofs(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finish one superblock: subroot, root, every row's proof and the root that its received version leads to."""
    leaves, outer = leaves.sort_values("at"), outer.sort_values("level")
    sides = lambda nodes, i: ("".join(nodes[:i]), "".join(nodes[i + 1 :]))
    levels = block_levels(list(leaves["leaf"]), int(leaves["size"].iloc[0]))
    inner = [[sides(nodes[i : i + RUN], j) for i in range(0, len(nodes), RUN) for j in range(len(nodes[i : i + RUN]))] for nodes in levels[:-1]]
    beyond = [sides(list(nodes), place) for nodes, place in zip(outer["nodes"], outer["place"])]
    far = "".join(left + right for left, right in beyond)
    subroot = root = levels[-1][0]
    for level, (left, right) in zip(outer["level"], beyond):
        root = digest(left + root + right)
        subroot = root if level < ABOVE_GROUPS else subroot
    proofs, folded = [], []
    for i, node in enumerate(leaves["received"]):
        path = [level[i >> RUN_BITS * depth] for depth, level in enumerate(inner)]
        proofs.append(digest("".join(left + right for left, right in path) + far))
        for left, right in path + beyond:
            node = digest(left + node + right)
        folded.append(node)
    return leaves[["id", "leaf"]].assign(subroot=subroot, root=root, proof_sha256=proofs, folded_root=folded)


def row_proofs(rows: DataFrame, fields: list[str], received: list[str] | None = None, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Manifest of ``rows`` and a check of every row as it was received.

    A leaf is :func:`row_digest` of ``fields``; ``received`` names the columns that
    hold the same fields as they arrived, by default ``fields`` themselves.  Returns
    one row per input row: the id, ``leaf``, ``subroot`` (of the row's group), ``root``,
    ``proof_sha256`` (of the digests beside the row's path, from the leaf up),
    ``folded_root`` (where the received row and the proof lead) and ``verified``.
    Null ids and groups come first; rows with equal ids are ordered by their digests.
    An empty table has no rows and no root.
    """
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest(*fields).alias("leaf"), row_digest(*(received or fields)).alias("received"))
    leaves = written(leaves, "leaves").withColumn("copy", F.monotonically_increasing_id())
    leaves = written(numbered(leaves, "group", "id", "leaf", "received", "copy").drop("group", "copy").withColumn("block", F.shiftright("at", RUN_BITS * BLOCK_LEVELS)), "placed-leaves")
    heads = leaves.select("tree", "block", "at", "size", "leaf").groupBy("tree", "block").applyInPandas(block_head, "tree long, at long, size long, node string")
    heads = written(heads, "heads")
    subroots, outer = climb(heads)
    groups = written(numbered(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "node"), "all", "group"), "groups")
    _, above = climb(groups.select("tree", "at", "size", "node"))
    above = above.join(groups.select("group", F.col("at").alias("block")), "block").select(F.col("group").alias("tree"), (F.col("level") + ABOVE_GROUPS).alias("level"), "place", "nodes")
    outer = outer.unionByName(heads.select("tree", F.col("at").alias("block")).join(above, "tree"))
    kind = rows.schema[id_col].dataType.simpleString()
    proofs = (
        leaves.groupBy("tree", "block")
        .cogroup(outer.groupBy("tree", "block"))
        .applyInPandas(block_proofs, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    )
    return proofs.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))
