"""Join documents whose sets of word shingles are similar, through a MinHash LSH forest.

Every distinct shingle set gets a signature, read as ``TREES`` labels of
``DEPTH`` minima each.  Sorted labels are a prefix tree: two similar sets share
long prefixes in some tree.  Sets are matched at one fixed depth, the longest prefix
at which sets at the threshold meet in some tree with the target recall; longer
prefixes only thin out the comparisons in large subtrees.  Subtrees that stay small are compared in full; in larger ones
every set is compared with the subtree's first and last member at each depth,
which links a group of copies without listing its pairs.  Candidates are verified
on the exact sets, and links are joined to classes.  In large subtrees that still
hold several classes, the sets outside the largest class are then compared with
all members, so no class stays apart from one that it has a link to.  Links are
counted last, over all pairs within each class and in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kohort.llm.tables import keyed, spread_join, written
from kohort.llm.textarrays import mixed, slices, text_bytes, word_digests, word_grams

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.995
SMALL = 12
CELL_SETS = 1024
CELL_SHINGLES = 500_000
SEEDS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def least_depth(similarity: float, recall: float) -> int:
    """Longest prefix at which sets of ``similarity`` meet in some tree with probability ``recall``."""
    depths = [d for d in range(1, DEPTH + 1) if 1 - (1 - similarity**d) ** TREES >= recall]
    return max(depths, default=1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle digests of every text; fewer words than a shingle are one shingle."""
    words, firsts = word_digests(*text_bytes(column))
    grams = word_grams(words, size)
    for start, end in zip(firsts[:-1], firsts[1:]):
        yield np.unique(grams[start : end - size + 1] if end - start >= size else word_grams(words[start:end], end - start) if end > start else words[:0])


def signature(values: np.ndarray) -> np.ndarray:
    """Minimum of every hash function over a set, 32 bits each."""
    least = np.full(len(SEEDS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for i in range(0, len(values), 2048):
        part = values[i : i + 2048, None] * SEEDS[None, :]
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(0) if len(part) else least, out=least)
    return (mixed(least) >> np.uint64(32)).astype("<u4")


def set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document the size of its set, two digests of it and its signature."""
    for batch in slices(batches, "text"):
        sizes, one, two, signs = [], [], [], []
        for values in shingle_sets(batch.column("text"), size):
            sizes.append(len(values))
            one.append(int(values.sum(dtype=np.uint64).view(np.int64)))
            two.append(int(np.bitwise_xor.reduce(mixed(values)).view(np.int64)) if len(values) else 0)
            signs.append(signature(values).tobytes() if len(values) else None)
        columns = [batch.column("document"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(signs, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["document", "n", "one", "two", "sign"])


def prefixes(batches: Iterator[pa.RecordBatch], depths: list[int]) -> Iterator[pa.RecordBatch]:
    """One row for each tree and depth: a digest of the prefix."""
    for batch in batches:
        signs = np.frombuffer(b"".join(batch.column("sign").to_pylist()), "<u4").reshape(-1, TREES, DEPTH).astype(np.uint64)
        node, out = batch.column("node").to_numpy(), []
        for depth in depths:
            value = np.broadcast_to(np.arange(TREES, dtype=np.uint64) + np.uint64(depth << 8), signs.shape[:2])
            for i in range(depth):
                value = mixed(value * np.uint64(31) + signs[:, :, i])
            out.append(value)
        keys = np.stack(out, 2).reshape(-1)
        columns = [np.repeat(node, TREES * len(depths)), keys.view(np.int64), np.tile(np.array(depths, np.int32), len(node) * TREES)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "prefix", "depth"])


def candidates(sets: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes, smaller first, that share a prefix in the forest, and the members of its large subtrees."""
    least = least_depth(similarity, recall)
    spread = lambda rows, depths: rows.select("node", "sign").mapInArrow(lambda b: prefixes(b, depths), "node long, prefix long, depth int")
    subtrees = lambda rows: rows.groupBy("prefix").agg(F.count("*").alias("size"), F.min("node").alias("first"), F.max("node").alias("last")).filter("size > 1")
    rows = spread(sets, [least])
    shared = written(spread_join(rows, subtrees(rows), ["prefix"]), "subtrees")
    small = shared.filter(F.col("size") <= SMALL).groupBy("prefix").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = small.select(F.explode("nodes").alias("a"), "nodes").select("a", F.explode(F.filter("nodes", lambda x: x > F.col("a"))).alias("b"))
    large = shared.filter(F.col("size") > SMALL)
    deeper = spread(sets.join(large.select("node").distinct(), "node", "left_semi"), list(range(least + 1, DEPTH + 1)))
    ends = large.select("node", "first", "last").unionByName(spread_join(deeper, subtrees(deeper), ["prefix"]).select("node", "first", "last"))
    ends = ends.select("node", F.explode(F.array("first", "last")).alias("other")).filter("node != other")
    pairs = pairs.unionByName(ends.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))).distinct()
    return pairs, large.select("prefix", "node")


def shingle_table(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The exact shingle set, as sorted digests, of each of ``nodes``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [v.tobytes() for v in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(rows, pa.binary())], ["node", "shingles"])

    return written(texts.join(nodes.distinct(), "node").select("node", "text").mapInArrow(digests, "node long, shingles binary"), "shingles")


def shared_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``one`` with every set of ``two``.

    If both are the same list, the sizes of sets with themselves are left out.
    """
    if one is two:
        values, times = np.unique(np.concatenate(one), return_counts=True)
        common = values[times > 1]
    else:
        common = np.intersect1d(np.concatenate(one), np.concatenate(two))
    counts = np.zeros((len(one), len(two)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(v) for v in sets])
        found = np.isin(values, common)
        at = np.searchsorted(common, values[found])
        order = np.argsort(at, kind="stable")
        return at[order], owner[found][order]

    sides = [(*places(sets), len(sets)) for sets in (one, two)]
    for start in range(0, len(common), CELL_SETS):
        parts = []
        for at, owner, n in sides:
            low, high = np.searchsorted(at, [start, start + CELL_SETS])
            part = np.zeros((n, CELL_SETS), np.float32)
            part[owner[low:high], at[low:high] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def blocks(sets: Column, shingles: Column) -> Column:
    """Number of blocks into which so many sets with so many shingles are dealt."""
    return F.ceil(F.greatest(sets / CELL_SETS, shingles / CELL_SHINGLES))


def links_between_classes(members: DataFrame, classes: DataFrame, nodes: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links that join different classes within the large subtrees, on the exact sets.

    Sets outside the largest class of a subtree are compared with all its members,
    in cells of bounded size.  Each gives one link to every class it belongs to.
    """
    rows = members.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")).join(nodes.select("node", "n"), "node")
    sizes = rows.groupBy("prefix", "root").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    subtrees = sizes.groupBy("prefix").agg(F.max(F.struct("sets", "shingles", "root")).alias("main"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
    subtrees = subtrees.filter("sets > main.sets").select(
        "prefix", F.col("main.root").alias("main"), blocks(F.col("sets"), F.col("shingles")).alias("columns"),
        blocks(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("rows"),
    )
    rows = written(spread_join(rows.select("prefix", "node", "root"), subtrees, ["prefix"]), "open-subtrees")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    few = rows.filter("root != main").withColumn("row", block("rows")).withColumn("column", every("columns")).withColumn("few", F.lit(True))
    whole = rows.withColumn("row", every("rows")).withColumn("column", block("columns")).withColumn("few", F.lit(False))
    cells = few.unionByName(whole).join(shingles, "node")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        one, two = cell[cell["few"]], cell[~cell["few"]]
        if one.empty or two.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = ([np.frombuffer(v, np.uint64) for v in side["shingles"]] for side in (one, two))
        both = shared_counts(a, b).astype(float)
        union = np.array([len(v) for v in a])[:, None] + np.array([len(v) for v in b]) - both
        x, y = np.nonzero((both >= similarity * union) & (one["root"].to_numpy()[:, None] != two["root"].to_numpy()))
        found = pd.DataFrame({"x": one["node"].to_numpy()[x], "y": two["node"].to_numpy()[y], "root": two["root"].to_numpy()[y]}).drop_duplicates(["x", "root"])
        return pd.DataFrame({"a": found[["x", "y"]].min(axis=1), "b": found[["x", "y"]].max(axis=1)})

    found = cells.select("prefix", "row", "column", "few", "node", "root", "shingles").groupBy("prefix", "row", "column").applyInPandas(compare, "a long, b long")
    return written(found.distinct(), "links")


def link_counts(classes: DataFrame, nodes: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Number of similar sets of every node in a class; as links join classes, all of them are in its own.

    The members of a class are dealt into blocks, and each two blocks are compared
    in a cell that returns one count for each set, not the pairs.
    """
    rows = nodes.select("node", "n").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = rows.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).filter("sets > 1")
    sizes = sizes.select("root", "sets", blocks(F.col("sets"), F.col("shingles")).alias("blocks"))
    rows = written(spread_join(rows.select("node", "root"), sizes, ["root"]), "class-members")
    dealt = rows.filter("sets > 2").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = dealt.join(shingles, "node").withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        sets, block = [np.frombuffer(v, np.uint64) for v in cell["shingles"]], cell["block"].to_numpy()
        lengths, found, inner = np.array([len(v) for v in sets]), np.zeros(len(sets), np.int64), cell["low"].iloc[0] == cell["high"].iloc[0]
        a, b = (np.flatnonzero(block == cell[side].iloc[0]) for side in ("low", "high"))
        if len(a) and len(b):
            both = shared_counts(sets, sets) if inner else shared_counts([sets[i] for i in a], [sets[i] for i in b])
            similar = (both >= similarity * (lengths[a][:, None] + lengths[b] - both.astype(float))) & (a[:, None] != b)
            found[a] += similar.sum(1)
            found[b] += 0 if inner else similar.sum(0)
        return pd.DataFrame({"node": cell["node"], "n_links": found})

    counted = cells.select("root", "low", "high", "block", "node", "shingles").groupBy("root", "low", "high").applyInPandas(count, "node long, n_links long")
    counted = counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return rows.filter("sets = 2").select("node", F.lit(1).cast("long").alias("n_links")).unionByName(counted)


def agreeing(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Keep pairs whose signatures agree in at least a share ``least`` of the minima."""

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, TREES * DEPTH) for c in ("sign_a", "sign_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(1) >= least))

    side = lambda c: sets.select(F.col("node").alias(c), F.col("sign").alias(f"sign_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sign_a", "sign_b").mapInArrow(estimated, "a long, b long")


def verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose exact shingle sets have a Jaccard similarity of at least ``similarity``.

    The sets of the first side are sent once to each distinct partner, as digests.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = []
            for one, two in zip(frame["set_a"], frame["set_b"]):
                a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(both >= similarity * (len(a) + len(b) - both))
            yield frame.loc[kept, ["a", "b"]]

    side = lambda c: shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest node of every linked node's component, by alternating star contraction."""
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = spread_join(both, lowest, ["u"]).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = spread_join(large, lowest, ["u"])
        small = stars.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.select("u", F.col("m").alias("v")))
        edges = written(small.filter("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def similar_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Class of near-duplicates of every document.

    Documents with equal shingle sets are one node; verified links join nodes to
    classes.  Returns document (key of id and text), doc_id, ``class_id`` (the
    smallest document id in the class), ``first`` (whether the row is the one to
    keep: smallest id, then smallest hash of the text) and ``n_links``, the number
    of other nodes in the class whose sets are similar to the document's own.  Texts without words are
    classes of their own.  One row per input row.
    """
    keys = keyed(docs, id_col, text_col)
    kind = keys.schema["document"].dataType.simpleString()
    rows = written(keys.select("document", "text").mapInArrow(lambda b: set_rows(b, shingle), f"document {kind}, n long, one long, two long, sign binary"), "sets")
    words = rows.filter("n > 0")
    nodes = words.groupBy("n", "one", "two").agg(F.min("document").alias("document"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    sets = nodes.select("document", "node").join(words.select("document", "sign").dropDuplicates(["document"]), "document")
    signs = written(sets.select("node", "sign"), "signatures")
    pairs, members = candidates(signs, similarity, recall)
    texts = keys.select("document", "text").join(nodes.select("document", "node"), "document").dropDuplicates(["node"])
    pairs = written(agreeing(pairs, signs, similarity - 0.16), "pairs")
    shingles = shingle_table(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(members.select("node")), shingle)
    classes = components(verified(pairs, shingles, similarity))
    more = links_between_classes(members, classes, nodes, shingles, similarity)
    classes = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    counts = link_counts(classes, nodes, shingles, similarity)
    roots = nodes.join(classes, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = roots.groupBy("root").agg(F.min("document").alias("head"))
    classes = spread_join(roots, heads, ["root"]).select("n", "one", "two", "head", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    full = spread_join(words.select("document", "n", "one", "two"), classes, ["n", "one", "two"]).select("document", "head", "n_links")
    empty = rows.filter("n = 0").select("document", F.col("document").alias("head"), F.lit(0).cast("long").alias("n_links"))
    return full.unionByName(empty).select(
        "document", F.col("document.id").alias("doc_id"), F.col("head.id").alias("class_id"), (F.col("document") == F.col("head")).alias("first"), "n_links"
    )
