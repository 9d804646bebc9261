"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Two fingerprints at most ``distance`` bits apart meet halfway: some value differs
from each of them in at most half as many bits.  So every distinct fingerprint
stands for all its variants within half the distance, and those with a variant in
common are linked.

Variants are shuffled by their leading bits.  A fingerprint is sent once to each
cell that one of its variants lies in, and the other bits are varied there, so
what moves is a small part of the variants.  Cells with too many variants, as
large groups of near copies fill them, are divided by further bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kohort.llm.near_duplicates import components
from kohort.llm.tables import spread_join, written
from kohort.llm.textarrays import slices

SHINGLE = 4
SEED = 42
BITS = 64
DISTANCE = 4
CELL_VARIANTS = 2_000_000
MORE_BITS = 4


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Majority of every bit over the hashes of a text's word shingles; 0 without words.

    Words end at white space and A-Z count as lower case.  A text of fewer words than
    a shingle is one shingle, and repeated shingles count each time.
    """
    words = text.encode().lower().split() if text else []
    size = min(size, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(size)))], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE) -> DataFrame:
    """``fingerprint`` of every text, as a signed 64-bit number, beside its id."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = [fingerprint(text, size) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(rows, f"id {kind}, fingerprint long")


def flips(first: int, bits: int, most: int) -> list[np.ndarray]:
    """For each number of flipped bits up to ``most``, the masks over ``bits`` bits behind the ``first`` leading ones."""
    places = range(BITS - first - bits, BITS - first)
    return [np.array([sum(1 << p for p in chosen) for chosen in combinations(places, n)], np.uint64) for n in range(most + 1)]


def divided(rows: DataFrame, first: int, bits: int, half: int) -> DataFrame:
    """Fix ``bits`` more leading bits of the variants: one row for each way to spend flips on them."""
    masks = [F.struct(F.lit(int(m)).alias("mask"), F.lit(n).alias("n")) for n, some in enumerate(flips(first, bits, half)) for m in some.view(np.int64)]
    ways = rows.withColumn("way", F.explode(F.array(*masks))).filter("way.n <= left")
    return ways.select(
        "fingerprint", F.col("value").bitwiseXOR(F.col("way.mask")).alias("value"), (F.col("left") - F.col("way.n")).alias("left")
    ).withColumns({"depth": F.lit(first + bits), "cell": F.shiftrightunsigned("value", BITS - first - bits)})


def variants_left(depth: int, half: int) -> Column:
    """Number of variants that a row still stands for in its cell."""
    sizes = np.cumsum([len(masks) for masks in flips(depth, BITS - depth, half)])
    return F.element_at(F.array(*[F.lit(int(n)) for n in sizes]), F.col("left") + 1).cast("long")


def cells(values: DataFrame, half: int, limit: int) -> DataFrame:
    """Fingerprints dealt to the cells of their variants, none with more than ``limit`` variants unless all bits are fixed."""
    ball = sum(len(masks) for masks in flips(0, BITS, half))
    depth, bits = 0, max(1, (4 * ball * values.count() // limit).bit_length())
    rows, ready = values.select("fingerprint", F.col("fingerprint").alias("value"), F.lit(half).alias("left")), None
    while True:
        rows, depth = divided(rows, depth, bits, half), depth + bits
        loads = rows.groupBy("cell").agg(F.sum(variants_left(depth, half)).alias("variants"))
        rows = written(spread_join(rows, loads, ["cell"]), "cells")
        small = rows if depth == BITS else rows.filter(F.col("variants") <= limit)
        ready = small if ready is None else ready.unionByName(small)
        rows, bits = rows.filter(F.col("variants") > limit), min(MORE_BITS, BITS - depth)
        if not bits or rows.isEmpty():
            return ready


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest number that each of ``n`` numbers is joined to by the links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def cell_links(cell: pd.DataFrame, half: int) -> pd.DataFrame:
    """Links that join all fingerprints of a cell that have variants in common.

    Values that share a variant are at most twice ``half`` bits apart, so each needs
    a link to the first of them only.
    """
    value, left, own = cell["value"].to_numpy().view(np.uint64), cell["left"].to_numpy(), cell["fingerprint"].to_numpy()
    depth = int(cell["depth"].iloc[0])
    masks = flips(depth, BITS - depth, half)
    able = [np.flatnonzero(left >= n) for n in range(half + 1)]
    variants = np.concatenate([(value[rows][:, None] ^ some).ravel() for rows, some in zip(able, masks)])
    owners = np.concatenate([np.repeat(rows, len(some)) for rows, some in zip(able, masks)])
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    new = np.concatenate([[True], variants[1:] != variants[:-1]])
    firsts = owners[np.flatnonzero(new)[np.cumsum(new) - 1]]
    a, b = np.unique(np.stack([owners[~new], firsts[~new]]), axis=1)
    near = np.bitwise_count((own[a] ^ own[b]).view(np.uint64)) <= 2 * half
    root = lowest_linked(len(own), a[near], b[near])
    joined = np.flatnonzero(root != np.arange(len(own)))
    return pd.DataFrame({"a": own[joined], "b": own[root[joined]]})


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE, limit: int = CELL_VARIANTS) -> DataFrame:
    """Fingerprint of every document and the smallest id among all that links lead to.

    Fingerprints are linked at ``distance`` or fewer differing bits, an even number.
    Equal fingerprints are one value, so copies cost nothing; documents without words
    have fingerprint 0 and are linked like others.  Null ids never stand for a group that
    has another id.  Returns the id, ``fingerprint`` (signed) and ``component_id``, one row
    per input row.
    """
    half = distance // 2
    rows = written(fingerprints(docs, id_col, text_col), "fingerprints")
    values = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    dealt = cells(values, half, limit).select("depth", "cell", "fingerprint", "value", "left")
    links = dealt.groupBy("depth", "cell").applyInPandas(lambda cell: cell_links(cell, half), "a long, b long")
    groups = values.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("root", F.coalesce("root", "fingerprint"))
    heads = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    found = spread_join(rows, spread_join(groups.select("fingerprint", "root"), heads, ["root"]).drop("root"), ["fingerprint"])
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")
