"""Remove every byte inside a long string that also starts earlier in the corpus.

A byte goes exactly if a suffix around it has a longest previous factor of
``LENGTH`` bytes or more.  An array of all suffixes would tell, but to sort them
moves each byte a hundred times.  Only one question has to be answered: does an equal
window of ``LENGTH`` bytes start at a smaller position?  So no suffixes are sorted;
windows are brought together by digests, in ever finer groups:

1. Every window is named by its smallest gram digest, and runs of windows named by
   the same gram are segments.  Equal windows have the same name.  A segment that is
   equal to an earlier one is removed as a whole; one whose name nobody else has is kept.
2. The windows of what is left, the edges of shared passages and of short common
   phrases, are named again by longer grams, which fewer unequal windows share.
3. The windows that are left then are named by all their bytes, and all but the
   smallest position of each name are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.llm.tables import keyed, written
from kohort.llm.textarrays import BYTE_CODES, Rolling, first_least, mixed, slices, text_bytes

LENGTH = 100
GRAMS = (24, 64, 90)
COPY, OPEN = 1, 2


def settled(names: np.ndarray, digests: np.ndarray, rank: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decide within one slice what can be, so that a frequent name leaves it only once.

    Returns the kind of each segment so far, and its name, replaced by a value of
    its own where nothing more has to be found out.
    """
    order = np.lexsort((starts, rank, digests, names))
    n, d = names[order], digests[order]
    again = np.zeros(len(n), bool)
    again[1:] = n[1:] == n[:-1]
    fresh = np.ones(len(n), bool)
    fresh[1:] = ~again[1:] | (d[1:] != d[:-1])
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(n)), 0))]
    copy = (rank[order] != rank[first]) | (starts[order] != starts[first])
    group = np.cumsum(~again) - 1
    other = np.bincount(group, again & fresh) > 0 if len(n) else np.zeros(0, bool)
    kind = np.where(copy, COPY, np.where(again | other[group], OPEN, 0))
    own = mixed(n ^ mixed((rank[order].astype(np.uint64) << np.uint64(40)) + starts[order].astype(np.uint64)))
    kinds, keys = np.empty(len(n), np.int32), np.empty(len(n), np.uint64)
    kinds[order], keys[order] = kind, np.where(again, own, n)
    return kinds, keys


def document_rank(batch: pa.RecordBatch) -> np.ndarray:
    """Rank of every row by id, then hash; equal rows share one."""
    rows = pa.table(dict(zip(("id", "hash"), batch.column("document").flatten())))
    at = pc.sort_indices(rows, [("id", "ascending"), ("hash", "ascending")], null_placement="at_start").to_numpy()
    ordered = rows.take(pa.array(at))
    new = np.ones(len(at), bool)
    same = [pc.equal(pc.fill_null(c, 0), pc.fill_null(c, 0).take(pa.array(np.maximum(np.arange(len(at)) - 1, 0)))) for c in ordered.columns]
    new[1:] = ~pc.and_(*same).to_numpy()[1:]
    rank = np.empty(len(at), np.int64)
    rank[at] = np.cumsum(new)
    return rank


def emitted(batch: pa.RecordBatch, row: np.ndarray, starts: np.ndarray, counts: np.ndarray, names: np.ndarray, digests: np.ndarray) -> pa.RecordBatch:
    """Rows as narrow as can be, as all of them are shuffled: start, count and kind share a number."""
    kinds, keys = settled(names, digests, document_rank(batch)[row], starts)
    ids, hashes = (c.take(pa.array(row)) for c in batch.column("document").flatten())
    run = starts << 32 | counts << 2 | kinds
    return pa.RecordBatch.from_arrays([ids, hashes, *(pa.array(c) for c in (keys.view(np.int64), digests.view(np.int64), run))], ["id", "hash", "name", "digest", "run"])


def run_arrays(runs: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and behind-last window of all runs of a slice, as places in its bytes."""
    row = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
    run = runs.flatten()
    first = run.field("start").to_numpy() + offsets[row]
    return first, first + run.field("count").to_numpy()


def segments(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with their smallest gram at one place: first start, number of windows, name and digest of their bytes.

    With a column of runs only their windows count.  A gram as long as a window
    makes every window a run.
    """
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        sums = Rolling(BYTE_CODES[data])
        grams = sums.grams(gram)
        lowest = first_least(grams, length - gram + 1)
        inside = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)] - np.arange(len(lowest)) >= length
        if "runs" in batch.schema.names:
            depth = np.zeros(len(data) + 1, np.int32)
            first, behind = run_arrays(batch.column("runs"), offsets)
            np.add.at(depth, first, 1)
            np.add.at(depth, behind, -1)
            inside &= np.cumsum(depth)[: len(lowest)] > 0
        change = np.ones(len(lowest) + 1, bool)
        change[1:-1] = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])
        cuts = np.flatnonzero(change)
        starts, counts = cuts[:-1], np.diff(cuts)
        starts, counts = starts[inside[starts]], counts[inside[starts]]
        row = np.searchsorted(offsets, starts, "right") - 1
        yield emitted(batch, row, starts - offsets[row], counts, grams[lowest[starts]], sums.digests(starts, starts + counts + length - 1))


def with_earlier(rows: DataFrame) -> DataFrame:
    """Settle the kinds over the whole corpus: a copy has an equal one before it, an open row only the same name."""
    order = Window.partitionBy("name").orderBy("digest", "id", "hash", "run")
    start, known = F.shiftright("run", 32).cast("int"), F.col("run").bitwiseAND(3).cast("int")
    place = F.struct("id", "hash", start.alias("start"))
    first = F.first(place).over(Window.partitionBy("name", "digest").orderBy("id", "hash", "run"))
    shared = F.lag("digest").over(order).isNotNull() | F.lead("digest").over(order).isNotNull()
    kind = F.when((known == COPY) | (place > first), COPY).when(shared, OPEN).otherwise(known)
    count = F.shiftright(F.col("run").bitwiseAND((1 << 32) - 1), 2).cast("int")
    out = rows.select(F.struct("id", "hash").alias("document"), F.struct(start.alias("start"), count.alias("count"), kind.alias("kind")).alias("run"))
    return out.filter("run.kind > 0")


def cut_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        kept, spans = [], []
        for i, runs in enumerate(batch.column("runs")):
            own = data[offsets[i] : offsets[i + 1]]
            if not runs.is_valid or not len(runs):
                kept.append(own.tobytes())
                spans.append([])
                continue
            start = runs.values.field("start").to_numpy().astype(np.int64)
            depth = np.zeros(len(own) + 1, np.int32)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + runs.values.field("count").to_numpy() + length - 1, -1)
            covered = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            kept.append(own[~covered].tobytes())
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document").field("id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "n_bytes", "kept", "spans"]
        )


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """What is left of every document's UTF-8 bytes, and the removed spans.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in
    a document with a smaller id, or earlier in the same one.  A null text is
    empty.  Documents with equal ids rank by a hash of the text; rows equal in
    both are one document.  Returns doc_id, n_bytes, ``kept`` (binary; a cut can
    part a character) and ``spans`` (byte ranges), one row per input row.
    """
    texts = keyed(docs, id_col, text_col).select("document", "text")
    id_kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_kind}, hash int, name long, digest long, run long"
    found = written(with_earlier(texts.mapInArrow(lambda b: segments(b, length, grams[0]), schema)), "segments")
    copies = found.filter(F.col("run.kind") == COPY)
    for gram in (*grams[1:], length):
        unsure = found.filter(F.col("run.kind") == OPEN).groupBy("document").agg(F.collect_set("run").alias("runs"))
        found = with_earlier(texts.join(unsure, "document").mapInArrow(lambda b, gram=gram: segments(b, length, gram), schema))
        copies = copies.unionByName(found.filter(F.col("run.kind") == COPY))
    runs = copies.groupBy("document").agg(F.collect_set("run").alias("runs"))
    joined = texts.join(runs, "document", "left")
    return joined.mapInArrow(lambda b: cut_runs(b, length), f"doc_id {id_kind}, n_bytes long, kept binary, spans array<struct<start: bigint, end: bigint>>")
