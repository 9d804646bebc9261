"""Find benchmark passages in documents by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` neighbouring word grams the one with the smallest
digest is a fingerprint, in documents and benchmark items alike.  Two texts that
share a whole window therefore share a fingerprint inside it.  Document
fingerprints that some item has are extended to the windows around them, and
these are joined exactly with the items' windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.tables import keyed, spread_join, written
from kohort.llm.textarrays import NEVER, rows_of, slices, sliding, text_bytes, word_digests, word_grams

WINDOW = 10
GRAM = 5
TABLE_BITS = 24


def winnowed(words: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and digests of the fingerprints; ``ends`` has each word's end of text."""
    grams = word_grams(words, gram)
    inside = np.arange(len(grams)) + gram <= ends[: len(grams)]
    grams = np.where(inside, grams, NEVER)
    width = window - gram + 1
    lowest = sliding(np.minimum, grams, width)
    if not len(lowest):
        return np.zeros(0, np.int64), grams[:0]
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero((sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == grams) & inside)
    return chosen, grams[chosen]


def lists(rows: np.ndarray, count: int, *columns: np.ndarray) -> list[pa.Array]:
    """List columns of ``count`` rows from values with their row numbers."""
    order = np.argsort(rows, kind="stable")
    offsets = pa.array(np.searchsorted(rows[order], np.arange(count + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(c[order].astype(np.int64))) for c in columns]


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int, gram: int) -> DataFrame:
    """Per item its fingerprints and all its windows; an item shorter than a window is one window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, firsts = word_digests(*text_bytes(batch.column("text")))
            row, ends = rows_of(firsts), np.repeat(firsts[1:], np.diff(firsts))
            at, prints = winnowed(words, ends, window, gram)
            full = np.flatnonzero(np.arange(len(words)) + window <= ends)
            found = [(row[full], np.full(len(full), window), word_grams(words, window)[full])]
            marks = [(row[at], prints)]
            for size in range(1, window):
                short = firsts[:-1][np.diff(firsts) == size]
                found.append((row[short], np.full(len(short), size), word_grams(words, size)[short]))
                marks.append((row[short], found[-1][2]))
            rows, sizes, digests = (np.concatenate(x) for x in zip(*found))
            marked, prints = (np.concatenate(x) for x in zip(*marks))
            columns = lists(marked, batch.num_rows, prints) + lists(rows, batch.num_rows, sizes, digests)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *columns], ["item_id", "prints", "sizes", "digests"])

    chosen = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(windows, "item_id string, prints array<long>, sizes array<long>, digests array<long>")


def print_table(items: DataFrame, bits: int) -> np.ndarray:
    """Which values the leading ``bits`` of the items' fingerprints take: at most ``2**bits`` bits, however many items."""
    cells = (
        items.select(F.explode("prints").alias("print"))
        .select(F.shiftrightunsigned("print", 64 - bits).alias("lead"))
        .groupBy(F.shiftright("lead", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(lead & 63 as int)))").alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
) -> DataFrame:
    """Per document: ``n_words``, the words inside benchmark windows, and the items they come from.

    Returns document (key of id and text), doc_id, n_words, n_hit, ``spans`` (start and end words of merged
    hits) and ``item_ids`` (text, sorted).  One row per input row, repeated rows
    included.  Null and empty texts have no words, so neither hits nor items.
    Items that share an id count once; hits of an item without id count, but it
    is not listed.
    """
    items = written(item_windows(items, item_id_col, item_text_col, window, gram), "benchmark")
    sizes = [r[0] for r in items.select(F.explode("sizes")).distinct().collect() if r[0] < window]
    table = print_table(items, TABLE_BITS)

    def known(prints: np.ndarray) -> np.ndarray:
        lead = prints >> np.uint64(64 - TABLE_BITS)
        return (table[lead >> np.uint64(6)] >> (lead & np.uint64(63))) & np.uint64(1) == 1

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, firsts = word_digests(*text_bytes(batch.column("text")))
            row, ends = rows_of(firsts), np.repeat(firsts[1:], np.diff(firsts))
            at, prints = winnowed(words, ends, window, gram)
            at = at[known(prints)]
            around = np.zeros(len(words) + 1, np.int64)
            np.add.at(around, np.maximum(at - (window - gram), firsts[row[at]]), 1)
            np.add.at(around, at + 1, -1)
            full = np.flatnonzero((np.cumsum(around[:-1]) > 0) & (np.arange(len(words)) + window <= ends))
            found = [(full, np.full(len(full), window), word_grams(words, window)[full])]
            for size in sizes:
                grams = word_grams(words, size)
                short = np.flatnonzero(known(grams) & (np.arange(len(grams)) + size <= ends[: len(grams)]))
                found.append((short, np.full(len(short), size), grams[short]))
            starts, lengths, digests = (np.concatenate(x) for x in zip(*found))
            columns = lists(row[starts], batch.num_rows, starts - firsts[row[starts]], lengths, digests)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(np.diff(firsts)), *columns], ["document", "n_words", "starts", "sizes", "digests"]
            )

    keys = keyed(docs, id_col, text_col).select("document", "text")
    found = keys.mapInArrow(
        candidates, f"document {keys.schema['document'].dataType.simpleString()}, n_words long, starts array<long>, sizes array<long>, digests array<long>"
    )
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    spots = found.select("row", F.explode(F.arrays_zip("starts", "sizes", "digests")).alias("w")).select("row", "w.starts", "w.sizes", "w.digests")
    owners = (
        items.select("item_id", F.explode(F.arrays_zip("sizes", "digests")).alias("w"))
        .groupBy("w.sizes", "w.digests")
        .agg(F.collect_set("item_id").alias("owners"))
    )
    hits = (
        spread_join(spots, owners, ["sizes", "digests"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct(F.col("starts").alias("start"), (F.col("starts") + F.col("sizes")).alias("end")))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("item_ids"),
        )
        .withColumn("spans", merged_spans("spans"))
    )
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")
    return found.select("row", "document", "n_words").join(hits, "row", "left").select(
        "document",
        F.col("document.id").alias("doc_id"),
        "n_words",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", none).alias("spans"),
        F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
    )


def merged_spans(spans: str):
    """Cut each of the sorted spans to what lies behind the ones before, and drop what is empty then.

    Spans are at most one window long and sorted, so only the furthest end counts.
    """
    zero = F.expr("named_struct('end', 0L, 'out', cast(array() as array<struct<start: bigint, end: bigint>>))")
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        F.when(s["end"] > a["end"], F.concat(a["out"], F.array(F.struct(F.greatest(s["start"], a["end"]).alias("start"), s["end"].alias("end")))))
        .otherwise(a["out"])
        .alias("out"),
    )
    return F.aggregate(F.col(spans), zero, step, lambda a: a["out"])
