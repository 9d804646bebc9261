"""Remove passages that an earlier document or line already has.

Lines are cut into phrases, which end at the line's end and behind marked words, a
fixed third of the vocabulary, so equal passages have equal phrases wherever they
begin.  A run is the fewest phrases from one on that have enough words.  Runs are
compared by a digest of their words, so case, spacing and punctuation do not
matter, and of equal runs the one in the lowest-ranked document (by id), and there
the first, stays.  Whole lines that repeat go whole; of a passage that begins inside
a line, a few words may stay at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.tables import keyed, written
from kohort.llm.textarrays import LOWER_CODES, Rolling, slices, text_bytes, word_spans

LEAST_WORDS = 20
PHRASE_WORDS = 3
SPANS = "array<struct<start: bigint, end: bigint>>"
REPEAT, FIRST, LAST = 0, 1, 2


def phrase_runs(cuts: np.ndarray, lines: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run, and the word behind its last.

    ``cuts`` are the words that begin phrases, ``lines`` and ``texts`` those of them that
    begin lines and texts; each ends with the number of words.  One run begins at every
    phrase and one ends at every line's end, so whole lines are covered to both ends.
    """
    starts, ends = cuts[:-1], lines[1:]
    behind, before = np.searchsorted(cuts, starts + least), np.searchsorted(cuts, ends - least, "right") - 1
    ahead = behind < len(cuts)
    ahead[ahead] = cuts[behind[ahead]] <= texts[np.searchsorted(texts, starts[ahead], "right")]
    back = (before >= 0) & (cuts[before] >= texts[np.searchsorted(texts, ends) - 1])
    runs = np.stack([np.concatenate([starts[ahead], cuts[before[back]]]), np.concatenate([cuts[behind[ahead]], ends[back]])])
    return tuple(np.unique(runs, axis=1))


def run_digests(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Byte range and digest of every run of phrases with at least ``least`` words."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends = word_spans(data, offsets)
        if not len(starts):
            continue
        words, count = Rolling(LOWER_CODES[data]).digests(starts, ends), [len(starts)]
        breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
        line = np.searchsorted(breaks, starts, "right") - 1
        row = np.searchsorted(offsets, starts, "right") - 1
        new_line, new_text = (np.concatenate([[True], x[1:] != x[:-1]]) for x in (line, row))
        marked = np.concatenate([[True], words[:-1] % np.uint64(PHRASE_WORDS) == 0])
        cuts, lines, texts = (np.concatenate([np.flatnonzero(x), count]) for x in (marked | new_line, new_line, new_text))
        first, last = phrase_runs(cuts, lines, texts, least)
        begin = np.where(new_line[first], breaks[line[first]], starts[first])
        whole = np.append(new_line, True)[last]
        end = np.where(whole, breaks[line[last - 1] + 1], np.append(starts, 0)[last])
        base, digest = offsets[row[first]], Rolling(words).digests(first, last)
        columns = [batch.column("document").take(pa.array(row[first])), pa.array(begin - base, pa.int32()), pa.array(end - base, pa.int32()), pa.array(digest.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["document", "start", "end", "digest"])


def repeats_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs those that follow an equal one, and the first and last run of the partition."""
    before, last = None, None
    for batch in batches:
        if batch.num_rows:
            digest = batch.column("digest").to_numpy()
            again = np.concatenate([[digest[0] == before], digest[1:] == digest[:-1]])
            marks = [(np.flatnonzero(again), REPEAT)] + [(np.array([0]), FIRST)] * (before is None)
            for rows, mark in marks:
                yield batch.take(pa.array(rows)).append_column("mark", pa.array(np.full(len(rows), mark, np.int32)))
            before, last = digest[-1], batch.slice(batch.num_rows - 1)
    if last is not None:
        yield last.append_column("mark", pa.array([LAST], pa.int32()))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """All runs but the first of each digest.

    Runs are sorted by digest and place over the whole cluster, so a passage that very
    many documents share is spread over tasks.  Whether the first run of a partition
    repeats one before it is told by the last runs of the others.
    """
    order = ["digest", "document", "start"]
    ranged = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = runs.schema["document"].dataType.simpleString()
    found = written(ranged.mapInArrow(repeats_in_order, f"document {kind}, start int, end int, digest long, mark int"), "repeated-runs")
    place = F.struct("document", "start")
    ends = found.filter(F.col("mark") == LAST).groupBy("digest").agg(F.min(place).alias("earlier"))
    first = found.filter(F.col("mark") == FIRST).join(ends, "digest").filter(place > F.col("earlier"))
    return found.filter(F.col("mark") == REPEAT).select("document", "start", "end").unionByName(first.select("document", "start", "end"))


def single_lines(data: bytes, runs: list[dict[str, int]]) -> list[dict[str, int]]:
    """What sorted runs, which may overlap, cover of each line."""
    lines, at = [], 0
    for run in runs:
        at = max(at, run["start"])
        while at < run["end"]:
            end = data.find(b"\n", at, run["end"]) + 1 or run["end"]
            if lines and lines[-1]["end"] == at and data[at - 1 : at] != b"\n":
                lines[-1]["end"] = end
            else:
                lines.append({"start": at, "end": end})
            at = end
    return lines


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the lines of ``spans`` from the text, and list them one by one."""
    for batch in slices(batches, "text"):
        texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
        for i, (text, cuts) in enumerate(zip(texts, spans)):
            if cuts:
                data, parts, at = text.encode(), [], 0
                spans[i] = single_lines(data, cuts)
                for cut in spans[i]:
                    parts.append(data[at : cut["start"]])
                    at = cut["end"]
                kept = b"".join([*parts, data[at:]])
                texts[i] = (kept[:-1] if at == len(data) and kept.endswith(b"\n") else kept).decode()
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(spans, batch.schema.field("spans").type))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, spans_col: str = "spans") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the byte ranges removed from the original.

    Passages under ``least_words`` words stay.  The ranges are in ``spans_col``, which
    replaces a column of that name; all others pass through.  A null text stays null;
    rows that are equal in id and text are one document and keep the same passages.
    """
    keys = keyed(docs, id_col, text_col)
    kind = keys.schema["document"].dataType.simpleString()
    runs = keys.select("document", "text").mapInArrow(lambda batches: run_digests(batches, least_words), f"document {kind}, start int, end int, digest long")
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    spans = repeated_runs(runs).groupBy("document").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    whole = docs.select(F.struct(*docs.columns).alias("all"), F.struct(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("hash")).alias("document"))
    cut = whole.join(spans, "document", "left").select(
        F.col("all").dropFields(text_col).alias("all") if len(docs.columns) > 1 else F.lit(None).alias("all"),
        F.col("all").getField(text_col).alias("text"),
        F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"),
    )
    cut = cut.mapInArrow(without_spans, cut.schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col("all").getField(c).alias(c) for c in docs.columns if c != spans_col]
    return cut.select(*kept, F.col("spans").alias(spans_col))
