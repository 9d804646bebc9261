"""Pack tokenised documents into training windows of a fixed capacity.

Every document is tokenised once, closed with a separator id and cut into
pieces: full windows first, then what is left in pieces small enough to balance.
Groups of pieces are spread over windows by Karmarkar-Karp multiway
differencing: the two partial partitions with the largest imbalance are merged,
heavy slots of one onto light slots of the other, until one partition is left.
If a window exceeds the capacity, the group is packed again with one more.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.tables import written

CAPACITY = 1024
GROUP_WINDOWS = 128
FILL = 0.995
PIECE = 256
START = 8
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str):
    """A byte-level encoder from a file of token ranks, with the added tokens of the tokenizer's JSON file beside it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut_points(n: int, capacity: int, piece: int) -> np.ndarray:
    """Starts of the pieces of a document of ``n`` tokens, and ``n`` at the end."""
    full = n // capacity * capacity
    return np.concatenate([np.arange(0, full, capacity), np.arange(full, n, piece), [n]])


def token_pieces(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    separator: int = 0,
    capacity: int = CAPACITY,
    piece: int = PIECE,
    tokens: bool = False,
) -> DataFrame:
    """Pieces of every document: id, start, length, CRC-32 of the ids, the document's tokens.

    ``ranks_path`` and the JSON file of the same name must exist on every executor.
    An added token in a text, such as an end mark, is one token.  A null text is an empty one,
    which leaves the separator alone; repeated rows are documents of their own.
    With ``tokens`` the ids themselves come along as an array column.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, starts, lengths, checks, totals, ids = [], [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    encoded = np.array([*encoder.encode(text or "", allowed_special="all"), separator], "<u4")
                    cuts = cut_points(len(encoded), capacity, piece)
                    for start, end in zip(cuts[:-1], cuts[1:]):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(end - start)
                        checks.append(zlib.crc32(encoded[start:end].tobytes()))
                        totals.append(len(encoded))
                        if tokens:
                            ids.append(encoded[start:end].astype(np.int32))
                columns = [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(np.array(x, np.int64)) for x in (starts, lengths, checks, totals))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * tokens, names + ["tokens"] * tokens)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * tokens
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pieces, schema)


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of every item, by largest differencing over ``windows`` slots.

    Items start as partial partitions of ``START`` neighbours in size, one item a
    slot, which saves the merges that would first pair up single items.
    """
    order = np.argsort(-sizes, kind="stable")
    heap = []
    for i in range(0, len(sizes), min(START, windows)):
        items = order[i : i + min(START, windows)]
        sums = np.zeros(windows, np.int64)
        sums[: len(items)] = sizes[items]
        heap.append((int(sums[-1] - sums[0]), i, sums, items, np.arange(len(items))))
    heapq.heapify(heap)
    rank = np.empty(windows, np.int64)
    while len(heap) > 1:
        _, tie, a, a_items, a_slots = heapq.heappop(heap)
        _, _, b, b_items, b_slots = heapq.heappop(heap)
        sums = a + b[::-1]
        by_sum = np.argsort(-sums, kind="stable")
        rank[by_sum] = np.arange(windows)
        slots = rank[np.concatenate([a_slots, windows - 1 - b_slots])]
        sums = sums[by_sum]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), tie, sums, np.concatenate([a_items, b_items]), slots))
    out = np.zeros(len(sizes), np.int64)
    out[heap[0][3]] = heap[0][4]
    return out


def pack_group(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of every item, and the number of windows; no window exceeds ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while (np.bincount(window := balanced(sizes, windows), sizes, windows) > capacity).any():
        windows += 1
    order = np.argsort(window, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.searchsorted(window[order], np.arange(windows))
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = before - before[np.minimum(first, len(sizes) - 1)][window[order]]
    return window, offsets, windows


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_windows: int = GROUP_WINDOWS, fill: float = FILL) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in it to every piece.

    ``pieces`` has doc_id, start and a length of at most ``capacity``; other
    columns pass through.  Full pieces are windows of their own.  The rest is
    dealt by hash to tasks, which pack one group of about ``group_windows``
    windows at a time, so neither memory nor time per piece grows with the table.
    """
    whole = F.col("length") >= capacity
    full = pieces.filter(whole).withColumns({"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")})
    rest = pieces.filter(~whole)
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = int(group_windows * capacity * fill)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total, used = [], 0, 0

        def placed():
            nonlocal used
            group = pa.Table.from_batches(waiting).combine_chunks()
            window, offsets, windows = pack_group(group.column("length").to_numpy(), capacity)
            ids = (group.column("sequence_id").to_numpy() << 33 | used + window) * 2 + 1
            used += windows
            group = group.set_column(group.schema.get_field_index("sequence_id"), "sequence_id", pa.array(ids))
            return group.set_column(group.schema.get_field_index("offset"), "offset", pa.array(offsets)).to_batches()

        for batch in batches:
            sums = np.cumsum(batch.column("length").to_numpy())
            start, base = 0, 0
            while start < batch.num_rows:
                stop = int(np.searchsorted(sums, base + target - total, "right"))
                if stop == batch.num_rows:
                    waiting.append(batch.slice(start))
                    total += int(sums[-1]) - base
                    break
                waiting.append(batch.slice(start, stop - start))
                yield from placed()
                waiting, total, start, base = [], 0, stop, int(sums[stop - 1]) if stop else 0
        if total:
            yield from placed()

    dealt = rest.repartition(tasks, "doc_id", "start").sortWithinPartitions("doc_id", "start", "length")
    dealt = dealt.withColumns({"sequence_id": F.spark_partition_id().cast("long"), "offset": F.lit(0).cast("long")})
    return full.unionByName(dealt.mapInArrow(place, dealt.schema))


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its place in a sequence."""
    return pack(written(token_pieces(docs, ranks_path, id_col, text_col, capacity=capacity), "pieces"), capacity)
