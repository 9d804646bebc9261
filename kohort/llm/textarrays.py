"""NumPy views of Arrow text columns: bytes, word digests and sliding windows.

Tasks work on slices of a few megabytes, so memory does not depend on how many
documents a partition holds, only on its longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
FACTOR = 0x9E3779B97F4A7C55
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the start of each row in them; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each is at most about ``size`` bytes or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


class Rolling:
    """Digests of any ranges of one sequence of 64-bit codes, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        cls = Rolling
        if len(cls.powers) <= len(codes):
            for name, factor in (("powers", FACTOR), ("inverses", pow(FACTOR, -1, 1 << 64))):
                steps = np.full(max(SLICE_BYTES, len(codes)) + 1, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * cls.powers[: len(codes)], out=self.sums[1:])

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * Rolling.inverses[starts])

    def grams(self, size: int) -> np.ndarray:
        """Digest of the ``size`` codes from every position."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * Rolling.inverses[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_table(pattern_bytes: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    table[128:] = True
    return table


ALPHANUMERIC = word_table(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def word_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digest of every word, letters A-Z lower-cased, and the first word of each row.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII.
    """
    starts, ends = word_spans(data, offsets)
    return Rolling(LOWER_CODES[data]).digests(starts, ends), np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    inside = table[data]
    rows = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[rows] = inside[rows]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    finishes[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def word_grams(words: np.ndarray, size: int) -> np.ndarray:
    """Digest of the ``size`` words from every word on; rows are not told apart."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(FACTOR) + words[i : i + n]
    return mixed(total)


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """Row number of every word, from the first word of each row."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def sliding(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of the ``width`` values from every position."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        values = combine(values[:-size], values[size:])
        size *= 2
    return combine(values[:n], values[width - size : width - size + n])


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first minimum among the ``width`` values from every position."""
    n, size, at = len(values) - width + 1, 1, np.arange(len(values))
    if n <= 0:
        return at[:0]

    def lower(shift: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        left, right = values[:count], values[shift : shift + count]
        take = right < left
        return np.where(take, right, left), np.where(take, at[shift : shift + count], at[:count])

    while size * 2 <= width:
        values, at = lower(size, len(values) - size)
        size *= 2
    return lower(width - size, n)[1]
