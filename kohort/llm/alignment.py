"""Align the tokens of two tokenizers over the same texts.

A byte-level BPE (A) and a sentence-piece BPE (B) cut a text at different places.
Where a token of each ends at the same byte, a group of tokens ends: the smallest
stretches that both tokenizers cover with whole tokens.  Groups are found by
pointer jumping: every token points to the farthest-right token that overlaps it,
and doubling the steps brings all tokens of a group to its last one.

Two tokens that end together are linked.  How often the corpus links a pair of ids
tells which tokens translate into each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kohort.llm.packing import load_encoder
from kohort.llm.tables import written
from kohort.llm.textarrays import slices

SLICE_BYTES = 1 << 20
PIECE_BITS = 32
MARKS = pa.array([",", "|", ";", ""])


class Tokenizers:
    """Both tokenizers and the bytes of each of their tokens; strings like end marks are plain text to them."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece

        self.ranks, self.pieces = load_encoder(ranks_path), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.rank_bytes = [self.ranks.decode_single_token_bytes(i) for i in range(self.ranks.n_vocab)]
        names = [(self.pieces.is_byte(i), self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for byte, name in names]
        self.sizes = [np.array([len(b) for b in tokens]) for tokens in (self.rank_bytes, self.piece_bytes)]

    def ids(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of every text by A and B; none where a text is empty or a tokenizer does not give back its bytes."""
        for text, b in zip(texts, self.pieces.encode([text or "" for text in texts], num_threads=1)):
            a = self.ranks.encode_ordinary(f" {text}") if text else []
            data = f" {text}".encode() if text else b""
            same = b"".join([self.rank_bytes[i] for i in a]) == data == b"".join([self.piece_bytes[i] for i in b])
            yield (a, b) if same else ([], [])


def last_of_group(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every token of A and then of B, given by their ends, the number of the B token that ends its group."""
    into = np.searchsorted(a, b)
    steps = np.concatenate([len(a) + np.searchsorted(b, a), np.where(a[into] > b, into, len(a) + np.arange(len(b)))])
    while True:
        further = steps[steps]
        if np.array_equal(further, steps):
            return steps - len(a)
        steps = further


def group_texts(ids: np.ndarray, group: np.ndarray, side: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Per row its groups as ``a1,a2|b1;a3|b2``; ``rows`` has the first token of each row in order of groups."""
    order = np.argsort(group * 2 + side, kind="stable")
    group, side = group[order], side[order]
    marks = np.full(len(ids), 2, np.int8)
    marks[:-1] = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
    marks[rows[1:][np.diff(rows) > 0] - 1] = 3
    parts = pc.binary_join_element_wise(pa.array(ids[order]).cast(pa.string()), MARKS.take(pa.array(marks)), "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(rows, pa.int32()), parts), "")


def aligned_batch(batch: pa.RecordBatch, tokenizers: Tokenizers) -> pa.RecordBatch:
    found = list(tokenizers.ids(batch.column(1).to_pylist()))
    counts = [np.array([len(row[side]) for row in found], np.int64) for side in (0, 1)]
    a, b = (np.array([i for row in found for i in row[side]], np.int64) for side in (0, 1))
    ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(tokenizers.sizes, (a, b)))
    group = last_of_group(ends_a, ends_b) if len(a) else np.zeros(0, np.int64)
    last = np.flatnonzero(group[len(a) :] == np.arange(len(b)))
    links = a[np.searchsorted(ends_a, ends_b[last])] << PIECE_BITS | b[last]
    firsts = [np.concatenate([[0], np.cumsum(n)]) for n in counts]
    link_rows = np.searchsorted(last, firsts[1])
    texts = group_texts(np.concatenate([a, b]), group, np.repeat([0, 1], [len(a), len(b)]), firsts[0] + firsts[1])
    columns = [batch.column(0), *map(pa.array, counts), pa.array(np.diff(link_rows)), texts, pa.ListArray.from_arrays(pa.array(link_rows, pa.int32()), pa.array(links))]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of tokens of every text.

    The files must exist on every executor; B puts a space before a text, so A gets
    one too.  Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2``) and ``links``, one number for each pair of ids that end together.
    Null and empty texts, and those that a tokenizer changes, have no tokens.  One
    row per input row.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks_path, pieces_path)
        for batch in slices(batches, "text", SLICE_BYTES):
            yield aligned_batch(batch, tokenizers)

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        align, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>"
    )
    return found.withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in all texts, and whether no other A id is linked to its B id more often.

    Of two tokens that end together the shorter one ends the longer, so there are no
    more links than tokens have endings that are tokens: a few for each entry of the
    vocabularies, however large the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    most = F.max("times").over(Window.partitionBy(F.col("link").bitwiseAND((1 << PIECE_BITS) - 1)))
    return counts.withColumn("best", F.col("times") == most)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` of :func:`align_texts` by what the corpus says of them.

    Adds ``n_links``, ``n_best`` (links that are their B id's most frequent, ties
    included) and ``count_sum`` (how often the corpus has each link, added up).
    """
    aligned = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = written(link_counts(aligned), "link-counts")
    links = aligned.select("row", F.explode("links").alias("link")).join(F.broadcast(counts), "link")
    sums = links.groupBy("row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("times").alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
