"""Language identification in two steps: the family, then the language within it.

Texts are vectors of hashed byte n-gram shares.  One linear support vector
machine per family picks the family; within it, one machine per pair of its
languages votes.  Closely related languages are thus only compared on what tells
them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.svm import fit_svm, sigmoid
from kohort.llm.textarrays import LOWER_CODES, Rolling, slices, text_bytes

#: Language families by ISO 639-1 code; other codes are families of their own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
}
FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
GRAMS = (1, 2, 3)
DIMENSIONS = 4096
TRAINING_ROWS = 400
UNKNOWN = "und"


def gram_shares(column: pa.Array) -> np.ndarray:
    """Unit vector of hashed n-gram counts of every text, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    rows, sums = len(offsets) - 1, Rolling(LOWER_CODES[data])
    counts = np.zeros(rows * DIMENSIONS)
    for size in GRAMS:
        grams = (sums.grams(size) >> np.uint64(52)).astype(np.int64)
        row = np.repeat(np.arange(rows), np.diff(offsets))[: len(grams)]
        inside = np.arange(len(grams)) + size <= offsets[1:][row]
        counts += np.bincount((row * DIMENSIONS + grams)[inside], minlength=rows * DIMENSIONS)
    shares = np.sqrt(counts.reshape(rows, DIMENSIONS))
    return shares / np.maximum(1e-9, np.linalg.norm(shares, axis=1, keepdims=True))


def small(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text):
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def training_vectors(docs: DataFrame, per_language: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and languages of about ``per_language`` rows of each language, chosen by a hash of the text."""
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n")).limit(200).collect()}
    if not sizes:
        return np.zeros((0, DIMENSIONS)), np.zeros(0, object)
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))])
    chosen = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.try_element_at(share, F.col("lang")) * (1 << 20)).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, "text"):
            rows = [v.astype(np.float32).tobytes() for v in gram_shares(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "vector"])

    rows = chosen.mapInArrow(vectors, "lang string, vector binary").toPandas().sort_values(["lang", "vector"])
    return np.array([np.frombuffer(v, np.float32) for v in rows["vector"]]).reshape(-1, DIMENSIONS), rows["lang"].to_numpy(object)


class LanguageModel:
    """Machines for families and for pairs of languages within a family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = np.array([FAMILY.get(v, v) for v in langs], object)
        self.families = {f: sorted(set(langs[family == f])) for f in sorted(set(family))}
        fit = lambda x, first: fit_svm(x, np.where(first, 1.0, -1.0))
        self.family = [fit(x, family == f) for f in self.families] if len(self.families) > 1 else []
        self.pairs = {
            (a, b): fit(x[m], langs[m] == a) for group in self.families.values() for a, b in combinations(group, 2) for m in [(langs == a) | (langs == b)]
        }

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and a score from 0 to 1 of every row."""
        names = list(self.families)
        margins = np.stack([x @ w + b for w, b in self.family], 1) if self.family else np.ones((len(x), 1))
        best = margins.argmax(1)
        out, score = np.full(len(x), UNKNOWN, object), sigmoid(3 * margins.max(1))
        for i, name in enumerate(names):
            rows, group = np.flatnonzero(best == i), self.families[name]
            votes = np.zeros((len(rows), len(group)))
            for a, b in combinations(range(len(group)), 2):
                w, bias = self.pairs[group[a], group[b]]
                first = sigmoid(3 * (x[rows] @ w + bias))
                votes[:, a] += (first >= 0.5) + first / 1e3
                votes[:, b] += (first < 0.5) + (1 - first) / 1e3
            out[rows] = np.array(group, object)[votes.argmax(1)]
            if len(group) > 1:
                score[rows] *= votes.max(1) / (len(group) - 1) / 1.001
        return out, score


def identify_language(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = TRAINING_ROWS
) -> DataFrame:
    """Predict the language of every document from models fitted on ``training``.

    At most about ``per_language`` training rows of each of the 200 most frequent
    languages are used.  Texts that are null or have no letter are ``und`` with
    score 0, as is everything when there is no labelled row.  Returns doc_id,
    lang_pred and score, one row per input row.
    """
    labelled = training.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    x, langs = training_vectors(labelled, per_language)
    model = LanguageModel(x, langs) if len(x) else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, "text"):
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            lang, score = model.predict(gram_shares(batch.column("text"))) if model else (np.full(len(letters), UNKNOWN, object), np.zeros(len(letters)))
            lang, score = np.where(letters, lang, UNKNOWN), np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    text = F.col(text_col)
    chosen = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return chosen.mapInArrow(predict, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
