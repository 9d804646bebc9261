"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares two words by the sequences of four letters they share, in
order but with gaps allowed; a sequence counts less the wider it is spread.
Inserted, dropped or doubled letters thus leave many of an insult's sequences in
place, and characters that are not letters are skipped.  Nyström landmarks turn
the kernel into explicit features for a linear machine.  As the kernel is a
product of sequence weights, the machine over all landmarks folds into one weight
per sequence, which scores any word in time proportional to its length.  A
document is as toxic as its two worst words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.llm.svm import fit_narrow_svm, fit_probability
from kohort.llm.tables import written
from kohort.llm.textarrays import slices, text_bytes, word_spans

DECAY = 0.6
REACH = 6
STEPS = list(combinations(range(1, REACH), 3))
SEQUENCES = 1 << 20
LANDMARKS = 512
TRAINING_DOCS = 6000
TRAINING_WORDS = 6000
CHANCE = 1.0
COST = 1e3
MINING_ROUNDS = 4

#: Letters as 1-30: a-z, then the last byte of letters beyond ASCII folded to four codes; 0 is no letter.
LETTERS = np.zeros(256, np.int64)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[128:192] = 27 + np.arange(64) % 4
EDGE = 31
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all words between edge marks, where every word starts (and the end), and its row."""
    starts, ends = word_spans(data, offsets, SPACED)
    codes = LETTERS[data]
    before = np.concatenate([[0], np.cumsum(codes > 0)])
    firsts, lasts = before[starts], before[ends]
    full = lasts > firsts
    row = np.searchsorted(offsets, starts[full], "right") - 1
    marked = np.insert(codes[codes > 0], np.stack([firsts[full], lasts[full]], 1).ravel(), EDGE)
    return marked, np.append(firsts[full] + 2 * np.arange(full.sum()), len(marked)), row


def sequences(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spread of four letters: where they start, their number, and their weight."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    for i, j, k in STEPS:
        at = np.flatnonzero(left > k)
        yield at, (codes[at] << 15) | (codes[at + i] << 10) | (codes[at + j] << 5) | codes[at + k], DECAY ** (k + 1)


def scale(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word without repeated sequences in the kernel's feature space, by its length."""
    total = sum(np.maximum(0, lengths - k) * DECAY ** (2 * k + 2) for _, _, k in STEPS)
    return np.sqrt(np.maximum(total, DECAY**8))


def word_features(words: list[str], slots: np.ndarray, width: int) -> np.ndarray:
    """Scaled sequence weights of words in the columns that ``slots`` names; products of rows are kernel values."""
    codes, bounds, row = letters_of(*text_bytes(pa.array(words, pa.string())))
    out, word = np.zeros(len(words) * (width + 1), np.float32), np.repeat(row, np.diff(bounds))
    for at, sequence, weight in sequences(codes, bounds):
        np.add.at(out, word[at] * (width + 1) + slots[sequence], np.float32(weight))
    lengths = np.bincount(row, np.diff(bounds), len(words))
    return out.reshape(len(words), width + 1)[:, :width] / scale(lengths)[:, None].astype(np.float32)


def fit_sequences(words: list[str], toxic: np.ndarray, counts: np.ndarray, landmarks: int = LANDMARKS) -> tuple[np.ndarray, float]:
    """Weight of every sequence and the bias, from labelled words and the texts that have them.

    Landmarks are taken evenly from both classes; frequent words weigh more.
    """
    rank, half = np.arange(len(words)), landmarks // 2
    spots = [words[i] for m in (toxic, ~toxic) for i in rank[m][:: max(1, m.sum() // half)][:half]]
    codes, bounds, _ = letters_of(*text_bytes(pa.array(spots, pa.string())))
    known = np.unique(np.concatenate([sequence for _, sequence, _ in sequences(codes, bounds)]))
    slots = np.full(SEQUENCES, len(known))
    slots[known] = np.arange(len(known))
    base = word_features(spots, slots, len(known))
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([word_features(words[i : i + 500], slots, len(known)) @ base.T @ project for i in range(0, len(words), 500)])
    weights, bias = fit_narrow_svm(mapped, np.where(toxic, 1.0, -1.0), counts, COST)
    out = np.zeros(SEQUENCES, np.float32)
    out[known] = base.T @ (project @ weights)
    return out, bias


def worst_words(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The two highest decision values among the words of every text; -3 where words are missing."""
    data, offsets = text_bytes(column)
    codes, bounds, row = letters_of(data, offsets)
    out = np.full((2, len(column)), -3.0)
    if not len(row):
        return out
    total = np.zeros(len(codes) + 1)
    for at, sequence, weight in sequences(codes, bounds):
        total[at] += weight * weights[sequence]
    sums = np.add.reduceat(total, bounds[:-1])
    values = sums / scale(np.diff(bounds)) + bias
    np.maximum.at(out[0], row, values)
    top = np.flatnonzero(values == out[0][row])
    values[top[np.unique(row[top], return_index=True)[1]]] = -3.0
    np.maximum.at(out[1], row, values)
    return out


def word_machine(labelled: DataFrame, most: int) -> tuple[np.ndarray, float] | None:
    """Sequence weights and bias from a bounded sample of labelled texts, or nothing if no word marks toxic ones.

    A word marks toxic texts if four or more have it, at most a twentieth as large
    a share of the clean ones do, and its counts are significant: by the Chernoff
    bound on the binomial tail, at most ``CHANCE`` of all words tested pass by luck.  Other
    words of clean texts stand against them, at first frequent and random ones,
    then in each round also those that the machine took for toxic.
    """
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))).alias("word")).filter("word rlike '\\\\p{L}'")
    count = lambda c: F.coalesce(F.sum(F.when(c, 1)), F.lit(0))
    totals = labelled.agg(count(F.col("toxic") == 1).alias("bad"), count(F.col("toxic") == 0).alias("good")).first()
    counts = words.groupBy("word").agg(count(F.col("toxic") == 1).alias("bad"), count(F.col("toxic") == 0).alias("good"))
    vocabulary = written(counts, "vocabulary")
    tested = vocabulary.filter("bad + good >= 4").count()
    share = max(1, totals["bad"]) / max(2, totals["bad"] + totals["good"])
    excess = lambda n, part: F.when(n > 0, n * F.log(n / ((F.col("bad") + F.col("good")) * part))).otherwise(0.0)
    significant = excess(F.col("bad"), share) + excess(F.col("good"), 1 - share) >= float(np.log(max(1, tested) / CHANCE))
    rare = F.col("good") * max(1, totals["bad"]) * 20 <= F.col("bad") * max(1, totals["good"])
    vocabulary = vocabulary.withColumn("marks", (F.col("bad") >= 4) & rare & significant)
    clean = vocabulary.filter("good > 0 and not marks")
    order = F.xxhash64("word")
    top = lambda rows, *by: {r["word"]: max(r["good"], r["bad"]) for r in rows.orderBy(*by, order).limit(most // 3).collect()}
    bad, good = top(vocabulary.filter("marks"), F.desc("bad")), top(clean, F.desc("good")) | top(clean)
    if not bad or not good:
        return None
    for more in range(MINING_ROUNDS + 1):
        names = [*bad, *good]
        seen = np.sqrt([*bad.values(), *good.values()])
        weights, bias = fit_sequences(names, np.arange(len(names)) < len(bad), seen)
        if more < MINING_ROUNDS:
            scored = clean.select("word", "good", "bad").mapInArrow(worst_of("word", ["word", "good", "bad"], weights, bias), "word string, good long, bad long, worst double, second double")
            good |= top(scored, F.desc("worst"))
    return weights, bias


def worst_of(text: str, columns: list[str], weights: np.ndarray, bias: float):
    """A map over batches that keeps ``columns`` and adds the two highest decision values of ``text``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            worst = map(pa.array, worst_words(batch.column(text), weights, bias))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *worst], [*columns, "worst", "second"])

    return scored


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_docs: int = TRAINING_DOCS) -> DataFrame:
    """Label and text of about ``most_docs`` labelled ids of each class, chosen by a hash of the id.

    Only the chosen ids, bounded in number, travel to the documents; texts are not shuffled.
    """
    known = labels.select(F.col(id_col), F.col(label_col)).filter(F.col(label_col).isin(0, 1)).distinct()
    sizes = {r[label_col]: r["count"] for r in known.groupBy(label_col).count().collect()}
    share = F.when(F.col(label_col) == 1, most_docs / sizes.get(1, 1)).otherwise(most_docs / sizes.get(0, 1))
    ids = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20) < share)
    return written(docs.select(id_col, text_col).join(F.broadcast(ids), id_col).select(label_col, text_col), "labelled-texts")


def score_toxicity(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_docs: int = TRAINING_DOCS
) -> DataFrame:
    """Score every document from 0 to 1 with a model fitted on ``training``.

    At most about ``most_docs`` labelled rows of each class are used, chosen by a
    hash of the text.  Scores are the sample's share of toxic texts at a decision value.
    Null and empty texts and those without letters get a low score; without both
    classes in ``training`` every score is 0.  Returns doc_id and score, one row
    per input row.
    """
    labelled = training.select(F.col(label_col).alias("toxic"), F.col(text_col).alias("text")).filter("toxic in (0, 1) and text is not null")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    weights, bias, (slope, more, shift) = np.zeros(SEQUENCES, np.float32), 0.0, (0.0, 0.0, -30.0)
    if len(sizes) == 2:
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
        limit = F.when(F.col("toxic") == 1, most_docs / sizes[1]).otherwise(most_docs / sizes[0])
        sample = written(labelled.filter(draw < limit).withColumn("toxic", F.col("toxic").cast("int")), "labelled")
        if machine := word_machine(sample, TRAINING_WORDS):
            weights, bias = machine
            seen = sample.mapInArrow(worst_of("text", ["toxic"], weights, bias), "toxic int, worst double, second double").toPandas().sort_values(["toxic", "worst"])
            slope, more, shift = fit_probability(seen[["worst", "second"]].to_numpy(), seen["toxic"].to_numpy())
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    worst = chosen.mapInArrow(worst_of("text", ["doc_id"], weights, bias), f"doc_id {kind}, worst double, second double")
    return worst.select("doc_id", (1 / (1 + F.exp(-(slope * F.col("worst") + more * F.col("second") + shift)))).alias("score"))
