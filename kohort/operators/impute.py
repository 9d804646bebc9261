"""Chained-equation imputation with Bayesian ridge regressions fitted from Gram matrices.

Each column with gaps is regressed on the others over the rows where it is
observed.  A regression needs only sums of products.  One pass takes these for a
block of columns, apart for each pattern of missing values in the block; from them
follow all regressions of the block, although each depends on the one before.  The
sums have a bounded size, however many rows there are.  Tasks replay all earlier
regressions on the rows they read, so nothing is written between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kohort.sources.storage import shared_dir

BLOCK = 8


def bayesian_ridge_from_moments(xtx, xty, yty, x_mean, y_mean, n, max_iter=300, tol=1e-3, a1=1e-6, a2=1e-6, l1=1e-6, l2=1e-6):
    """Evidence-maximising ridge fit from centred moments; returns (intercept, coef)."""
    p = len(x_mean)
    if p == 0 or n < 2:
        return float(y_mean), np.zeros(p)
    var_y = yty / n
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    proj = vec.T @ xty
    coef = np.zeros(p)
    for _ in range(max_iter):
        coef_new = vec @ (proj / (eig + lam / alpha))
        rss = yty - 2.0 * coef_new @ xty + coef_new @ xtx @ coef_new
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * l1) / (float(coef_new @ coef_new) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (max(rss, 0.0) + 2 * a2)
        done = np.sum(np.abs(coef - coef_new)) < tol
        coef = coef_new
        if done:
            break
    coef = vec @ (proj / (eig + lam / alpha))
    return float(y_mean - x_mean @ coef), coef


def _regression(gram: np.ndarray, at: int) -> np.ndarray:
    """Weights of column ``at`` on all others from the sums of products; column 0 is 1, so its weight is the intercept."""
    weights, n = np.zeros(len(gram)), gram[0, 0]
    others = np.delete(np.arange(1, len(gram)), at - 1)
    mean = gram[0] / max(n, 1.0)
    centred = gram - n * np.outer(mean, mean)
    weights[0], weights[others] = bayesian_ridge_from_moments(
        centred[np.ix_(others, others)], centred[others, at], centred[at, at], mean[others], mean[at], n)
    return weights


def _chained_regressions(grams: dict[int, np.ndarray], columns: Sequence[int]) -> list[np.ndarray]:
    """Weights of ``columns``, each fitted after the gaps of those before it were filled.

    ``grams`` has the sums of products per pattern: bit i is set where the i-th of
    ``columns`` is missing.  A prediction is linear in the row, so filling a column
    changes the sums of a pattern by a matrix product, without another look at the rows.
    Rows that meet a floor are not linear; key ``-2 - i`` has their sums for the i-th column.
    """
    found = []
    for i, at in enumerate(columns):
        size = len(next(iter(grams.values())))
        observed = sum((g for p, g in grams.items() if p == -2 - i or p >= 0 and not p >> i & 1), np.zeros((size, size)))
        weights = _regression(observed, at)
        fill = np.eye(size)
        fill[at] = weights
        grams = {p: fill @ g @ fill.T if p >= 0 and p >> i & 1 else g for p, g in grams.items()}
        found.append(weights)
    return found


class _Rows:
    """The numeric columns of a batch under a row of ones, one row of the array for each, and the replay of all regressions so far on them."""

    def __init__(self, names: Sequence[str], gaps: Sequence[str], min_value: float | None, sequential: bool):
        self.names, self.flags = list(names), [f"__obs_{c}" for c in gaps]
        self.at = [self.names.index(c) + 1 for c in gaps]
        self.min_value, self.sequential = min_value, sequential

    def arrays(self, pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Values, and where columns with gaps are missing."""
        z = np.vstack([np.ones(len(pdf)), pdf[self.names].to_numpy(float).T])
        return z, np.ascontiguousarray(~pdf[self.flags].to_numpy(bool).T)

    def packed(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row of bytes per batch, so that later passes need not convert single values."""
        for pdf in batches:
            z, missing = self.arrays(pdf)
            yield pd.DataFrame({"z": [z.tobytes()], "missing": [missing.tobytes()]})

    def unpacked(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for pdf in batches:
            for z, missing in zip(pdf["z"], pdf["missing"]):
                yield np.frombuffer(z).reshape(len(self.names) + 1, -1).copy(), np.frombuffer(missing, bool).reshape(len(self.at), -1)

    def filled(self, z: np.ndarray, missing: np.ndarray, rounds: list[list[np.ndarray]]) -> float:
        """Bring ``z`` to its values after ``rounds``; returns the largest change in the last round."""
        before = z
        for fits in rounds:
            before = z.copy()
            for at, gap, weights in zip(self.at, missing, fits):
                predicted = weights @ (z if self.sequential else before)
                np.copyto(z[at], predicted if self.min_value is None else np.maximum(predicted, self.min_value), where=gap)
        return float(np.abs(z - before).max(initial=0.0))

    def fill(self, z: np.ndarray, gap: np.ndarray, at: int, weights: np.ndarray) -> np.ndarray:
        """Fill column ``at`` where it is missing; returns which rows the floor changed."""
        predicted = weights @ z
        np.copyto(z[at], np.maximum(predicted, self.min_value), where=gap)
        return gap & (predicted < self.min_value)

    def floored(self, z: np.ndarray, missing: np.ndarray, block: range, fits: list[np.ndarray]) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Rows that meet a floor within ``block`` if its columns have the weights ``fits``, and their sums at each column's turn."""
        trial, low, found = z.copy(), np.zeros(z.shape[1], bool), []
        for column, weights in zip(block, fits):
            low |= self.fill(trial, missing[column], self.at[column], weights)
        some, absent = z[:, low], missing[:, low]
        for i, (column, weights) in enumerate(zip(block, fits)):
            seen = some[:, ~absent[column]]
            found.append((-2 - i, seen @ seen.T))
            self.fill(some, absent[column], self.at[column], weights)
        return low, found


def _pattern_sums(z: np.ndarray, pattern: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Sums of products of the rows of each pattern."""
    order = np.argsort(pattern, kind="stable")
    z, pattern = z[:, order], pattern[order]
    firsts = np.flatnonzero(np.diff(pattern, prepend=-1))
    return [(int(pattern[a]), z[:, a:b] @ z[:, a:b].T) for a, b in zip(firsts, [*firsts[1:], len(pattern)])]


def _sums(packed: DataFrame, rows: _Rows, rounds: list[list[np.ndarray]], block: range, first: list[np.ndarray]) -> tuple[dict[int, np.ndarray], float]:
    """Sums of products per pattern of missing values in ``block``, and the largest change in the last of ``rounds``.

    Rows that meet a floor within the block are summed apart, filled with the weights that a ``first`` pass gave.
    Without chaining, the sums are those of the rows where each column of the block is observed.
    """
    upper = np.triu_indices(len(rows.names) + 1)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, most = {}, 0.0
        for z, missing in rows.unpacked(batches):
            most, part = max(most, rows.filled(z, missing, rounds)), missing[block.start : block.stop]
            if rows.sequential:
                pattern, found = (1 << np.arange(len(block))) @ part, []
                if first and rows.min_value is not None:
                    low, found = rows.floored(z, missing, block, first)
                    z, pattern = z[:, ~low], pattern[~low]
                found += _pattern_sums(z, pattern)
            else:
                found = [(i, z[:, ~gap] @ z[:, ~gap].T) for i, gap in enumerate(part)]
            for key, products in found:
                sums[key] = sums[key] + products if key in sums else products
        yield pd.DataFrame({"pattern": [-1, *sums], "sums": [np.array([most]), *(products[upper] for products in sums.values())]})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for pdf in batches:
            for key, values in zip(pdf["pattern"], pdf["sums"]):
                sums[key] = values if key not in sums else np.maximum(sums[key], values) if key == -1 else sums[key] + values
        yield pd.DataFrame({"pattern": list(sums), "sums": list(sums.values())})

    schema = "pattern int, sums array<double>"
    found = {r["pattern"]: np.array(r["sums"]) for r in packed.mapInPandas(partial, schema).repartition("pattern").mapInPandas(total, schema).collect()}
    change, grams = found.pop(-1, np.zeros(1))[0], {}
    for pattern, values in found.items():
        half = np.zeros((len(rows.names) + 1,) * 2)
        half[upper] = values
        grams[pattern] = half + np.triu(half, 1).T
    return grams, change


def iterative_impute(
    df: DataFrame,
    cols: Sequence[str],
    extra_predictors: Sequence[str] = (),
    max_iter: int = 10,
    tol: float = 1e-3,
    min_value: float | None = 0.0,
    decimals: int | None = 2,
    sequential: bool = True,
) -> DataFrame:
    """Fill NULLs of ``cols`` by rounds of Bayesian ridge regressions, fewest-missing column first.

    Starts from the column means; observed values never change.  Within a round each
    regression sees the values imputed by the ones before it.  One pass over the rows
    serves ``BLOCK`` columns, and a second one corrects for predictions below the floor.
    Stops after ``max_iter`` rounds or when no imputed value moves by more than ``tol``
    times the largest observed magnitude.  Imputed values are floored at ``min_value``
    and rounded to ``decimals``.

    ``sequential=False`` fits every column from the values at the start of the round, in
    one pass for all; the result is close to the chained one, not equal.
    """
    shared_dir(df.sparkSession)
    cols = list(cols)
    stats = df.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"miss_{c}") for c in cols],
        *[F.avg(c).alias(f"mean_{c}") for c in cols],
        F.max(F.greatest(*[F.abs(F.col(c)) for c in cols])).alias("__absmax"),
    ).first()
    gaps = sorted([c for c in cols if stats[f"miss_{c}"] > 0], key=lambda c: (stats[f"miss_{c}"], cols.index(c)))
    work = df.withColumns({f"__obs_{c}": F.col(c).isNotNull() for c in gaps})
    work = work.withColumns({c: F.coalesce(F.col(c), F.lit(float(stats[f"mean_{c}"] or 0.0))).cast("double") for c in gaps})
    if gaps:
        work = work.checkpoint()
        rows = _Rows(list(dict.fromkeys([*cols, *extra_predictors])), gaps, min_value, sequential)
        packed = work.select(*rows.names, *rows.flags).mapInPandas(rows.packed, "z binary, missing binary").persist()
        threshold = tol * float(stats["__absmax"] or 0.0)
        size = BLOCK if sequential else len(gaps)
        rounds: list[list[np.ndarray]] = []
        while len(rounds) < max_iter:
            fits: list[np.ndarray] = []
            for start in range(0, len(gaps), size):
                block = range(start, min(start + size, len(gaps)))
                grams, change = _sums(packed, rows, [*rounds, fits] if fits else rounds, block, [])
                if rounds and not fits and change < threshold:
                    break
                at = [rows.at[i] for i in block]
                if not sequential:
                    fits = [_regression(grams[i], c) for i, c in enumerate(at)]
                    continue
                found = _chained_regressions(grams, at)
                if min_value is not None and len(block) > 1:
                    grams, _ = _sums(packed, rows, [*rounds, fits] if fits else rounds, block, found)
                    found = _chained_regressions(grams, at)
                fits += found
            if not fits:
                break
            rounds.append(fits)
        packed.unpersist()

        def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                z, missing = rows.arrays(pdf)
                rows.filled(z, missing, rounds)
                yield pdf.assign(**{c: z[at] for c, at in zip(gaps, rows.at)})

        work = work.mapInPandas(fill, work.schema).checkpoint().drop(*rows.flags)
    return work if decimals is None else work.withColumns({c: F.round(F.col(c), decimals) for c in gaps})
