"""Logistic regression by Newton steps; each step is one aggregate over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _predictor(terms: list[Column], coef: np.ndarray) -> Column:
    return sum((x * F.lit(float(b)) for x, b in zip(terms, coef)), F.lit(0.0))


def fit_logistic(df: DataFrame, label: str, covariates: Sequence[str], max_iter: int = 50, tolerance: float = 1e-12) -> Column:
    """Fitted probability that ``label`` is 1, as an expression over the columns of ``df``.

    Maximum likelihood with an intercept.  Covariates are centred and scaled first;
    constant ones take no part.  Rows with a NULL take no part in the fit and have a NULL
    probability.  Only sums of p by p products reach the driver.  A label that the
    covariates separate has no maximum: the steps then end at ``max_iter``.
    """
    rows = df.dropna(subset=[label, *covariates])
    x = [F.col(c).cast("double") for c in covariates]
    ranges = rows.agg(*[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    means, scales = ranges[: len(x)], ranges[len(x) :]
    terms = [F.lit(1.0), *[(c - F.lit(m)) / F.lit(s) for c, m, s in zip(x, means, scales) if s]]
    n = len(terms)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    coef = np.zeros(n)
    for _ in range(max_iter):
        p = 1 / (1 + F.exp(-_predictor(terms, coef)))
        step = rows.select(*[t.alias(f"x{i}") for i, t in enumerate(terms)], (F.col(label) - p).alias("rest"), (p * (1 - p)).alias("w")).agg(
            F.count("*"), *[F.sum(F.col("rest") * F.col(f"x{i}")) for i in range(n)], *[F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in upper]
        ).first()
        if not step[0]:
            break
        score, info = np.array(step[1 : n + 1]), np.zeros((n, n))
        info[tuple(zip(*upper))] = step[n + 1 :]
        if np.abs(score).max() <= tolerance * step[0]:
            break
        coef = coef + np.linalg.lstsq(info + np.triu(info, 1).T, score, rcond=None)[0]
    complete = F.lit(True)
    for c in x:
        complete = complete & c.isNotNull()
    return F.when(complete, 1 / (1 + F.exp(-_predictor(terms, coef))))
