"""Tail probabilities of the chi-square, normal, Kolmogorov and hypergeometric distributions.

They are evaluated on a handful of aggregated rows (one per variable or per
model), never per patient, through Arrow-batched pandas UDFs so that the
aggregate DataFrame stays lazy.  Spark has no ``erf`` or incomplete gamma, and
SciPy is not assumed, so the classic series and continued-fraction forms are
written out here with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _gammainc_upper_scalar(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x is None or a is None or math.isnan(x) or math.isnan(a):
        return float("nan")
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        # series for P(a, x)
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
        return max(0.0, 1.0 - p)
    # Lentz continued fraction for Q(a, x)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h * math.exp(-x + a * math.log(x) - math.lgamma(a))


def chi2_sf(stat, dof) -> np.ndarray:
    """Upper tail of the chi-square distribution."""
    s = np.asarray(stat, dtype=float)
    k = np.broadcast_to(np.asarray(dof, dtype=float), s.shape)
    out = np.array([_gammainc_upper_scalar(kk / 2.0, ss / 2.0) for ss, kk in zip(s.ravel(), k.ravel())])
    return out.reshape(s.shape)


def normal_two_sided(z) -> np.ndarray:
    """Two-sided standard normal tail ``P(|Z| >= |z|)``."""
    zz = np.abs(np.asarray(z, dtype=float))
    return np.array([math.erfc(v / math.sqrt(2.0)) if not math.isnan(v) else float("nan") for v in zz.ravel()]).reshape(
        zz.shape
    )


def normal_cdf(x) -> np.ndarray:
    xx = np.asarray(x, dtype=float)
    return np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in xx.ravel()]).reshape(xx.shape)


def kolmogorov_sf(lam) -> np.ndarray:
    """Asymptotic two-sided Kolmogorov tail ``P(sqrt(n) D > lam)``."""
    out = []
    for v in np.asarray(lam, dtype=float).ravel():
        if math.isnan(v):
            out.append(float("nan"))
        elif v <= 0:
            out.append(1.0)
        elif v < 1.18:
            # Jacobi theta form converges fast for small arguments
            s = 0.0
            for j in range(1, 200):
                s += math.exp(-((2 * j - 1) ** 2) * math.pi**2 / (8.0 * v * v))
            out.append(min(1.0, max(0.0, 1.0 - math.sqrt(2.0 * math.pi) / v * s)))
        else:
            s = 0.0
            for j in range(1, 200):
                t = 2.0 * (-1) ** (j - 1) * math.exp(-2.0 * j * j * v * v)
                s += t
                if abs(t) < 1e-18:
                    break
            out.append(min(1.0, max(0.0, s)))
    return np.array(out)


def fisher_exact_two_sided(a, b, c, d) -> np.ndarray:
    """Two-sided Fisher exact p for 2x2 tables [[a, b], [c, d]].

    Sums the hypergeometric probabilities of all tables with the same margins
    that are not more probable than the observed one (relative slack 1e-7).
    Tables with a missing count are skipped and give NaN.
    """
    out = []
    for aa, bb, cc, dd in zip(*(np.asarray(v, dtype=float).ravel() for v in (a, b, c, d))):
        r1, c1, n = aa + bb, aa + cc, aa + bb + cc + dd
        if math.isnan(n):
            out.append(math.nan)
            continue
        lo, hi = int(max(0, r1 + c1 - n)), int(min(r1, c1))
        k = np.arange(lo, hi + 1, dtype=float)
        lg = np.vectorize(math.lgamma)
        logp = (
            lg(r1 + 1) + lg(n - r1 + 1) + lg(c1 + 1) + lg(n - c1 + 1) - lg(n + 1)
            - lg(k + 1) - lg(r1 - k + 1) - lg(c1 - k + 1) - lg(n - r1 - c1 + k + 1)
        )
        obs = logp[int(aa) - lo]
        p = np.exp(logp)
        out.append(float(min(1.0, p[logp <= obs + 1e-7 * abs(obs) + 1e-12].sum())))
    return np.array(out)


@F.pandas_udf(DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(chi2_sf(stat.to_numpy(dtype=float), dof.to_numpy(dtype=float)))


@F.pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_two_sided(z.to_numpy(dtype=float)))


@F.pandas_udf(DoubleType())
def kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return pd.Series(kolmogorov_sf(lam.to_numpy(dtype=float)))


@F.pandas_udf(DoubleType())
def fisher_exact_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series(fisher_exact_two_sided(a, b, c, d))


@F.pandas_udf(DoubleType())
def normal_cdf_udf(x: pd.Series) -> pd.Series:
    return pd.Series(normal_cdf(x.to_numpy(dtype=float)))
