"""Row-level NumPy versions of the survival statistics, written independently of the library."""

from __future__ import annotations

import numpy as np


def efron_loglik(beta, x, time, event, strata=None):
    """Log partial likelihood, gradient and information with Efron ties, one loop over death times."""
    strata = np.zeros(len(time), dtype=int) if strata is None else np.asarray(strata)
    ll, grad, info = 0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1], x.shape[1]))
    for s in np.unique(strata):
        m = strata == s
        xs, ts, es = x[m], time[m], event[m]
        eta = xs @ beta
        r = np.exp(eta)
        for t in np.unique(ts[es == 1]):
            risk = ts >= t
            dead = (ts == t) & (es == 1)
            d = dead.sum()
            r0, r1 = r[risk].sum(), (r[risk, None] * xs[risk]).sum(0)
            r2 = (xs[risk].T * r[risk]) @ xs[risk]
            q0, q1 = r[dead].sum(), (r[dead, None] * xs[dead]).sum(0)
            q2 = (xs[dead].T * r[dead]) @ xs[dead]
            ll += eta[dead].sum()
            grad += xs[dead].sum(0)
            for k in range(d):
                c = k / d
                a0, a1, a2 = r0 - c * q0, r1 - c * q1, r2 - c * q2
                ll -= np.log(a0)
                grad -= a1 / a0
                info += a2 / a0 - np.outer(a1, a1) / a0**2
    return ll, grad, info


def fit(x, time, event, strata=None, iters=30):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        _, g, i = efron_loglik(beta, x, time, event, strata)
        step = np.linalg.solve(i, g)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def baseline_hazard(beta, x, time, event, strata):
    out = {}
    r = np.exp(x @ beta)
    for s in np.unique(strata):
        m = strata == s
        ts, es, rs = time[m], event[m], r[m]
        cum = 0.0
        for t in np.unique(ts[es == 1]):
            dead = (ts == t) & (es == 1)
            d = dead.sum()
            R, D = rs[ts >= t].sum(), rs[dead].sum()
            cum += sum(1.0 / (R - (k / d) * D) for k in range(d))
            out[(int(s), int(t))] = cum
    return out


def kaplan_meier(time, event):
    out = {}
    s = 1.0
    for t in np.unique(time):
        n = (time >= t).sum()
        d = ((time == t) & (event == 1)).sum()
        s *= 1 - d / n
        out[int(t)] = s
    return out


def bayesian_ridge(x: np.ndarray, y: np.ndarray, max_iter: int = 300, tol: float = 1e-3) -> tuple[float, np.ndarray]:
    """Intercept and weights of a ridge regression whose noise and weight precisions maximise the evidence, from the rows."""
    middle, level = x.mean(0), y.mean()
    x, y = x - middle, y - level
    noise, prior, before, small = 1 / (y.var() + np.finfo(float).eps), 1.0, np.zeros(x.shape[1]), 1e-6
    solve = lambda: np.linalg.solve(x.T @ x + prior / noise * np.eye(x.shape[1]), x.T @ y)
    for _ in range(max_iter):
        weights = solve()
        freedom = x.shape[1] - prior * np.trace(np.linalg.inv(noise * x.T @ x + prior * np.eye(x.shape[1])))
        prior = (freedom + 2 * small) / (weights @ weights + 2 * small)
        noise = (len(y) - freedom + 2 * small) / (((y - x @ weights) ** 2).sum() + 2 * small)
        if np.abs(weights - before).sum() < tol:
            break
        before = weights
    weights = solve()
    return level - middle @ weights, weights


def chained_imputation(values: np.ndarray, rounds: int, tol: float, floor: float) -> np.ndarray:
    """Gaps filled column by column, each regression fitted after the columns before it were filled."""
    gaps = np.isnan(values)
    out = np.where(gaps, np.nanmean(values, 0), values)
    order = [c for c in np.argsort(gaps.sum(0), kind="stable") if gaps[:, c].any()]
    for _ in range(rounds):
        before = out.copy()
        for c in order:
            others, missing = np.delete(out, c, 1), gaps[:, c]
            level, weights = bayesian_ridge(others[~missing], out[~missing, c])
            out[missing, c] = np.maximum(level + others[missing] @ weights, floor)
        if np.abs(out - before).max() < tol * np.nanmax(np.abs(values)):
            break
    return out
