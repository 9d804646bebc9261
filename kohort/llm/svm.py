"""A small linear support vector machine for bounded training sets."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, share: np.ndarray | None = None, cost: float = 10.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised squared-hinge machine; ``y`` is -1 or 1.

    Both classes weigh the same in total, their rows by ``share``.  Accelerated gradient steps of a fixed
    number: no random choices, so the same rows give the same model.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.ones(len(x)) if share is None else share.astype(float)
    for side in (y > 0, y < 0):
        weight[side] *= cost / 2 / max(weight[side].sum(), 1e-12)
    v = np.random.default_rng(0).normal(size=x.shape[1])
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        top = np.linalg.norm(v)
        v /= max(top, 1e-12)
    rate, w, ahead, t = 1 / (1 + 2 * top), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    for _ in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * x.T @ (weight * y * short))
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (old - 1) / t * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit_narrow_svm(x: np.ndarray, y: np.ndarray, share: np.ndarray, cost: float, steps: int = 60) -> tuple[np.ndarray, float]:
    """The machine of ``fit_svm`` for many rows of few columns, solved by Newton steps to its optimum."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = share.astype(float)
    for side in (y > 0, y < 0):
        weight[side] *= cost / 2 / max(weight[side].sum(), 1e-12)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        short = np.maximum(0, 1 - y * (x @ w))
        return w @ w / 2 + weight @ short**2, short

    w = np.zeros(x.shape[1])
    now, short = loss(w)
    for _ in range(steps):
        active = short > 0
        rows, pull = x[active], weight[active]
        slope = w - 2 * rows.T @ (pull * y[active] * short[active])
        step = np.linalg.solve(2 * (rows * pull[:, None]).T @ rows + np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-4 and (trial := loss(w - size * step))[0] > now - 1e-4 * size * (slope @ step):
            size /= 2
        if size <= 1e-4 or now - trial[0] <= 1e-7 * now:
            break
        w, (now, short) = w - size * step, trial
    return w[:-1], float(w[-1])


def fit_probability(x: np.ndarray, y: np.ndarray, steps: int = 50) -> list[float]:
    """Slopes and shift of the logistic curve through rows of decisions ``x`` and classes ``y`` (0 or 1)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    p = np.zeros(x.shape[1])
    for _ in range(steps):
        fit = sigmoid(x @ p)
        slope = x.T @ (x * (fit * (1 - fit) + 1e-6)[:, None]) + 1e-3 * np.eye(len(p))
        p += np.clip(np.linalg.solve(slope, x.T @ (y - fit) - 1e-3 * p), -2, 2)
    return p.tolist()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
