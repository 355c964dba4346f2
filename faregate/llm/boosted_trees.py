"""Small gradient-boosted decision trees for two classes, fitted with NumPy."""

from __future__ import annotations

import numpy as np

Split = tuple[int, float, object, object]


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int, least: float) -> Split | float:
    """A tree of ``(feature, cut, at most, above)`` nodes that takes a Newton step in each leaf."""
    def worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + 1.0)

    g, h = slope.sum(), curve.sum()
    best = (1e-6, None)
    if depth:
        for f, at in enumerate(cuts):
            below = x[:, f, None] <= at
            gl, hl = slope @ below, curve @ below
            gain = np.where((hl >= least) & (h - hl >= least), worth(gl, hl) + worth(g - gl, h - hl) - worth(g, h), 0)
            if len(at) and gain.max() > best[0]:
                best = (gain.max(), (f, float(at[gain.argmax()])))
    if best[1] is None:
        return float(-g / (h + 1.0))
    f, cut = best[1]
    left = x[:, f] <= cut
    return f, cut, *(_grow(x[s], slope[s], curve[s], cuts, depth - 1, least) for s in (left, ~left))


def _value(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, cut, low, high = tree
    return np.where(x[:, f] <= cut, _value(low, x), _value(high, x))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> list[Split | float]:
    """Trees whose summed values are the log-odds of ``y == 1``."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[:-1])) for c in x.T]
    odds, out = np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(x, rate * (p - y), p * (1 - p), cuts, depth, least=1.0)
        odds += _value(tree, x)
        out.append(tree)
    return out


def predict(trees: list[Split | float], x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for every row of ``x``."""
    return 1 / (1 + np.exp(-sum(_value(t, x) for t in trees)))
