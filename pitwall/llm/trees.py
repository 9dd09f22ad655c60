"""Small gradient-boosted trees for yes-or-no targets, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``cut`` go left; a side is a split or a leaf's value."""

    feature: int
    cut: float
    left: Split | float
    right: Split | float


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int,
          cuts: list[np.ndarray], least_rows: int) -> Split | float:
    g, w = gradient[rows], weight[rows]
    total_g, total_w = g.sum(), w.sum()
    best = (1e-6, None, None)
    for feature, at in enumerate(cuts) if depth and len(rows) >= 2 * least_rows else ():
        if not len(at):
            continue
        place = np.searchsorted(at, x[rows, feature], "left")
        left_g, left_w, left_n = (np.cumsum(np.bincount(place, v, len(at) + 1))[:-1]
                                  for v in (g, w, np.ones(len(rows))))
        gain = (left_g ** 2 / (left_w + 1) + (total_g - left_g) ** 2 / (total_w - left_w + 1)
                - total_g ** 2 / (total_w + 1))
        gain[(left_n < least_rows) | (len(rows) - left_n < least_rows)] = 0
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (gain[k], feature, float(at[k]))
    _, feature, cut = best
    if feature is None:
        return float(total_g / (total_w + 1))
    left = x[rows, feature] <= cut
    return Split(feature, cut, *(_grow(x, gradient, weight, rows[side], depth - 1, cuts, least_rows)
                                 for side in (left, ~left)))


def predict(tree: Split | float, x: np.ndarray) -> np.ndarray:
    """The leaf value of each row."""
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] <= tree.cut, predict(tree.left, x), predict(tree.right, x))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3,
          least_rows: int = 10, cuts: int = 32) -> list[Split | float]:
    """Trees whose leaf values add up to the log-odds of ``y``; each one fits what is missing."""
    places = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts + 1)[:-1])) if len(x)
              else np.empty(0) for f in range(x.shape[1])]
    share = (y.sum() + 0.5) / (len(y) + 1)
    made: list[Split | float] = [float(np.log(share / (1 - share)))]
    score = np.full(len(y), made[0])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, rate * (y - p), p * (1 - p), np.arange(len(y)), depth, places, least_rows)
        score = score + predict(tree, x)
        made.append(tree)
    return made


def probability(trees: list[Split | float], x: np.ndarray) -> np.ndarray:
    """The probability of yes for each row."""
    return 1 / (1 + np.exp(-sum((predict(t, x) for t in trees), np.zeros(len(x)))))


def paths(tree: Split | float, so_far: tuple = ()) -> list[tuple]:
    """Each way from the root to a node, as conditions ``(feature, is_above, cut)``."""
    if not isinstance(tree, Split):
        return []
    found = []
    for above, side in ((False, tree.left), (True, tree.right)):
        way = (*so_far, (tree.feature, above, tree.cut))
        found += [way, *paths(side, way)]
    return found
