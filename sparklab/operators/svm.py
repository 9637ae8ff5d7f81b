"""A linear support vector machine with an L1 penalty, which sets weights to
exactly zero."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares of a Newton step that one pass over the data tries together.
_STEPS = (1.0, 0.5, 0.2, 0.05, 0.01, 0.001)


class Fit(NamedTuple):
    """``objective`` is at most ``gap`` above the least possible one."""
    weights: np.ndarray
    objective: float
    gap: float
    passes: int


def _pass(points: DataFrame, label: str, features: str, tried: np.ndarray, width: float) -> np.ndarray:
    """For each row of weights in ``tried``: means over all points of the hinge
    loss, of the loss rounded off over ``width``, of its slope's size, and its
    gradient and curvature."""
    d = tried.shape[1]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((len(tried), 3 + d + d * d)), 0
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=float).reshape(-1, d)
            x *= np.where(batch["y"].to_numpy() > 0, 1.0, -1.0)[:, None]
            rows += len(x)
            for sums, weights in zip(total, tried):
                short = 1 - x @ weights
                slope = np.clip(short / width, 0, 1)
                curved = x[(short > 0) & (short < width)]
                sums[0] += np.maximum(short, 0).sum()
                sums[1] += (slope * (short - width * slope / 2)).sum()
                sums[2] += slope.sum()
                sums[3:3 + d] -= slope @ x
                sums[3 + d:] += (curved.T @ curved).ravel() / width
        yield pd.DataFrame({"part": [[float(rows), *total.ravel().tolist()]]})

    parts = points.select(F.col(label).alias("y"), F.col(features).alias("x")).mapInPandas(partial, "part array<double>")
    sums = {r["k"]: r["v"] for r in parts.select(F.posexplode("part").alias("k", "v")).groupBy("k").agg(
        F.sum("v").alias("v")).collect()}
    rows = sums.get(0, 0.0)
    return np.array([sums.get(k, 0.0) for k in range(1, 1 + len(tried) * (3 + d + d * d))]).reshape(len(tried), -1) / max(rows, 1.0)


def _newton_step(weights: np.ndarray, slope: np.ndarray, curvature: np.ndarray, penalty: float,
                 caution: float) -> np.ndarray:
    """The weights that minimise the quadratic model with the penalty, one
    after the other until none moves; ``caution`` keeps them near."""
    d = len(weights)
    curvature = curvature + np.eye(d) * caution
    new, pull = weights.copy(), slope.copy()  # the model's gradient at the new weights
    for _ in range(1000):
        moved = 0.0
        for j in range(d):
            wish = new[j] - pull[j] / curvature[j, j]
            value = np.sign(wish) * max(abs(wish) - penalty / curvature[j, j], 0.0)
            if value != new[j]:
                pull += curvature[j] * (value - new[j])
                moved = max(moved, abs(value - new[j]))
                new[j] = value
        if moved <= 1e-12 * (1 + np.abs(new).max()):
            break
    return new


def fit_l1_svm(points: DataFrame, label: str, features: str, dims: int, penalty: float, tolerance: float = 0.005,
               most_passes: int = 200) -> Fit:
    """Minimise the mean hinge loss plus ``penalty`` times the sum of absolute
    weights, without an intercept; a label above 0 is the positive class.

    The hinge is rounded off over a width that shrinks, so that Newton steps
    apply; each step is one pass over the points and returns sums of the
    model's size.  The slopes of the rounded loss are a point of the dual
    problem, whose value no objective can go below.  The fit ends when the gap
    between the two is ``tolerance`` of the objective; ``RuntimeError`` if
    ``most_passes`` don't get there.  Without points all weights are 0."""
    weights, width, caution, best, bound = np.zeros(dims), 2.0, 1e-6, None, 0.0
    tried = weights[None]
    for passes in range(1, most_passes + 1):
        found = _pass(points, label, features, tried, width)
        sizes = penalty * np.abs(tried).sum(axis=1)
        for sums, size, candidate in zip(found, sizes, tried):
            if best is None or sums[0] + size < best[0]:
                best = (float(sums[0] + size), candidate)
            steepest = np.abs(sums[3:3 + dims]).max()
            bound = max(bound, float(sums[2] * min(1.0, penalty / steepest if steepest > 0 else 1.0)))
        if best[0] - bound <= tolerance * best[0]:
            return Fit(best[1], best[0], best[0] - bound, passes)
        chosen = int(np.argmin(found[:, 1] + sizes))
        weights, slopes = tried[chosen], found[chosen, 3:3 + dims]
        off = np.where(weights != 0, np.abs(slopes + penalty * np.sign(weights)), np.abs(slopes) - penalty).max()
        if off <= penalty * max(tolerance / 4, width / 8):  # solved for this width: round off less
            width, caution, tried = width / 4, 1e-6, weights[None]
            continue
        if len(tried) > 1:  # a step that doesn't help at all was too bold
            caution = caution * 30 if chosen == 0 else max(caution / 10, 1e-6)
        goal = _newton_step(weights, slopes, found[chosen, 3 + dims:].reshape(dims, dims), penalty, caution)
        tried = np.array([weights, *(weights + share * (goal - weights) for share in _STEPS)])
    raise RuntimeError(f"objective {best[0]} is not proven to be within {tolerance:.1%} of the least after {most_passes} passes")
