import itertools

import numpy as np
import pytest

from sparklab.operators.svm import fit_l1_svm
from sparklab.plans.points import points_linear_svm_l1


def least_objective(x, y, penalty):
    """Of two weights: the objective is linear between the lines where a point
    meets its margin or a weight is 0, so its minimum lies where two cross."""
    lines = [(*(s * r), 1.0) for r, s in zip(x, y)] + [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0)]
    best = np.inf
    for (a, b, e), (c, d, f) in itertools.combinations(lines, 2):
        if abs(a * d - b * c) > 1e-9:
            w = np.array([e * d - b * f, a * f - e * c]) / (a * d - b * c)
            best = min(best, np.maximum(1 - y * (x @ w), 0).mean() + penalty * np.abs(w).sum())
    return best


@pytest.mark.parametrize("penalty", [0.02, 0.3])
def test_l1_svm_reaches_the_minimum(spark, penalty):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(40, 2))
    y = np.where(x[:, 0] + 0.4 * draw.normal(size=40) > 0, 1.0, -1.0)
    points = spark.createDataFrame([(int(s > 0), r.tolist()) for r, s in zip(x, y)], "y int, x array<double>")
    fit = fit_l1_svm(points, "y", "x", 2, penalty)
    least = least_objective(x, y, penalty)
    assert least <= fit.objective + 1e-12 and fit.objective <= 1.005 * least and fit.gap <= 0.005 * fit.objective
    at = np.maximum(1 - y * (x @ fit.weights), 0).mean() + penalty * np.abs(fit.weights).sum()
    assert abs(at - fit.objective) < 1e-9


def test_l1_svm_without_signal_or_points(spark):
    points = spark.createDataFrame([(i % 2, [1.0, 0.0]) for i in range(10)], "y int, x array<double>")
    assert fit_l1_svm(points, "y", "x", 2, 0.1).weights.tolist() == [0, 0]
    assert fit_l1_svm(points.where("false"), "y", "x", 2, 0.1).objective == 0


def test_points_svm_rows(spark, small_dir):
    rows = points_linear_svm_l1(spark, small_dir).collect()
    assert len(rows) == len({r.point_id for r in rows}) > 100
    assert all(r.prediction == int(r.margin > 0) for r in rows)
    assert {r.zero_weights for r in rows} == {7}
    hinge = np.mean([max(0, 1 - (1 if r.y else -1) * r.margin) for r in rows])
    assert hinge < 0.21
