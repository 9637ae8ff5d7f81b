import numpy as np
from pyspark.sql import functions as F

from sparklab.operators.boosting import fit_boosted_trees


def points(spark, n, seed):
    """Made up: the label needs both features together."""
    draw = np.random.default_rng(seed)
    x = draw.uniform(-1, 1, (n, 3))
    y = (x[:, 0] * x[:, 1] > 0) ^ (draw.uniform(size=n) < 0.05)
    return spark.createDataFrame([(int(b), a.tolist()) for a, b in zip(x, y)], "y int, x array<double>")


def test_boosting_learns_an_interaction_in_any_number_of_tasks(spark):
    train, test = points(spark, 1500, 1), points(spark, 500, 2)
    trees = fit_boosted_trees(train, "y", "x", 3, rounds=60, depth=3, rounds_per_stage=25)
    assert len(trees.values) == 60
    scored = trees.probability(test, "x")
    assert scored.columns == ["y", "x", "probability"]
    assert scored.select(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("y")).cast("int"))).first()[0] > 0.88
    few = [fit_boosted_trees(train, "y", "x", 3, rounds=3, depth=2, rounds_per_stage=2, rows_per_task=n) for n in (2000, 400)]
    rows = np.random.default_rng(3).uniform(-1, 1, (200, 3))
    assert np.allclose(few[0].margins(rows), few[1].margins(rows))  # one task, and four that share their histograms


def test_a_single_round_is_the_newton_step(spark):
    rows = spark.createDataFrame([(1, [0.0])] * 30 + [(0, [0.0])] * 10 + [(0, [5.0])] * 40, "y int, x array<double>")
    trees = fit_boosted_trees(rows, "y", "x", 1, rounds=1, depth=1, rate=0.5, penalty=2.0)
    low, high = trees.margins(np.array([[0.0], [5.0]]))
    # Slopes are 0.5 - y and curvatures 0.25 while all probabilities are a half.
    assert np.isclose(low, 0.5 * (30 - 10) * 0.5 / (40 * 0.25 + 2)) and np.isclose(high, -0.5 * 40 * 0.5 / (40 * 0.25 + 2))


def test_boosting_without_rows_or_with_gaps(spark):
    none = spark.createDataFrame([], "y int, x array<double>")
    assert fit_boosted_trees(none, "y", "x", 2, rounds=3).margins(np.zeros((2, 2))).tolist() == [0, 0]
    gaps = spark.createDataFrame([(i % 2, [float("nan") if i % 2 else 1.0]) for i in range(40)], "y int, x array<double>")
    trees = fit_boosted_trees(gaps, "y", "x", 1, rounds=5, depth=1)
    assert trees.margins(np.array([[np.nan]]))[0] > 0 > trees.margins(np.array([[1.0]]))[0]
