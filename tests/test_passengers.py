import math
import os

import duckdb
import pytest


def test_boosting_keeps_one_row_for_equal_bins(spark, monkeypatch):
    from sparklab.operators import boosting
    kept, stored = [], boosting.stored
    monkeypatch.setattr(boosting, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    points = spark.range(600).selectExpr("double(id % 3 = 1) as y", "array(double(id % 6), ln(id % 6 + 0.1), double(id % 2)) as x")
    trees = boosting.fit_boosted_trees(points, "y", "x", 3, rounds=30)
    assert kept[0].count() == 6
    assert {1} not in [set(f) for f in trees.features]  # cut as the first feature is
    got = trees.probability(points, "x").selectExpr("max(abs(y - probability))").first()[0]
    assert got < 0.1
