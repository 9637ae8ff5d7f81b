import pytest

from sparklab.operators import evaluation as ev

def _df(spark, rows):
    return spark.createDataFrame(rows, "label double, prediction double, score double")


def test_rates_by_hand(spark):
    # Three of four positives and two of three negatives are right; one of 12 pairs is ordered wrongly.
    df = _df(spark, [(1.0, 1.0, .8), (1.0, 1.0, .75), (1.0, 1.0, .55), (1.0, 0.0, .35),
                     (0.0, 1.0, .5), (0.0, 0.0, .3), (0.0, 0.0, .05)])
    r = ev.binary_rates(df).collect()[0]
    assert (r.accuracy, r.tpr, r.fpr, r.tnr, r.fnr, r.precision) == pytest.approx((5 / 7, 3 / 4, 1 / 3, 2 / 3, 1 / 4, 3 / 4))
    m = ev.regression_metrics(df).collect()[0]
    assert (m.mse, m.mae, m.rmse) == pytest.approx((2 / 7, 2 / 7, (2 / 7) ** 0.5))
    assert ev.roc_curve(ev.threshold_counts(df)).collect()[0].auc == pytest.approx(11 / 12)


def test_binary_rates_need_two_classes(spark):
    with pytest.raises(ValueError):
        ev.binary_rates(_df(spark, [(1.0, 1.0, 0.5), (1.0, 0.0, 0.2)]))


def test_tied_scores(spark):
    df = _df(spark, [(0.0, 0.0, .9), (1.0, 0.0, .9), (1.0, 0.0, .6), (0.0, 0.0, .2)])
    counts = ev.threshold_counts(df)
    assert ev.roc_curve(counts).collect()[0].auc == pytest.approx(0.625)
    pr = sorted(ev.pr_curve(counts).collect(), key=lambda r: r.step)
    assert pr[0].area == pytest.approx(0.541667, abs=1e-6)
    assert (pr[0].recall, pr[0].precision) == (0.0, 0.5)


def test_running_index_over_many_partitions(spark):
    from pyspark.sql import functions as F
    from sparklab.operators.ranking import ordered_index
    df = spark.range(0, 5000, numPartitions=7).withColumn("v", (F.col("id") % 13).cast("double"))
    out = ordered_index(df, [F.col("id").desc()], "i", running=("v",)).orderBy("i").collect()
    assert [r.i for r in out] == list(range(5000))
    total = 0.0
    for r in out:
        total += r.id % 13
        assert r.cum_v == total
