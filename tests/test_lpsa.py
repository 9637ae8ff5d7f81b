import numpy as np
import pytest

from sparklab.plans import lpsa as plans


def _xy(spark, data_dir):
    rows = plans.lpsa_points(spark, data_dir).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_least_squares_coefficients(spark, small_dir):
    x, y = _xy(spark, small_dir)
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r.coefficient for r in sorted(plans.lpsa_linear_regression(spark, small_dir).collect(),
                                         key=lambda r: r.feature)]
    assert got == pytest.approx(list(ref), rel=1e-6, abs=1e-8)


@pytest.mark.parametrize("job", [plans.lpsa_tree_regressor, plans.lpsa_forest_regressor,
                                 plans.lpsa_gbt_regressor])
def test_regressors_beat_variance(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    labels = np.array([r.label for r in rows])
    preds = np.array([r.prediction for r in rows])
    assert np.mean((labels - preds) ** 2) < np.var(labels)


def test_holdout_chooses_minimum(spark, small_dir):
    rows = plans.lpsa_holdout_selection(spark, small_dir).collect()
    assert len(rows) == 12
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].rmse == min(r.rmse for r in rows)
