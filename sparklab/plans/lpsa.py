"""Regression jobs over labelled dense points (``lpsa_points``: a real
label and eight features).  Lines without a numeric label and exactly
eight numeric features are skipped."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession

from ..operators.features import seeded_split
from ..operators.models import with_vector
from ..session import work_dir
from ..sources.parsers import format_labeled_points, parse_labeled_points, parse_lpsa_lines
from ..sources.tables import read_table
from ..sources.text import read_lines, write_text

SEED = 42


def lpsa_points(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = parse_lpsa_lines(read_table(spark, data_dir, "lpsa_points"))
    return with_vector(accepted, "features", "fv")


def lpsa_text_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the points as text lines ``(label,[f1,...,f8])`` to ``path``, by
    default a new folder under the checkpoint folder, and read them back."""
    path = path or work_dir(spark, "lpsa_text")
    accepted, _ = parse_lpsa_lines(read_table(spark, data_dir, "lpsa_points"))
    write_text(format_labeled_points(accepted), path)
    return parse_labeled_points(read_lines(spark, [path]))


def lpsa_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares without intercept or penalty, solved through the
    normal equations (one pass builds the 8 x 8 system)."""
    model = LinearRegression(featuresCol="fv", fitIntercept=False, regParam=0.0,
                             solver="normal").fit(lpsa_points(spark, data_dir))
    return spark.createDataFrame([(i, float(c)) for i, c in enumerate(model.coefficients)],
                                 "feature int, coefficient double")


def _holdout(spark, data_dir, estimator):
    train, test = seeded_split(lpsa_points(spark, data_dir), "point_id", SEED, 0.7)
    return estimator.fit(train).transform(test).select("point_id", "label", "prediction")


def lpsa_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-impurity tree of depth 5 (32 bins) on 70%, scored on 30%."""
    return _holdout(spark, data_dir, DecisionTreeRegressor(featuresCol="fv", impurity="variance",
                                                           maxDepth=5, maxBins=32, seed=SEED))


def lpsa_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three variance trees of depth 4."""
    return _holdout(spark, data_dir, RandomForestRegressor(featuresCol="fv", numTrees=3, maxDepth=4,
                                                           impurity="variance", seed=SEED))


def lpsa_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss boosting, 3 rounds of depth 5."""
    return _holdout(spark, data_dir, GBTRegressor(featuresCol="fv", lossType="squared", maxIter=3,
                                                  maxDepth=5, seed=SEED))


def lpsa_holdout_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of 12 linear-regression settings on one seeded 80/20 split,
    scored by validation RMSE; the best setting is refitted on all points
    and saved."""
    points = lpsa_points(spark, data_dir)
    lr = LinearRegression(featuresCol="fv")
    regs, intercepts, mixes = [0.1, 0.01], [True, False], [0.0, 0.5, 1.0]
    grid = (ParamGridBuilder().addGrid(lr.regParam, regs).addGrid(lr.fitIntercept, intercepts)
            .addGrid(lr.elasticNetParam, mixes).build())
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=SEED,
                               evaluator=RegressionEvaluator(metricName="rmse"))
    fitted = tvs.fit(points)
    rows = [(float(m[lr.regParam]), bool(m[lr.fitIntercept]), float(m[lr.elasticNetParam]), float(v))
            for m, v in zip(grid, fitted.validationMetrics)]
    best = min(range(len(rows)), key=lambda i: rows[i][3])
    reg, intercept, mix, _ = rows[best]
    refit = LinearRegression(featuresCol="fv", regParam=reg, fitIntercept=intercept,
                             elasticNetParam=mix).fit(points)
    refit.write().save(work_dir(spark, "lpsa_chosen_model"))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "reg double, intercept boolean, mix double, rmse double, chosen boolean")


LPSA_TEXT_ROUNDTRIP_SQL = r"""
WITH parts AS (
  SELECT trim(split_part(line, ',', 1), ' ') AS label,
         regexp_split_to_array(trim(substr(line, strpos(line, ',') + 1), ' '), ' +') AS features
  FROM lpsa_points WHERE contains(line, ','))
SELECT label::DOUBLE AS label, list_transform(features, lambda f: f::DOUBLE) AS features
FROM parts
WHERE len(features) = 8 AND len(list_filter(list_append(features, label), lambda f:
  regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'))) = 9"""
