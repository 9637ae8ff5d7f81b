"""Jobs over labelled LIBSVM points (``libsvm_points``): matrix views,
statistics, decompositions and classifiers.  Points are dense 20-value
vectors (absent entries 0); the binary target is ``y = 1`` for labels 1
and 2."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import IndexToString, PCA, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matrix as mx
from ..operators.features import seeded_split
from ..operators.models import probability_of, save_and_reload, with_vector
from ..operators.svm import fit_l1_svm
from ..operators.tiles import multiply_tiles, to_tiles, transpose_tiles
from ..session import stored, work_dir
from ..sources.parsers import dense_from_sparse, parse_libsvm_lines
from ..sources.tables import read_table, save_table

DIMS = 20
SEED = 42


def sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_libsvm_lines(read_table(spark, data_dir, "libsvm_points"))


def dense_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(point_id, label, y, x array<double>, features vector)``."""
    pts = sparse_points(spark, data_dir).select(
        "point_id", "label", F.when(F.col("label").isin(1.0, 2.0), 1).otherwise(0).alias("y"),
        dense_from_sparse(DIMS).alias("x"))
    return with_vector(pts, "x", "features")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.entries_from_sparse(sparse_points(spark, data_dir), "point_id")


def points_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension mean, sample variance and non-zero count, from the
    stored entries only (work follows the non-zeros)."""
    n = sparse_points(spark, data_dir).select(F.count(F.lit(1))).scalar()
    return mx.column_stats(_entries(spark, data_dir), n, DIMS)


def points_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (largest id + 1), columns, points and stored entries."""
    pts = sparse_points(spark, data_dir)
    n_points = pts.select(F.count(F.lit(1))).scalar()
    return mx.shape(_entries(spark, data_dir)).select(
        F.col("n_rows").cast("bigint"), F.col("n_cols").cast("bigint"),
        n_points.alias("n_points"), "n_entries")


def points_entries_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries transposed so dimensions are rows, gathered per dimension."""
    rows = mx.entries_to_rows(mx.transpose(_entries(spark, data_dir)))
    return rows.select(F.col("i").cast("int").alias("dim"), F.col("j").cast("array<bigint>").alias("point_ids"),
                       "values")


def points_tile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transposed point matrix times itself, on tiles: for each pair of
    dimensions the sum of their products over all points."""
    matrix = to_tiles(_entries(spark, data_dir))
    product = multiply_tiles(transpose_tiles(matrix), matrix)
    return product.select(F.col("i").cast("int").alias("dim_a"), F.col("j").cast("int").alias("dim_b"),
                          F.col("value").alias("product"))


def points_matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point times the fixed 20 x 3 matrix ``B[d][c] = (d mod 3 == c)``."""
    b = [[1.0 if d % 3 == c else 0.0 for c in range(3)] for d in range(DIMS)]
    return dense_points(spark, data_dir).select("point_id", mx.multiply_small(F.col("x"), b).alias("product"))


def points_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine of every pair of dimensions that share a point."""
    return mx.column_similarities(_entries(spark, data_dir))


def points_column_similarities_sampled(spark: SparkSession, data_dir: str,
                                       threshold: float = 0.1) -> DataFrame:
    """Sampled (DIMSUM) cosine estimates, reliable above ``threshold``."""
    return mx.column_similarities_sampled(_entries(spark, data_dir), threshold, SEED)


def points_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of every pair of dimensions; the
    20 x 20 result is model-sized, the ranking behind Spearman is a
    distributed sort."""
    pts = dense_points(spark, data_dir)
    mats = {m: Correlation.corr(pts, "features", m).collect()[0][0].toArray() for m in ("pearson", "spearman")}
    rows = [(i, j, *(None if np.isnan(mats[m][i, j]) else float(mats[m][i, j]) for m in ("pearson", "spearman")))
            for i in range(DIMS) for j in range(DIMS)]
    return spark.createDataFrame(rows, "i int, j int, pearson double, spearman double")


def points_pca(spark: SparkSession, data_dir: str, k: int = 3,
               component_table: str = "points_pca_components") -> DataFrame:
    """Projection on the top ``k`` principal components (rows not centred);
    components and their variances are saved as a table."""
    pts = dense_points(spark, data_dir)
    model = PCA(k=k, inputCol="features", outputCol="_proj").fit(pts)
    pc = model.pc.toArray()
    n = pts.select(F.count(F.lit(1))).scalar()
    col_var = mx.column_stats(_entries(spark, data_dir), n, DIMS).agg(F.sum("variance")).collect()[0][0]
    ratios = model.explainedVariance.toArray()
    comps = [(c, [float(v) for v in pc[:, c]], float(ratios[c]), float(ratios[c] * col_var)) for c in range(k)]
    save_table(spark.createDataFrame(comps, "component int, vector array<double>, ratio double, variance double"),
               component_table)
    return model.transform(pts).select("point_id", "label", vector_to_array("_proj").alias("projection"))


def points_svd(spark: SparkSession, data_dir: str, k: int = 5,
               u_table: str = "points_svd_u", v_table: str = "points_svd_v") -> DataFrame:
    """Top ``k`` singular values; U (distributed, one row per point) and V
    are saved as tables."""
    pts = dense_points(spark, data_dir)
    sigma, v, u_expr = mx.svd_from_gram(pts, F.col("x"), DIMS, k)
    save_table(pts.select("point_id", u_expr.alias("u")), u_table)
    save_table(spark.createDataFrame([(d, [float(x) for x in v[d]]) for d in range(DIMS)],
                                     "dim int, v array<double>"), v_table)
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)], "index int, sigma double")


def points_logistic(spark: SparkSession, data_dir: str, reg: float = 0.3, mix: float = 0.8,
                    iterations: int = 10, threshold: float = 0.5) -> DataFrame:
    """Binary elastic-net logistic regression on all points."""
    pts = dense_points(spark, data_dir)
    model = LogisticRegression(labelCol="y", regParam=reg, elasticNetParam=mix, maxIter=iterations,
                               threshold=threshold).fit(pts)
    p = probability_of("probability", 1)
    return model.transform(pts).select("point_id", "y", p.alias("probability"),
                                       F.when(p > threshold, 1).otherwise(0).alias("prediction"))


def points_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression over the three classes."""
    pts = dense_points(spark, data_dir)
    model = LogisticRegression(labelCol="label", family="multinomial", maxIter=100).fit(pts)
    return model.transform(pts).select("point_id", "label", vector_to_array("probability").alias("probabilities"),
                                       "prediction")


def points_linear_svm(spark: SparkSession, data_dir: str, iterations: int = 100, reg: float = 0.01) -> DataFrame:
    """Hinge-loss linear SVM (L2) on the binary target, with raw margins."""
    pts = dense_points(spark, data_dir)
    model = LinearSVC(labelCol="y", maxIter=iterations, regParam=reg).fit(pts)
    margin = vector_to_array("rawPrediction")[1]
    return model.transform(pts).select("point_id", "y", margin.alias("margin"),
                                       F.when(margin > 0, 1).otherwise(0).alias("prediction"))


def points_linear_svm_l1(spark: SparkSession, data_dir: str, penalty: float = 0.1) -> DataFrame:
    """Linear SVM whose L1 penalty sets weights to exactly 0, without an
    intercept; ``zero_weights`` says how many.  Its objective is proven to be
    within half a percent of the least possible one."""
    pts = stored(dense_points(spark, data_dir).select("point_id", "y", "x"), "points_svm")
    weights = fit_l1_svm(pts, "y", "x", DIMS, penalty).weights
    margin = mx.multiply_small(F.col("x"), weights[:, None].tolist())[0]
    return pts.select("point_id", "y", margin.alias("margin")).select(
        "point_id", "y", "margin", F.when(F.col("margin") > 0, 1).otherwise(0).alias("prediction"),
        F.lit(int((weights == 0).sum())).alias("zero_weights"))


def _split(spark, data_dir, fraction):
    return seeded_split(dense_points(spark, data_dir), "point_id", SEED, fraction)


def points_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree (depth 5, 32 bins), scored on a held-out 30%."""
    train, test = _split(spark, data_dir, 0.7)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=SEED).fit(train)
    return model.transform(test).select("point_id", "label", "prediction")


def points_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three gini trees of depth 4 with automatic feature subsets."""
    train, test = _split(spark, data_dir, 0.7)
    model = RandomForestClassifier(numTrees=3, impurity="gini", maxDepth=4, maxBins=32,
                                   featureSubsetStrategy="auto", seed=SEED).fit(train)
    return model.transform(test).select("point_id", "label", "prediction")


def points_gbt_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting with logistic loss, 3 rounds of depth 5, binary target."""
    train, test = _split(spark, data_dir, 0.7)
    model = GBTClassifier(labelCol="y", lossType="logistic", maxIter=3, maxDepth=5, seed=SEED).fit(train)
    return model.transform(test).select("point_id", "y", F.col("prediction").cast("int").alias("prediction"))


def points_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network 20-5-4-3 on 60%, scored on 40%."""
    train, test = _split(spark, data_dir, 0.6)
    model = MultilayerPerceptronClassifier(layers=[DIMS, 5, 4, 3], blockSize=128, maxIter=100,
                                           seed=SEED).fit(train)
    scored = model.transform(test).select("point_id", "label", "prediction")
    acc = scored.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).scalar()
    return scored.withColumn("accuracy", acc)


def points_indexed_gbt(spark: SparkSession, data_dir: str,
                       importance_table: str = "points_gbt_importances") -> DataFrame:
    """Label and feature indexing, 10 boosting rounds, labels restored; the
    feature importances are saved as a table and the trees as text."""
    pts = dense_points(spark, data_dir).withColumn("y_text", F.col("y").cast("string"))
    train, test = seeded_split(pts, "point_id", SEED, 0.7)
    labels = StringIndexer(inputCol="y_text", outputCol="y_index").fit(pts)
    pipeline = Pipeline(stages=[
        labels,
        VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4),
        GBTClassifier(labelCol="y_index", featuresCol="indexed", maxIter=10, seed=SEED),
        IndexToString(inputCol="prediction", outputCol="y_restored", labels=labels.labels)])
    model = pipeline.fit(train)
    gbt = model.stages[2]
    importances = gbt.featureImportances.toArray()
    save_table(spark.createDataFrame([(d, float(importances[d])) for d in range(DIMS)],
                                     "dim int, importance double"), importance_table)
    spark.createDataFrame([(gbt.toDebugString,)], "value string").write.text(work_dir(spark, "points_gbt_trees"))
    return model.transform(test).select("point_id", "y", F.col("y_restored").cast("int").alias("predicted_y"))


def _clusters(spark, data_dir, estimator, centre_table):
    pts = dense_points(spark, data_dir)
    model = estimator.fit(pts)
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    save_table(spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>"), centre_table)
    cost = float(model.summary.trainingCost)
    return model.transform(pts).select("point_id", F.col("prediction").cast("int").alias("cluster"),
                                       F.lit(cost).alias("cost"))


def points_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means (at most 20 iterations); centres saved as a table."""
    return _clusters(spark, data_dir, KMeans(k=2, maxIter=20, seed=SEED), "points_kmeans_centres")


def points_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster bisecting k-means; centres saved as a table."""
    return _clusters(spark, data_dir, BisectingKMeans(k=2, seed=SEED), "points_bisecting_centres")


def points_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted logistic model and an unfitted pipeline, reload both by
    their own types and score every point with the reloaded model."""
    pts = dense_points(spark, data_dir)
    lr = LogisticRegression(labelCol="y", regParam=0.3, elasticNetParam=0.8, maxIter=10)
    model = lr.fit(pts)
    loaded, _ = save_and_reload(model, LogisticRegressionModel, spark, "points_logistic_model")
    save_and_reload(Pipeline(stages=[lr]), Pipeline, spark, "points_logistic_pipeline")
    p = probability_of("probability", 1)
    return loaded.transform(pts).select("point_id", p.alias("probability"),
                                        F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


_ENTRIES_SQL = """
WITH k AS (
  SELECT point_id, string_split_regex(trim(line, ' '), ' +') AS toks FROM libsvm_points
  WHERE trim(line, ' ') <> '' AND NOT starts_with(trim(line, ' '), '#')),
e AS (
  SELECT point_id AS i, split_part(t, ':', 1)::INTEGER - 1 AS j, split_part(t, ':', 2)::DOUBLE AS value
  FROM (SELECT point_id, unnest(toks[2:]) AS t FROM k)),
nz AS (SELECT * FROM e WHERE value <> 0)"""

POINTS_COLUMN_SUMMARY_SQL = _ENTRIES_SQL + """,
d AS (SELECT range::INTEGER AS dim FROM range(20)),
n AS (SELECT count(*) AS n FROM k)
SELECT d.dim, coalesce(sum(nz.value), 0) / n.n AS mean,
       (coalesce(sum(nz.value * nz.value), 0) - n.n * (coalesce(sum(nz.value), 0) / n.n) ^ 2) / (n.n - 1) AS variance,
       count(nz.value) AS nonzeros
FROM d CROSS JOIN n LEFT JOIN nz ON nz.j = d.dim GROUP BY d.dim, n.n"""

POINTS_MATRIX_SHAPE_SQL = _ENTRIES_SQL + """
SELECT (max(i) + 1)::BIGINT AS n_rows, (max(j) + 1)::BIGINT AS n_cols, (SELECT count(*) FROM k) AS n_points,
       count(*) AS n_entries FROM nz"""

POINTS_ENTRIES_TRANSPOSED_SQL = _ENTRIES_SQL + """
SELECT j::INTEGER AS dim, list(i ORDER BY i) AS point_ids, list(value ORDER BY i) AS "values"
FROM nz GROUP BY j"""

POINTS_TILE_PRODUCTS_SQL = _ENTRIES_SQL + """
SELECT a.j AS dim_a, b.j AS dim_b, sum(a.value * b.value) AS product
FROM nz a JOIN nz b ON a.i = b.i GROUP BY 1, 2 HAVING sum(a.value * b.value) <> 0"""

POINTS_MATRIX_MULTIPLY_SQL = _ENTRIES_SQL + """
SELECT k.point_id,
       [coalesce(sum(value) FILTER (WHERE j % 3 = 0), 0), coalesce(sum(value) FILTER (WHERE j % 3 = 1), 0),
        coalesce(sum(value) FILTER (WHERE j % 3 = 2), 0)] AS product
FROM k LEFT JOIN e ON e.i = k.point_id GROUP BY k.point_id"""

POINTS_COLUMN_SIMILARITIES_SQL = _ENTRIES_SQL + """,
norms AS (SELECT j, sqrt(sum(value * value)) AS n FROM nz GROUP BY j),
dots AS (SELECT a.j AS i, b.j AS j, sum(a.value * b.value) AS dot FROM nz a JOIN nz b ON a.i = b.i AND a.j < b.j
         GROUP BY 1, 2)
SELECT dots.i::INTEGER AS i, dots.j::INTEGER AS j, dot / (na.n * nb.n) AS cosine
FROM dots JOIN norms na ON na.j = dots.i JOIN norms nb ON nb.j = dots.j"""
