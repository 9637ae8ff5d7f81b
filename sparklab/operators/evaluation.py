"""Model evaluation as aggregations over a table of labels, predictions
and scores.  Curves group tied scores into one step and get their running
counts from ``ordered_index``, so no metric funnels rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import ordered_index


def _div(num: Column, den: Column) -> Column:
    return F.try_divide(num, F.when(den != 0, den))


def _div0(num: Column, den: Column) -> Column:
    """Division with 0 for a zero denominator."""
    return F.coalesce(_div(num, den), F.lit(0.0))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))


def binary_rates(df: DataFrame, label: str = "label", prediction: str = "prediction",
                 positive: float = 1.0) -> DataFrame:
    """Accuracy, TPR, FPR, TNR, FNR and precision; raises when the labels do
    not hold two classes."""
    classes = df.select(F.count_distinct(label)).collect()[0][0]
    if classes < 2:
        raise ValueError("binary rates need labels of two classes")
    pos_l, pos_p = F.col(label) == positive, F.col(prediction) == positive
    c = df.agg(F.count_if(pos_l & pos_p).alias("tp"), F.count_if(~pos_l & pos_p).alias("fp"),
               F.count_if(~pos_l & ~pos_p).alias("tn"), F.count_if(pos_l & ~pos_p).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return c.select(_div(tp + tn, tp + fp + tn + fn).alias("accuracy"), _div(tp, tp + fn).alias("tpr"),
                    _div(fp, fp + tn).alias("fpr"), _div(tn, fp + tn).alias("tnr"),
                    _div(fn, tp + fn).alias("fnr"), _div(tp, tp + fp).alias("precision"))


def per_label_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, FPR and F1 for every label value (zero
    denominators give 0), plus the label's row count ``n_label``."""
    n = df.select(F.count(F.lit(1))).scalar()
    by_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_label"),
                                     F.count_if(F.col(prediction) == F.col(label)).alias("tp"))
    by_pred = df.groupBy(F.col(prediction).alias(label)).agg(F.count(F.lit(1)).alias("n_pred"))
    m = by_label.join(by_pred, label, "left").fillna(0, ["n_pred"])
    precision = _div0(F.col("tp"), F.col("n_pred"))
    recall = _div0(F.col("tp"), F.col("n_label"))
    fpr = _div0(F.col("n_pred") - F.col("tp"), n - F.col("n_label"))
    out = m.select(label, "n_label", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    f1 = _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-label metrics averaged with weights ``n_label / n``."""
    n = df.select(F.count(F.lit(1))).scalar()
    weighted = per_label_metrics(df, label, prediction).withColumn("_w", F.col("n_label") / n)
    return weighted.agg(*[F.sum(F.col(m) * F.col("_w")).alias(m) for m in ("precision", "recall", "fpr", "f1")])


def threshold_counts(df: DataFrame, score: str = "score", label: str = "label",
                     positive: float = 1.0) -> DataFrame:
    """One row per distinct score, descending: positives and negatives at
    that score, their running totals ``cum_pos``/``cum_neg`` (rows with
    score >= threshold), the 0-based ``row_index`` and the class totals."""
    grouped = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == positive).cast("double").alias("pos"),
        F.count_if(F.col(label) != positive).cast("double").alias("neg"))
    totals = grouped.agg(F.sum("pos"), F.sum("neg"))
    ranked = ordered_index(grouped, [F.col("threshold").desc()], "row_index", running=("pos", "neg"))
    return ranked.withColumn("n_pos", totals.select("sum(pos)").scalar()).withColumn(
        "n_neg", totals.select("sum(neg)").scalar())


def threshold_metrics(counts: DataFrame, betas: dict[str, float] | None = None) -> DataFrame:
    """Precision, recall and F-beta at each threshold (0 on a zero
    denominator)."""
    betas = betas or {"f1": 1.0, "f05": 0.5}
    p = _div0(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    r = _div0(F.col("cum_pos"), F.col("n_pos"))
    out = counts.select("threshold", p.alias("precision"), r.alias("recall"))
    for name, b in betas.items():
        b2 = b * b
        out = out.withColumn(name, _div0((1 + b2) * F.col("precision") * F.col("recall"),
                                         b2 * F.col("precision") + F.col("recall")))
    return out


def pr_curve(counts: DataFrame) -> DataFrame:
    """Precision-recall points from (0, first precision) and the trapezoid
    area; each point's predecessor is read from its own running counts."""
    prec = _div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    prev_pos, prev_neg = F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg")
    prev_prec = F.coalesce(_div(prev_pos, prev_pos + prev_neg), prec)
    pts = counts.select((F.col("row_index") + 1).cast("int").alias("step"),
                        _div(F.col("cum_pos"), F.col("n_pos")).alias("recall"), prec.alias("precision"),
                        (_div(F.col("pos"), F.col("n_pos")) * (prec + prev_prec) / 2).alias("_area"))
    area = pts.select(F.sum("_area")).scalar()
    first = pts.where(F.col("step") == 1).select(F.lit(0).alias("step"), F.lit(0.0).alias("recall"),
                                                 "precision", F.lit(0.0).alias("_area"))
    return pts.unionByName(first).select("step", "recall", "precision", area.alias("area"))


def roc_curve(counts: DataFrame) -> DataFrame:
    """ROC points from (0, 0) to (1, 1) and the trapezoid AUC; tied scores
    are one step, so row order never changes the area."""
    tpr = _div(F.col("cum_pos"), F.col("n_pos"))
    prev_tpr = _div(F.col("cum_pos") - F.col("pos"), F.col("n_pos"))
    pts = counts.select((F.col("row_index") + 1).cast("int").alias("step"),
                        _div(F.col("cum_neg"), F.col("n_neg")).alias("fpr"), tpr.alias("tpr"),
                        (_div(F.col("neg"), F.col("n_neg")) * (tpr + prev_tpr) / 2).alias("_area"))
    auc = pts.select(F.sum("_area")).scalar()
    origin = pts.where(F.col("step") == 1).select(F.lit(0).alias("step"), F.lit(0.0).alias("fpr"),
                                                  F.lit(0.0).alias("tpr"), F.lit(0.0).alias("_area"))
    return pts.unionByName(origin).select("step", "fpr", "tpr", auc.alias("auc"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R^2 and explained variance in one aggregation."""
    err = F.col(label) - F.col(prediction)
    m = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
               F.var_pop(label).alias("_vl"), F.var_pop(prediction).alias("_vp"),
               F.avg(prediction).alias("_mp"), F.avg(label).alias("_ml"))
    return m.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    (F.lit(1.0) - _div(F.col("mse"), F.col("_vl"))).alias("r2"),
                    (F.col("_vp") + (F.col("_mp") - F.col("_ml")) ** 2).alias("explained_variance"))
