"""Distributed matrices as DataFrames.

A row matrix is ``(row_id, values array<double>)``; a coordinate matrix is
``(i, j, value)``.  Operations whose result is model-sized (a d x d Gram
matrix, d small) aggregate in one pass and solve the small problem on the
driver; everything row-sized stays distributed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pairs import pairs_within_key


def entries_from_sparse(df: DataFrame, row_id: str, indices: str = "indices",
                        values: str = "values") -> DataFrame:
    """Coordinate entries ``(i, j, value)`` of the stored non-zero values."""
    return (df.select(F.col(row_id).alias("i"), F.inline(F.arrays_zip(
        F.col(indices).alias("j"), F.col(values).alias("value"))))
        .where(F.col("value") != 0))


def transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def entries_to_rows(entries: DataFrame) -> DataFrame:
    """Entries gathered into one row per ``i`` with ascending ``j``."""
    return entries.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "value"))).alias("_e")).select(
        "i", F.col("_e.j").alias("j"), F.col("_e.value").alias("values"))


def shape(entries: DataFrame) -> DataFrame:
    return entries.agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"),
                       F.count(F.lit(1)).alias("n_entries"))


def column_stats(entries: DataFrame, n_rows: Column | int, n_cols: int) -> DataFrame:
    """Mean, sample variance and non-zero count of each column of a sparse
    matrix with ``n_rows`` rows (absent entries are zeros)."""
    n = n_rows if isinstance(n_rows, Column) else F.lit(n_rows)
    per = entries.groupBy(F.col("j").cast("int").alias("dim")).agg(
        F.count("value").cast("double").alias("_m"), F.avg("value").alias("_a"), F.var_pop("value").alias("_v"),
        F.count_if(F.col("value") != 0).alias("nonzeros"))
    dims = entries.sparkSession.range(n_cols).select(F.col("id").cast("int").alias("dim"))
    full = dims.join(per, "dim", "left").fillna(0, ["_m", "_a", "_v", "nonzeros"])
    # Squared distances among the stored values, and of their mean to the zeros.
    spread = F.col("_m") * F.col("_v") + F.col("_m") * (n - F.col("_m")) / n * F.col("_a") * F.col("_a")
    return full.select("dim", (F.col("_m") * F.col("_a") / n).alias("mean"),
                       F.try_divide(spread, F.when(n > 1, n - 1)).alias("variance"),
                       F.col("nonzeros").cast("bigint"))


def gram(entries: DataFrame, d: int) -> np.ndarray:
    """``A^T A`` (d x d, model-sized) from coordinate entries: products of
    the stored values that share a row (pairs inside each row, hot rows
    salted) summed per column pair, plus the squared norms on the diagonal.
    The work follows the non-zeros, not ``rows x d^2``."""
    pairs = pairs_within_key(entries.select("i", "j", "value"), "i", "j", ["value"])
    off = pairs.groupBy("j_a", "j_b").agg(F.sum(F.col("value_a") * F.col("value_b")).alias("g"))
    diag = entries.groupBy("j").agg(F.sum(F.col("value") * F.col("value")).alias("g"))
    g = np.zeros((d, d))
    for r in off.collect():
        g[r["j_a"], r["j_b"]] = g[r["j_b"], r["j_a"]] = r["g"]
    for r in diag.collect():
        g[r["j"], r["j"]] = r["g"]
    return g


def gram_dense(df: DataFrame, vec: Column, d: int) -> np.ndarray:
    """``A^T A`` of a dense row matrix with few columns in one pass: each
    Arrow batch contributes ``X^T X`` computed with NumPy inside its task,
    and Spark sums the ``d * d`` partial products (a partial aggregation per
    partition, then one small merge)."""
    def partial(batches):
        for b in batches:
            x = np.array(b["v"].tolist(), dtype=float).reshape(-1, d)
            yield pd.DataFrame({"g": [(x.T @ x).ravel().tolist()]})
    parts = df.select(vec.alias("v")).mapInPandas(partial, "g array<double>")
    cells = parts.select(F.posexplode("g").alias("k", "g")).groupBy("k").agg(F.sum("g").alias("g"))
    g = np.zeros(d * d)
    for r in cells.collect():
        g[r["k"]] = r["g"]
    return g.reshape(d, d)


def multiply_small(vec: Column, b: Sequence[Sequence[float]]) -> Column:
    """Row vector times a small literal matrix ``b`` (d x k) as an array of k."""
    k = len(b[0])
    cols = [F.array(*[F.lit(float(row[c])) for row in b]) for c in range(k)]
    return F.array(*[F.aggregate(F.zip_with(vec, col, lambda p, q: p * q), F.lit(0.0), lambda a, v: a + v)
                     for col in cols])


def svd_from_gram(df: DataFrame, vec: Column, d: int, k: int):
    """Truncated SVD of a tall dense row matrix (``vec`` holds each row):
    eigen-decompose the d x d Gram matrix;
    singular values are the square roots of its top-k eigenvalues, V its
    eigenvectors, and ``U = A V diag(1/sigma)`` is computed row by row on
    the executors.  Requires ``k <= d``."""
    if k > d:
        raise ValueError(f"k={k} exceeds the {d} columns")
    vals, vecs = np.linalg.eigh(gram_dense(df, vec, d))
    order = np.argsort(vals)[::-1][:k]
    sigma = np.sqrt(np.clip(vals[order], 0.0, None))
    v = vecs[:, order]
    scaled = [[float(v[r, c] / sigma[c]) if sigma[c] > 0 else 0.0 for c in range(k)] for r in range(d)]
    return sigma, v, multiply_small(vec, scaled)


def column_similarities(entries: DataFrame) -> DataFrame:
    """Exact cosine of every column pair ``i < j`` that shares a row.

    Pairs are formed inside each row (bounded by the row's non-zeros, hot
    rows salted), summed with a map-side partial aggregation and divided by
    the column norms."""
    pairs = pairs_within_key(entries.select("i", "j", "value"), "i", "j", ["value"])
    dots = pairs.groupBy(F.col("j_a").alias("a"), F.col("j_b").alias("b")).agg(
        F.sum(F.col("value_a") * F.col("value_b")).alias("_dot"))
    norms = entries.groupBy("j").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_n"))
    na = norms.select(F.col("j").alias("a"), F.col("_n").alias("_na"))
    nb = norms.select(F.col("j").alias("b"), F.col("_n").alias("_nb"))
    return dots.join(na, "a").join(nb, "b").select(
        F.col("a").cast("int").alias("i"), F.col("b").cast("int").alias("j"),
        (F.col("_dot") / (F.col("_na") * F.col("_nb"))).alias("cosine"))


def column_similarities_sampled(entries: DataFrame, threshold: float, seed: int = 42,
                                rel_error: float = 0.2, z: float = 4.0) -> DataFrame:
    """Sampled estimate of column cosines in the manner of DIMSUM (Zadeh and
    Goel, 2013): each stored value of column c is kept with probability
    ``p_c`` and scaled by ``1 / (p_c ||c||)``, so the sum of products of
    kept pairs in a row is an unbiased estimate of cos(i, j).

    The keep probabilities come from a variance bound rather than a fixed
    oversampling constant, which also holds for mixed-sign data: with
    ``s_c = max_r a_rc^2 / ||c||^2`` the estimate's variance is at most
    ``(1 / (p_i p_j) - 1) * min(s_i, s_j)``, so
    ``p_c = 1 / sqrt(1 + sigma^2 / s_c)`` with
    ``sigma = rel_error * threshold / z`` keeps every pair's standard error
    below ``sigma`` (``z`` standard errors fit in the allowed error at the
    threshold).  Tall matrices have small ``s_c`` and are sampled hard;
    short ones are kept almost whole."""
    sigma2 = (rel_error * threshold / z) ** 2
    stats = entries.groupBy("j").agg(F.sum(F.col("value") * F.col("value")).alias("_q"),
                                     F.max(F.col("value") * F.col("value")).alias("_m"))
    stats = stats.select("j", F.sqrt("_q").alias("_n"),
                         (F.lit(1.0) / F.sqrt(F.lit(1.0) + F.lit(sigma2) * F.col("_q") / F.col("_m"))).alias("_p"))
    kept = (entries.join(stats, "j")
            .where(F.rand(seed) < F.col("_p"))
            .select("i", "j", (F.col("value") / (F.col("_p") * F.col("_n"))).alias("value")))
    pairs = pairs_within_key(kept, "i", "j", ["value"])
    est = pairs.groupBy(F.col("j_a").alias("i"), F.col("j_b").alias("j")).agg(
        F.sum(F.col("value_a") * F.col("value_b")).alias("cosine"))
    return est.select(F.col("i").cast("int"), F.col("j").cast("int"), "cosine")
