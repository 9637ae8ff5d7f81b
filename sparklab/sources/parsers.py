"""Parsers for text-line tables.  Each returns the accepted rows and, where
a format can be malformed, the rejected rows for a quarantine output.
All parsing is native column expressions (split, regex, try_cast)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import DECIMAL, as_double

ENTRY_DDL = "name string, url string, introduct string, info map<string,string>"


def split_accepted(df: DataFrame, ok: Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return (flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok"))


def parse_score_lines(df: DataFrame, id_col: str = "line_id", text_col: str = "line",
                      n_scores: int = 3) -> tuple[DataFrame, DataFrame]:
    """``label<TAB>score score ...`` lines to ``(id, label, scores)``.

    Split at the first tab; the label is a decimal number (spaces around it
    ignored); after the tab the text is trimmed and split at every single
    space, and the first ``n_scores`` tokens must each be ``?`` (missing) or
    a decimal number.  Returns (accepted, rejected ``(id, line)``)."""
    parts = F.split(F.col(text_col), "\t", 2)
    label = as_double(F.trim(parts[0]))
    tokens = F.slice(F.split(F.trim(F.get(parts, 1)), " "), 1, n_scores)
    good_tokens = F.forall(tokens, lambda t: (t == "?") | t.rlike(DECIMAL))
    ok = (F.size(parts) == 2) & label.isNotNull() & good_tokens
    scores = F.transform(tokens, lambda t: F.when(t != "?", t.try_cast("double")))
    accepted, rejected = split_accepted(df, ok)
    return (accepted.select(id_col, label.alias("label"), scores.alias("scores")),
            rejected.select(id_col, text_col))


def parse_libsvm_lines(df: DataFrame, id_col: str = "point_id", text_col: str = "line") -> DataFrame:
    """LIBSVM text ``label index:value ...`` (1-based, ascending) to
    ``(id, label, size, indices, values)`` with 0-based indices.

    Blank lines and ``#`` comments are skipped.  ``size`` is the largest
    index over the whole table, computed as a scalar subquery."""
    text = F.trim(F.col(text_col))
    kept = df.where((text != "") & ~text.startswith("#"))
    tokens = F.split(text, " +")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1)))
    pairs = F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>"))
    parsed = kept.select(
        id_col,
        tokens[0].try_cast("double").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int") - 1).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias("values"))
    size = parsed.select(F.max(F.array_max("indices")) + 1).scalar()
    return parsed.select(id_col, "label", size.cast("int").alias("size"), "indices", "values")


def format_libsvm(df: DataFrame) -> DataFrame:
    """``(label, indices, values)`` back to LIBSVM text lines (1-based)."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda e: F.concat((e["indices"] + 1).cast("string"), F.lit(":"),
                                           e["values"].cast("string")))
    return df.select(F.concat_ws(" ", F.col("label").cast("string"), pairs).alias("value"))


def dense_from_sparse(size: int, indices: str = "indices", values: str = "values") -> Column:
    """A dense ``array<double>`` of length ``size`` with absent entries 0.

    The sparse pairs are folded into a zero array; the lambdas touch only
    their own arguments, so the (interpreted) higher-order functions never
    re-evaluate the column expressions that produced the pairs."""
    largest = F.array_max(F.col(indices))
    zeros = F.when(F.coalesce(largest, F.lit(0)) < size, F.array_repeat(F.lit(0.0), size)).otherwise(
        F.raise_error(F.concat(F.lit(f"a vector of {size} values has no place "), largest.cast("string"))))
    return F.aggregate(
        F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v")), zeros,
        lambda acc, e: F.transform(acc, lambda x, pos: F.when(pos == e["i"], e["v"]).otherwise(x)))


def parse_lpsa_lines(df: DataFrame, id_col: str = "point_id", text_col: str = "line",
                     n_features: int = 8) -> tuple[DataFrame, DataFrame]:
    """``label,f1 f2 ... fn`` lines to ``(id, label, features)``; a line is
    accepted when the label and exactly ``n_features`` features are decimal
    numbers.  Returns (accepted, rejected ``(id, line)``)."""
    parts = F.split(F.col(text_col), ",", 2)
    label_text = F.trim(parts[0])
    feats = F.split(F.trim(F.get(parts, 1)), " +")
    ok = ((F.size(parts) == 2) & label_text.rlike(DECIMAL) & (F.size(feats) == n_features)
          & F.forall(feats, lambda t: t.rlike(DECIMAL)))
    accepted, rejected = split_accepted(df, ok)
    return (accepted.select(id_col, label_text.try_cast("double").alias("label"),
                            F.transform(feats, lambda t: t.try_cast("double")).alias("features")),
            rejected.select(id_col, text_col))


def format_labeled_points(df: DataFrame) -> DataFrame:
    """``(label, features)`` to lines ``(label,[f1,f2,...])``, no digit lost."""
    features = F.concat_ws(",", F.transform("features", lambda x: x.cast("string")))
    return df.select(F.concat(F.lit("("), F.col("label").cast("string"), F.lit(",["), features, F.lit("])")).alias("value"))


def parse_labeled_points(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines ``(label,[f1,f2,...])`` back to ``(label, features)``."""
    parts = F.split(F.regexp_replace(text_col, r"[()\[\] ]", ""), ",")
    numbers = F.transform(F.filter(parts, lambda t: t != ""), lambda t: t.cast("double"))
    return df.select(numbers.alias("_n")).select(
        F.col("_n")[0].alias("label"), F.slice("_n", F.lit(2), F.size("_n")).alias("features"))


def format_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Vectors as lines of their numbers alone, single spaces between; rows
    that are null or empty, or hold a null or a number that isn't finite, are
    skipped.  No digit is lost."""
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where((F.size(numbers) > 0) & finite).select(
        F.array_join(F.transform(numbers, lambda x: x.cast("string")), " ").alias("value"))


def parse_vectors(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines of numbers, without a label, to ``features``; blank lines are skipped."""
    text = F.trim(text_col)
    return df.where(text != "").select(F.split(text, " +").cast("array<double>").alias("features"))


def parse_entry_json(df: DataFrame, id_col: str = "record_id", body_col: str = "body",
                     ddl: str = ENTRY_DDL) -> tuple[DataFrame, DataFrame]:
    """JSON objects to typed columns bound by name (a string map included);
    bodies that are not exactly one valid JSON object go to the rejected
    output, as do objects that repeat a key.  A field of another type than
    declared is null."""
    # Between brackets a body is a list of one object, or it isn't an object.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")))
    with_json = df.withColumn("_j", F.from_json(F.col(body_col), ddl)).withColumn("_v", listed)
    ok = (F.size(F.col("_v").try_cast("array<variant>")) == 1) & F.schema_of_variant("_v").startswith("ARRAY<OBJECT<")
    accepted, rejected = split_accepted(with_json, ok)
    fields = [f.split()[0] for f in ddl.split(", ")]
    return (accepted.select(id_col, *[F.col(f"_j.{f}").alias(f) for f in fields]),
            rejected.select(id_col, body_col))
