"""Feature preparation: seeded draws, imputation, fixed encodings, log
expansion and seeded, partition-independent splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import ordered_index

_TWO_32 = 4294967296.0


def key_uniform(seed: int | str, salt: str, key: Column) -> Column:
    """A uniform draw in [0, 1) fixed by ``(seed, salt, key)``: the first 8
    hex digits of ``md5(seed:salt:key)``.  It depends on nothing else, so
    reruns, repartitioning and row order never change it."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def seeded_split(df: DataFrame, key: str, seed: int, train_fraction: float) -> tuple[DataFrame, DataFrame]:
    """A (train, test) split decided per row by a hash of seed and key."""
    u = key_uniform(seed, "split", F.col(key))
    flagged = df.withColumn("_u", u)
    return (flagged.where(F.col("_u") < train_fraction).drop("_u"),
            flagged.where(F.col("_u") >= train_fraction).drop("_u"))


def stratified_sample(df: DataFrame, key: str, stratum: str, fractions: dict[str, float], seed: int = 0) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` of the ``n`` rows of each stratum, those
    with the smallest MD5 digest of ``seed:key``; other strata are left out.

    The draw depends on nothing else, and a larger fraction keeps all rows of
    a smaller one.  Rows are ranked over the whole sorted table, so a stratum
    with nearly all of them is no single task."""
    rows = df.where(F.col(stratum).isin(*fractions)).withColumn("_digest", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))))
    sizes = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    drawn, start = F.lit(False), 0
    for name in sorted(sizes, key=str.encode):
        wanted = math.ceil(Fraction(str(fractions[name])) * sizes[name])
        drawn = drawn | F.col("_place").between(start, start + wanted - 1)
        start += sizes[name]
    ranked = ordered_index(rows, [F.col(stratum).asc(), F.col("_digest").asc(), F.col(key).asc()], "_place")
    return ranked.where(drawn).select(*df.columns)


def fold_of(seed: int, key: Column, k: int) -> Column:
    return F.floor(key_uniform(seed, "fold", key) * k).cast("int")


def uniform_fill(c: Column, seed: int, salt: str, key: Column, low: float, high: float) -> Column:
    """``c`` where present, else a seeded uniform value in [low, high)."""
    return F.coalesce(c.cast("double"), F.lit(low) + key_uniform(seed, salt, key) * (high - low))


def encode_categories(c: Column, mapping: dict[str, float], default: Column | float) -> Column:
    """A fixed category-to-number map with a fallback for other values."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def log_features(df: DataFrame, cols: Sequence[str], offset: float = 0.1) -> DataFrame:
    """Add ``ln(x + offset)`` beside each feature as ``log_{x}``."""
    return df.withColumns({f"log_{c}": F.log(F.col(c) + F.lit(offset)) for c in cols})
