"""Pairs of rows that share a key, with hot keys split by salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_key(df: DataFrame, key: str, member: str, values: Sequence[str],
                     max_rows_per_block: int = 1000, group_bound: int | None = None) -> DataFrame:
    """Every pair of rows of one key with ``member_a < member_b``.

    Output columns: ``key``, ``{member}_a``, ``{member}_b`` and each value as
    ``{v}_a`` / ``{v}_b``.  A key with ``n`` rows produces ``n(n-1)/2`` pairs,
    so a hot key would put a quadratic amount of work in one task.  Keys
    with more than ``max_rows_per_block`` rows are split into
    ``s = ceil(n / max_rows_per_block)`` salt blocks by a hash of the
    member; every block pair ``(i, j)`` becomes its own join group, so no
    task sees more than about ``max_rows_per_block**2`` candidate pairs.
    Each pair is produced exactly once: in group ``(i, j)`` the left row
    comes from block ``i`` and the right row from block ``j``, and the
    ``a < b`` test keeps one orientation.  Cold keys keep ``s = 1`` and are
    not replicated.  When the caller knows every group holds at most
    ``group_bound <= max_rows_per_block`` rows (e.g. ratings capped per
    user), the salting step is skipped.
    """
    if group_bound is not None and group_bound <= max_rows_per_block:
        left = df.select(key, F.col(member).alias(f"{member}_a"), *[F.col(v).alias(f"{v}_a") for v in values])
        right = df.select(key, F.col(member).alias(f"{member}_b"), *[F.col(v).alias(f"{v}_b") for v in values])
        return left.join(right, key).where(F.col(f"{member}_a") < F.col(f"{member}_b"))
    sizes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > max_rows_per_block)
             .select(key, F.ceil(F.col("_n") / F.lit(max_rows_per_block)).cast("int").alias("_s")))
    salted = (df.join(sizes, key, "left")
              .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
              .withColumn("_salt", F.pmod(F.xxhash64(F.col(member)), F.col("_s")).cast("int")))
    blocks = F.sequence(F.lit(0), F.col("_s") - 1)
    left = salted.select(
        F.col(key), F.col("_salt").alias("_sa"), F.explode(blocks).alias("_sb"),
        F.col(member).alias(f"{member}_a"), *[F.col(v).alias(f"{v}_a") for v in values])
    right = salted.select(
        F.col(key), F.explode(blocks).alias("_sa"), F.col("_salt").alias("_sb"),
        F.col(member).alias(f"{member}_b"), *[F.col(v).alias(f"{v}_b") for v in values])
    return (left.join(right, [key, "_sa", "_sb"])
            .where(F.col(f"{member}_a") < F.col(f"{member}_b"))
            .drop("_sa", "_sb"))
