"""Per-key and global ranking: top-k per key, gap-free row numbers and
running sums that never pull a whole table into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key under ``order`` (a total order makes
    the result deterministic), with a 1-based rank.

    Filtering ``row_number() <= k`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key ships at most ``k``
    rows from each map task instead of all of its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table under a total ``order``, with a
    1-based rank.  Planned as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition (``TakeOrderedAndProject``)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def bottom_k_map(df: DataFrame, key: str, map_key: str, map_value: str, k: int,
                 out_col: str) -> DataFrame:
    """One row per key with a map of its ``k`` smallest ``map_value`` entries,
    ties to the smaller ``map_key``; the list per key is bounded by ``k``."""
    kept = top_k_per_key(df, key, [F.col(map_value).asc(), F.col(map_key).asc()], k, "_r")
    entries = F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col(map_key), F.col(map_value))))
    return kept.groupBy(key).agg(F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e[map_key], e[map_value]))).alias(out_col))


def list_parts(df: DataFrame, key: str, value: str, size: int = 1000, part_col: str = "part") -> DataFrame:
    """Each key's values in ascending order, as lists of at most ``size``
    values numbered from 0 in ``part_col``.

    Rows are numbered over the whole sorted table and lists end at multiples
    of ``size``, so a key's first list can be short, and a key with a third of
    all rows is spread over many tasks."""
    block = F.floor(F.col("_i") / size)
    lists = (ordered_index(df.select(key, value), [F.col(key).asc(), F.col(value).asc()], "_i")
             .groupBy(key, block.alias("_block")).agg(F.sort_array(F.collect_list(value)).alias(value)))
    number = F.row_number().over(Window.partitionBy(key).orderBy("_block")) - 1
    return lists.select(key, number.alias(part_col), value)


def ordered_index(df: DataFrame, order: Sequence[Column], index_col: str = "row_index",
                  running: Sequence[str] = (), prefix: str = "cum_") -> DataFrame:
    """Add a gap-free 0-based position under a total ``order`` and inclusive
    running sums of the ``running`` columns.

    The table is range-partitioned by the sort; each row's position inside
    its partition comes from ``monotonically_increasing_id`` and the
    partition offsets from one small aggregate (one row per partition,
    bounded by the shuffle width) that is broadcast back.  The sorted table
    is checkpointed to the shared checkpoint folder first so both passes see
    the same partitioning even if tasks are retried.
    """
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright("_mid", _POSITION_BITS).cast("int"))
                 .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1))
                 .drop("_mid")
                 .checkpoint(eager=True))
    part_aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_s_{c}") for c in running]
    parts = sorted_df.groupBy("_part").agg(*part_aggs)
    # Offsets over at most one row per partition: a tiny, bounded window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in running])
    out = sorted_df.join(F.broadcast(offsets), "_part")
    out = out.withColumn(index_col, F.col("_off") + F.col("_pos"))
    if running:
        within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for c in running:
            out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_part", "_pos", "_off", *[f"_o_{c}" for c in running])
