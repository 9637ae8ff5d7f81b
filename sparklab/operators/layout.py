"""Physical layout jobs: hash and range partitioning and what each
partition holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Co-locate equal keys in ``n`` hash partitions and tag each row with
    its partition."""
    return df.repartition(n, key).withColumn("partition", F.spark_partition_id())


def cluster_by_range(df: DataFrame, order: Column, n: int) -> DataFrame:
    """Split into ``n`` ordered, roughly equal ranges (sampled bounds) and
    tag each row with its range."""
    return df.repartitionByRange(n, order).withColumn("partition", F.spark_partition_id())


def hash_bucket(value: Column, n: int) -> Column:
    """A non-negative bucket in ``0..n-1`` from an int hash."""
    return F.pmod(value, F.lit(n)).cast("int")
