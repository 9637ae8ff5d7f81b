"""Table jobs over buyer-product order counts: lists per buyer, skew and
duplicate reports, two-level aggregates, layouts and SQL on files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import cluster_by_hash, cluster_by_range
from ..operators.ranking import list_parts, top_k
from ..session import work_dir
from ..sources.tables import read_table, write_parquet


def user_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's distinct products as a sorted list and comma-joined text.

    Pairs are de-duplicated by a partial aggregation before the per-buyer
    collect, so copies never travel to the collecting task."""
    up = read_table(spark, data_dir, "user_product")
    pairs = up.select("usrid", "product_id").distinct()
    lists = pairs.groupBy("usrid").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    return lists.select(
        "usrid", "products",
        F.array_join(F.transform("products", lambda p: p.cast("string")), ",").alias("product_text"),
        F.size("products").alias("n_products"))


def user_product_list_parts(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """The same lists in numbered parts of at most ``size`` products, for
    buyers with more products than one row should hold."""
    pairs = read_table(spark, data_dir, "user_product").select("usrid", F.col("product_id").alias("products")).distinct()
    return list_parts(pairs, "usrid", "products", size)


def buyers_by_row_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the most raw rows and their share of the table."""
    up = read_table(spark, data_dir, "user_product")
    total = up.select(F.count(F.lit(1))).scalar()
    counts = up.groupBy("usrid").agg(F.count(F.lit(1)).alias("n_rows"))
    top = top_k(counts, [F.col("n_rows").desc(), F.col("usrid").asc()], k)
    return top.select("usrid", "n_rows", (F.col("n_rows") / total).alias("share"),
                      F.col("rank").cast("int"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows that occur more than once, with their number of copies
    (nulls group together)."""
    up = read_table(spark, data_dir, "user_product")
    return (up.groupBy("usrid", "product_id", "ordercount")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def bucket_max_sum(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Largest order count per buyer bucket (``usrid mod buckets``) and the
    sum of those maxima; independent of the physical partitioning."""
    up = read_table(spark, data_dir, "user_product").where(F.col("ordercount").isNotNull())
    per_bucket = (up.groupBy(F.pmod("usrid", F.lit(buckets)).cast("int").alias("bucket"))
                  .agg(F.max("ordercount").alias("max_count")))
    total = per_bucket.select(F.sum("max_count")).scalar()
    return per_bucket.select("bucket", "max_count", total.cast("bigint").alias("total"))


def user_product_hash_layout(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Which buyers each of ``n`` hash partitions holds, and how many rows."""
    up = read_table(spark, data_dir, "user_product").select("usrid")
    laid = cluster_by_hash(up, "usrid", n)
    return laid.groupBy("partition", "usrid").agg(F.count(F.lit(1)).alias("n_rows"))


def user_product_range_layout(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """``n`` descending ranges of order counts with their bounds and sizes."""
    up = (read_table(spark, data_dir, "user_product")
          .where(F.col("ordercount").isNotNull()).select("ordercount"))
    laid = cluster_by_range(up, F.col("ordercount").desc(), n)
    return laid.groupBy("partition").agg(
        F.min("ordercount").alias("lo"), F.max("ordercount").alias("hi"),
        F.count(F.lit(1)).alias("n_rows"))


def user_product_parquet_sql(spark: SparkSession, data_dir: str, low: int = 13, high: int = 19,
                             mode: str = "errorifexists", path: str | None = None) -> DataFrame:
    """Store the order counts as a Parquet folder, ``path`` in save mode
    ``mode`` or by default a fresh one, then select mid-range counts with SQL
    straight over the folder path."""
    path = path or work_dir(spark, "user_product_parquet")
    write_parquet(read_table(spark, data_dir, "user_product"), path, mode)
    return spark.sql(
        "SELECT usrid, product_id, ordercount FROM parquet.`{p}` "
        "WHERE ordercount BETWEEN {lo} AND {hi}".format(p=path, lo=int(low), hi=int(high)))


USER_PRODUCT_LISTS_SQL = """
SELECT usrid, list_sort(list(DISTINCT product_id)) AS products,
       array_to_string(list_sort(list(DISTINCT product_id)), ',') AS product_text,
       count(DISTINCT product_id)::INTEGER AS n_products
FROM user_product GROUP BY usrid"""

USER_PRODUCT_LIST_PARTS_SQL = """
WITH p AS (SELECT DISTINCT usrid, product_id FROM user_product),
i AS (SELECT *, (row_number() OVER (ORDER BY usrid, product_id) - 1) // 1000 AS block FROM p)
SELECT usrid, (row_number() OVER (PARTITION BY usrid ORDER BY block) - 1)::INTEGER AS part,
       list(product_id ORDER BY product_id) AS products
FROM i GROUP BY usrid, block"""

BUYERS_BY_ROW_COUNT_SQL = """
SELECT usrid, n_rows, n_rows / (SELECT count(*) FROM user_product) AS share, rank::INTEGER AS rank
FROM (SELECT usrid, count(*) AS n_rows,
             row_number() OVER (ORDER BY count(*) DESC, usrid) AS rank
      FROM user_product GROUP BY usrid) WHERE rank <= 10"""

DUPLICATE_ROWS_SQL = """
SELECT usrid, product_id, ordercount, count(*) AS occurrences
FROM user_product GROUP BY ALL HAVING count(*) > 1"""

BUCKET_MAX_SUM_SQL = """
WITH b AS (SELECT (usrid % 16)::INTEGER AS bucket, max(ordercount) AS max_count
           FROM user_product WHERE ordercount IS NOT NULL GROUP BY 1)
SELECT bucket, max_count, (SELECT sum(max_count) FROM b)::BIGINT AS total FROM b"""

USER_PRODUCT_PARQUET_SQL_SQL = """
SELECT usrid, product_id, ordercount FROM user_product WHERE ordercount BETWEEN 13 AND 19"""
