"""Jobs over the all-text buyer-product export (``user_product_map``):
typing and null tokens, distinct counts, string-key ids and a catalog load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import md5_long_id, string_hash32
from ..functions.text import WHOLE, as_double, as_int, is_null_token
from ..session import stored, work_dir
from ..sources.parsers import split_accepted
from ..sources.tables import read_table, save_table, write_parquet

EXPORT_DDL = ("user_log_acct string, item_sku_id string, order_count int, "
              "sale_qtty int, pay_amount double")


def _numeric(field: str, parse, zero) -> F.Column:
    t = F.trim(F.col(field))
    return F.when(is_null_token(t), F.lit(zero)).otherwise(parse(t))


def clean_export(df: DataFrame) -> DataFrame:
    """Trim every field; null tokens become a null sku and zero numbers,
    other non-numbers become null.  One row out per row in."""
    sku = F.trim(F.col("item_sku_id"))
    return df.select(
        F.trim(F.col("user_log_acct")).alias("user_log_acct"),
        F.when(~is_null_token(sku), sku).alias("item_sku_id"),
        _numeric("order_count", as_int, 0).alias("order_count"),
        _numeric("sale_qtty", as_int, 0).alias("sale_qtty"),
        _numeric("pay_amount", as_double, 0.0).alias("pay_amount"))


def clean_user_product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with typed columns."""
    return clean_export(read_table(spark, data_dir, "user_product_map"))


def distinct_accounts_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts, distinct skus and all rows of the export."""
    clean = clean_user_product_map(spark, data_dir)
    return clean.agg(F.count_distinct("user_log_acct").alias("n_accounts"),
                     F.count_distinct("item_sku_id").alias("n_skus"),
                     F.count(F.lit(1)).alias("n_rows"))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "user_product_map")
            .select(F.trim("user_log_acct").alias("user_log_acct")).distinct())


def account_long_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A signed 64-bit MD5 id for every distinct account name."""
    return _accounts(spark, data_dir).select(
        "user_log_acct", md5_long_id(F.col("user_log_acct")).alias("long_id"))


def account_int_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 32-bit string-hash id for every distinct account name, flagging ids
    shared by more than one name (groups are tiny: only collisions share)."""
    ids = _accounts(spark, data_dir).withColumn("int_id", string_hash32(F.col("user_log_acct")))
    shared = F.count(F.lit(1)).over(Window.partitionBy("int_id")) > 1
    return ids.select("user_log_acct", "int_id", shared.alias("collides"))


def load_user_map_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the typed export table if absent (at a fresh location), append
    one load of the typed rows and read the table back by its qualified name.

    Pass ``table`` to load into a standing table (each call appends one more
    load); without it, each run loads into its own new table, so a repeated
    run reports one load."""
    if table is None:
        table = "user_product_map_typed_" + uuid.uuid4().hex[:8]
    location = work_dir(spark, "user_product_map_table")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EXPORT_DDL}) USING parquet "
                  f"LOCATION '{location}'")
    clean_user_product_map(spark, data_dir).write.insertInto(table)
    qualified = f"{spark.catalog.currentDatabase()}.{table}"
    return spark.table(qualified)


def read_ratings(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user_log_acct, usrid, product_id, ordercount)``, one row per account
    and product, and the rows that can't be read, unchanged: those without a
    numeric product, or with an order count that is neither a number nor
    missing."""
    def whole(text: F.Column) -> F.Column:
        return F.when(text.rlike(WHOLE), text.try_cast("bigint"))

    count = F.trim(F.coalesce("order_count", F.lit("")))
    number = F.when(is_null_token(count), F.lit(0).cast("bigint")).otherwise(whole(count))
    product = whole(F.trim("item_sku_id"))
    accepted, rejected = split_accepted(export, product.isNotNull() & number.isNotNull())
    counts = (accepted.groupBy(F.trim("user_log_acct").alias("user_log_acct"), product.alias("product_id"))
              .agg(F.sum(number).alias("ordercount"))
              .withColumn("usrid", md5_long_id(F.col("user_log_acct"))))
    return counts, rejected


def export_ratings(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "errorifexists",
                   account_table: str = "account_dictionary", rejected_table: str = "export_rejected_rows") -> DataFrame:
    """The text export as numeric order counts, one row per account and product.

    Rows that can't be read go unchanged to ``rejected_table``;
    ``account_table`` keeps each id's account name.  The counts are written to
    ``path`` in the save mode ``mode``, by default to a new folder under the
    checkpoint folder.  The rows returned are those of this load only."""
    counts, rejected = read_ratings(read_table(spark, data_dir, "user_product_map"))
    save_table(rejected, rejected_table)
    counts = stored(counts, "export_ratings_load")
    save_table(counts.select("usrid", "user_log_acct").distinct(), account_table)
    ratings = counts.select("usrid", "product_id", "ordercount")
    write_parquet(ratings, path or work_dir(spark, "export_ratings"), mode)
    return ratings


def merge_load(export: DataFrame, load: str, path: str) -> bool:
    """Add one load of the text export to the ratings stored under ``path``.

    Each load is a partition of its own, so none is rewritten when another
    comes.  A load that is there already changes nothing and gives false; one
    that broke off is written again.  Its rejected rows are in
    ``path/rejected/load=...``."""
    spark, folder = export.sparkSession, f"{path}/ratings/load={load}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return False
    counts, rejected = read_ratings(export)
    rejected.write.mode("overwrite").parquet(f"{path}/rejected/load={load}")
    counts.select("usrid", "product_id", "ordercount").write.mode("overwrite").parquet(folder)
    return True


def merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """All stored ratings, one row per buyer and product, with the last load
    (in text order) that held the pair."""
    loads = spark.read.schema("usrid bigint, product_id bigint, ordercount bigint, load string").parquet(f"{path}/ratings")
    return loads.groupBy("usrid", "product_id").agg(F.sum("ordercount").alias("ordercount"), F.max("load").alias("last_load"))


_CLEAN_SQL = """
WITH t AS (
  SELECT trim(user_log_acct, ' ') AS acct, trim(item_sku_id, ' ') AS sku,
         trim(order_count, ' ') AS oc, trim(sale_qtty, ' ') AS sq, trim(pay_amount, ' ') AS pa
  FROM user_product_map)
SELECT acct AS user_log_acct,
       CASE WHEN sku IN ('', 'NULL', '\\N') THEN NULL ELSE sku END AS item_sku_id,
       CASE WHEN oc IN ('', 'NULL', '\\N') THEN 0
            WHEN regexp_matches(oc, '^[+-]?[0-9]+$') THEN TRY_CAST(oc AS INTEGER) END AS order_count,
       CASE WHEN sq IN ('', 'NULL', '\\N') THEN 0
            WHEN regexp_matches(sq, '^[+-]?[0-9]+$') THEN TRY_CAST(sq AS INTEGER) END AS sale_qtty,
       CASE WHEN pa IN ('', 'NULL', '\\N') THEN 0.0
            WHEN regexp_matches(pa, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(pa AS DOUBLE) END AS pay_amount
FROM t"""

CLEAN_USER_PRODUCT_MAP_SQL = _CLEAN_SQL
LOAD_USER_MAP_TABLE_SQL = _CLEAN_SQL

DISTINCT_ACCOUNTS_SKUS_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT count(DISTINCT user_log_acct) AS n_accounts, count(DISTINCT item_sku_id) AS n_skus,
       count(*) AS n_rows FROM c"""
