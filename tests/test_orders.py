import hashlib
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sparklab.plans import accounts, orders

from .oracle import assert_same

CASES = [
    (orders.user_product_lists, orders.USER_PRODUCT_LISTS_SQL),
    (orders.user_product_list_parts, orders.USER_PRODUCT_LIST_PARTS_SQL),
    (orders.buyers_by_row_count, orders.BUYERS_BY_ROW_COUNT_SQL),
    (orders.duplicate_rows, orders.DUPLICATE_ROWS_SQL),
    (orders.bucket_max_sum, orders.BUCKET_MAX_SUM_SQL),
    (orders.user_product_parquet_sql, orders.USER_PRODUCT_PARQUET_SQL_SQL),
    (accounts.clean_user_product_map, accounts.CLEAN_USER_PRODUCT_MAP_SQL),
    (accounts.distinct_accounts_skus, accounts.DISTINCT_ACCOUNTS_SKUS_SQL),
    (accounts.load_user_map_table, accounts.LOAD_USER_MAP_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_second_load_doubles_rows(spark, small_dir):
    spark.sql("DROP TABLE IF EXISTS standing_export")
    once = accounts.load_user_map_table(spark, small_dir, "standing_export").count()
    twice = accounts.load_user_map_table(spark, small_dir, "standing_export").count()
    assert twice == 2 * once
    assert accounts.load_user_map_table(spark, small_dir).count() == once


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def _md5_long(s: str) -> int:
    return int.from_bytes(hashlib.md5(s.encode("utf-16-le")).digest()[:8], "little", signed=True)


def test_hash_examples(spark):
    from sparklab.functions.hashing import md5_long_id, string_hash32
    df = spark.createDataFrame([("test",), ("",), ("é€😀",)], "s string")
    got = {r.s: (r.i, r.l) for r in df.select("s", string_hash32(F.col("s")).alias("i"),
                                               md5_long_id(F.col("s")).alias("l")).collect()}
    assert got["test"] == (3556498, 6457952714408986056)
    for s, (i, l) in got.items():
        assert i == _java_hash(s) and l == _md5_long(s)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_account_ids_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    names = {r[0].strip(" ") for r in duckdb.sql(
        f"SELECT user_log_acct FROM '{os.path.join(data_dir, 'user_product_map.parquet')}'").fetchall()}
    longs = {r.user_log_acct: r.long_id for r in accounts.account_long_ids(spark, data_dir).collect()}
    ints = {r.user_log_acct: (r.int_id, r.collides) for r in accounts.account_int_ids(spark, data_dir).collect()}
    assert set(longs) == names and set(ints) == names
    hashes = {n: _java_hash(n) for n in names}
    for n in names:
        assert longs[n] == _md5_long(n)
        shared = sum(1 for m in names if hashes[m] == hashes[n]) > 1
        assert ints[n] == (hashes[n], shared)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_layouts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    hashed = orders.user_product_hash_layout(spark, data_dir).collect()
    users = [r.usrid for r in hashed]
    assert len(users) == len(set(users))
    assert all(0 <= r.partition < 8 for r in hashed)
    total = duckdb.sql(f"SELECT count(*) FROM '{data_dir}/user_product.parquet'").fetchall()[0][0]
    assert sum(r.n_rows for r in hashed) == total
    ranged = sorted(orders.user_product_range_layout(spark, data_dir).collect(), key=lambda r: r.partition)
    for earlier, later in zip(ranged, ranged[1:]):
        assert later.hi < earlier.lo
    nonnull = duckdb.sql(f"SELECT count(ordercount) FROM '{data_dir}/user_product.parquet'").fetchall()[0][0]
    assert sum(r.n_rows for r in ranged) == nonnull


def test_a_buyer_of_most_products_has_many_short_lists(spark):
    from sparklab.operators.ranking import list_parts
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 1L, id) as buyer", "id as product")
    parts = list_parts(rows, "buyer", "product", 100).where("buyer = 1").orderBy("part").collect()
    assert [r.part for r in parts] == list(range(len(parts))) and max(len(r.product) for r in parts) <= 100
    assert [p for r in parts for p in r.product] == sorted([*range(0, 5000, 3), 1])


def test_parquet_folder_takes_all_save_modes(spark, small_dir, tmp_path):
    path, n = str(tmp_path / "counts"), spark.read.parquet(f"{small_dir}/user_product.parquet").count()
    for mode, times in (("errorifexists", 1), ("append", 2), ("ignore", 2), ("overwrite", 1)):
        orders.user_product_parquet_sql(spark, small_dir, mode=mode, path=path)
        assert spark.read.parquet(path).count() == times * n
    with pytest.raises(Exception, match="already exists"):
        orders.user_product_parquet_sql(spark, small_dir, path=path)
