import pytest
from pyspark.sql import functions as F

from sparklab.operators import recommend as cf


def test_measures_by_hand(spark):
    # Lengths 5 and 13; two shared buyers of three; ratings that move against each other.
    rows = [(11, 21, 3.0), (12, 21, 4.0), (11, 22, 4.0), (12, 22, 3.0), (13, 22, 12.0)]
    pairs = cf.pair_statistics(spark.createDataFrame(rows, "usrid long, product_id long, rating double"), "product_id", "usrid")
    got = {(r.a, r.b): r for r in pairs.select("a", "b", "n", cf.full_cosine().alias("cosine"), cf.jaccard().alias("jaccard"),
                                               cf.pearson(0.0).alias("pearson")).collect()}
    for pair in ((21, 22), (22, 21)):
        assert (got[pair].n, got[pair].cosine, got[pair].jaccard, got[pair].pearson) == pytest.approx((2, 24 / 65, 2 / 3, -1.0))


def test_salted_pairs_match_plain_pairs(spark):
    """Splitting a hot key into salt blocks yields each pair exactly once."""
    from sparklab.operators.pairs import pairs_within_key
    rows = [(1, i, float(i % 7)) for i in range(60)] + [(2, i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, m long, v double")
    salted = pairs_within_key(df, "k", "m", ["v"], max_rows_per_block=7)
    got = sorted((r.k, r.m_a, r.m_b) for r in salted.collect())
    expected = sorted((k, a, b) for k, n in [(1, 60), (2, 5)] for a in range(n) for b in range(n) if a < b)
    assert got == expected


def test_bounded_pairs_match_salted_pairs(spark):
    from sparklab.operators.pairs import pairs_within_key
    rows = [(k, i, float(i)) for k in range(3) for i in range(k * 5, k * 5 + 9)]
    df = spark.createDataFrame(rows, "k long, m long, v double")
    plain = sorted(tuple(r) for r in pairs_within_key(df, "k", "m", ["v"], group_bound=9)
                   .select("k", "m_a", "m_b", "v_a", "v_b").collect())
    salted = sorted(tuple(r) for r in pairs_within_key(df, "k", "m", ["v"], max_rows_per_block=2)
                    .select("k", "m_a", "m_b", "v_a", "v_b").collect())
    assert plain == salted and len(plain) == 3 * 36


def test_pruned_neighbours_equal_all_pairs(spark):
    """With short lists and ratings that disagree, so that lists run out."""
    import random
    draw = random.Random(1)
    rows = {(u, draw.choice([1, 1, 1, 2, 2, 3, *range(4, 20)])): float(draw.choice([0, 1, 1, 9])) for u in range(60) for _ in range(4)}
    ratings = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "usrid bigint, product_id bigint, rating double")
    every = cf.pair_statistics(ratings, "usrid", "product_id")
    lone = 1 / (F.col("n_a") * F.log10(F.col("n_b") + F.lit(10.0)))
    for similarity, told in ((cf.damped_cosine(), (lone, "n_b", "rating > 0")), (cf.pearson(1.0), (F.lit(0.0),))):
        for k, spare in ((2, 0), (3, 1), (50, 10)):
            want = cf.nearest_neighbours(every, similarity, k).collect()
            got = cf.nearest_by_shared(ratings, "usrid", "product_id", similarity, *told, k=k, spare=spare)
            assert sorted(tuple(r) for r in got.select("a", "b", "similarity", "rank").collect()) == sorted(map(tuple, want))


def test_buyers_take_turns_where_pairs_are_many(spark, monkeypatch):
    written, write = [], cf.stored
    monkeypatch.setattr(cf, "stored", lambda df, name: (written.append(name), write(df, name))[1])
    ratings = spark.createDataFrame([(u, i, float((u * i) % 5)) for u in range(30) for i in range(9) if (u + i) % 4],
                                    "usrid bigint, product_id bigint, rating double")
    one, many = (sorted(map(tuple, cf.nearest_by_shared(ratings, "usrid", "product_id", cf.pearson(1.0), F.lit(0.0), k=3, spare=0,
                                                        pairs_per_round=n).collect())) for n in (100_000, 1))
    assert one == many and len(one) == 90
    assert written.count("neighbours") > 2


def test_stored_rows_leave_no_shuffle_files(spark):
    import time

    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def made():
        files = disk.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}
    before = made()
    cf.stored(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.time() + 5
    while made() - before and time.time() < end:
        time.sleep(0.2)
    assert not made() - before


def test_one_product_shared_by_all(spark):
    """20,000 buyers make 400 million pairs, of which 60 each are looked at."""
    ratings = spark.range(20_000).selectExpr("id as usrid", "7L as product_id", "1.0D as rating")
    lone = 1 / (F.col("n_a") * F.log10(F.col("n_b") + F.lit(10.0)))
    found = cf.nearest_by_shared(ratings, "usrid", "product_id", cf.damped_cosine(), lone, "n_b", "rating > 0")
    assert found.count() == 20_000 * 50
    assert found.where("b > 50").isEmpty()


def test_pairs_are_not_shuffled_one_by_one(spark):
    ratings = spark.createDataFrame([(1, 5, 1.0), (1, 6, 2.0), (2, 5, 3.0)], "usrid long, product_id long, rating double")
    found = cf.nearest_neighbours(cf.pair_statistics(ratings, "product_id", "usrid"), cf.full_cosine())
    after_pairing = found._jdf.queryExecution().executedPlan().toString().split("Generate inline")[0]
    assert "HashAggregate" in after_pairing and "Exchange" not in after_pairing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lists_hold_narrow_numbers_only_where_they_fit(spark):
    rows = [(1, 5, 1.0), (1, 6, 2.0), (2, 5, 3.0), (2, 6, 1.0)]
    for add, half, narrow in ((0, 0.0, True), (2**40, 0.5, False)):
        ratings = spark.createDataFrame([(u, i + add, r + half) for u, i, r in rows], "usrid long, product_id long, rating double")
        found = cf.pair_statistics(ratings, "product_id", "usrid")
        assert ("as int) AS b#" in _plan(found)) == narrow
        got = {(r.a - add, r.b - add): (r.n, r.s_ab, r.n_a, r.norm_b) for r in found.collect()}
        (p, q), (x, y) = [[r + half for _, i, r in rows if i == item] for item in (5, 6)]
        dot = p * x + q * y
        assert got == {(5, 6): (2, dot, 2, pytest.approx((x * x + y * y) ** 0.5)), (6, 5): (2, dot, 2, pytest.approx((p * p + q * q) ** 0.5))}


def _after_meeting(plan):
    assert "Generate inline" in plan
    return plan.split("Generate inline")[0]


def test_near_buyers_are_added_up_where_they_meet(spark, monkeypatch):
    plans_, write = {}, cf.stored
    monkeypatch.setattr(cf, "stored", lambda df, name: (plans_.update({name: _plan(df)}), write(df, name))[1])
    ratings = spark.createDataFrame([(1, 5, 1.0), (1, 6, 2.0), (2, 5, 3.0), (2, 6, 1.0)], "usrid long, product_id long, rating double")
    cf.nearest_by_shared(ratings, "usrid", "product_id", cf.pearson(1.0), F.lit(0.0))
    assert "Exchange" not in _after_meeting(plans_["neighbours"])


def test_scores_are_added_up_where_the_lists_arrive(spark):
    capped = spark.createDataFrame([(1, 5, 4.0), (1, 6, 1.0), (2, 5, 2.5)], "usrid long, product_id long, rating double")
    near = spark.createDataFrame([(5, 7, 0.5), (6, 7, 0.25), (5, 8, 0.1), (6, 9, 1 / 3)], "a long, b long, similarity double")
    found = cf.recommend_item_based(capped, near, capped.select("usrid", "product_id"), "usrid", "product_id")
    assert "Exchange" not in _after_meeting(_plan(found))
    assert {(r.usrid, r.product_id): r.score for r in found.collect()} == {(1, 7): 3.0, (1, 8): 4.0, (1, 9): 1.0, (2, 7): 2.5, (2, 8): 2.5}


def test_a_buyer_with_very_many_rows_gets_nothing_it_has(spark):
    capped = spark.createDataFrame([(1, 5, 4.0), (2, 5, 2.0)], "usrid long, product_id long, rating double")
    near = spark.createDataFrame([(5, i, 0.5) for i in range(10, 16)], "a long, b long, similarity double")
    has = spark.range(12, 60).selectExpr("1L as usrid", "id as product_id")
    scores = cf.weighted_scores(capped.withColumnRenamed("product_id", "a"), near.withColumnRenamed("b", "product_id"), has, "a", "usrid",
                                "product_id", max_excluded=20)
    assert {(r.usrid, r.product_id) for r in scores.collect()} == {(1, 10), (1, 11), *((2, i) for i in range(10, 16))}


def test_finished_iterations_leave_the_disk(spark):
    import gc
    import time

    from sparklab.session import old_shuffles_freed
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def made():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size())}

    before = made()
    spark.range(1000).repartition(3).groupBy("id").count().collect()
    left = {f for f in made() - before if f.startswith("shuffle_")}
    assert left
    gc.collect()
    with old_shuffles_freed(spark, 0.2):
        until = time.time() + 30
        while left & made() and time.time() < until:
            time.sleep(0.2)
    assert not left & made()
