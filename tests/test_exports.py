import os

import pytest
from pyspark.sql import functions as F

from sparklab.functions.hashing import md5_long_id
from sparklab.plans import accounts, lpsa
from sparklab.sources.parsers import format_labeled_points, parse_labeled_points
from sparklab.streaming import spam, words

from .oracle import assert_same


def test_export_becomes_ratings(spark, tmp_path):
    rows = [(" ann ", "007", "2"), ("ann", " 7", "+3"), ("Ann", "7", "\\N"), ("bob", "x", "1"), ("bob", "8", "1.5"),
            ("bob", "8", None), ("bob", "9\n", "1"), ("bob", None, "1")]
    spark.createDataFrame(rows, "user_log_acct string, item_sku_id string, order_count string").write.parquet(
        str(tmp_path / "user_product_map.parquet"))
    out = str(tmp_path / "ratings")
    ids = {r[0]: r[1] for r in spark.createDataFrame([("ann",), ("Ann",), ("bob",)], "n string")
           .select("n", md5_long_id(F.col("n"))).collect()}
    expected = sorted([(ids["ann"], 7, 5), (ids["Ann"], 7, 0), (ids["bob"], 8, 0)])
    for mode, copies in (("error", 1), ("append", 2), ("ignore", 2), ("overwrite", 1)):
        got = accounts.export_ratings(spark, str(tmp_path), out, mode)
        assert sorted(map(tuple, got.collect())) == expected
        assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(expected * copies)
    with pytest.raises(Exception, match="(?i)already exists"):
        accounts.export_ratings(spark, str(tmp_path), out, "error")
    assert sorted(map(repr, map(tuple, spark.table("export_rejected_rows").collect()))) == sorted(
        repr(r) for r in (rows[3], rows[4], rows[6], rows[7]))
    assert {(r.user_log_acct, r.usrid) for r in spark.table("account_dictionary").collect()} == set(ids.items())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_points_survive_a_text_file(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(lpsa.lpsa_text_roundtrip(spark, data_dir), lpsa.LPSA_TEXT_ROUNDTRIP_SQL, data_dir, digits=17, rel=0)


def test_labeled_points_keep_every_digit(spark):
    rows = [(0.1 + 0.2, [1e-300, -2.0, 1 / 3]), (-1.0, []), (float("inf"), [5e-324])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    assert [(r.label, r.features) for r in parse_labeled_points(format_labeled_points(df)).collect()] == rows


def test_streamed_lines_are_labelled_once(spark, tmp_path):
    """The messages and lines are made up for the test."""
    src, sink, ck, model = (str(tmp_path / x) for x in ("src", "sink", "ck", "model"))
    messages = [(1, "spam", "win cash now"), (2, "ham", "see you now"), (3, "ham", "you win")]
    spark.createDataFrame(messages, "msg_id long, label string, message string").write.parquet(str(tmp_path / "sms_messages.parquet"))
    spam.save_spam_model(spam.sms_naive_bayes(spark, str(tmp_path)), model)
    schema = "line_id long, text string"
    for number, lines in enumerate(([(1, "CASH  cash"), (2, "you")], [(3, None), (4, " "), (5, "unknown")])):
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{src}/part={number}")
        stream = words.stream_source(spark, src, spark.createDataFrame([], schema).schema)
        spam.label_lines(stream, model, sink, ck, {"availableNow": True}).awaitTermination()
    got = {r.line_id: (r.spam_probability, r.predicted_label) for r in spark.read.parquet(sink).collect()}
    # Priors 2/5 and 3/5; of 5 known words, cash has 2/8 in spam and 1/10 in ham, you 1/8 and 3/10.
    odds = {1: 2 / 3 * 2.5 ** 2, 2: 2 / 3 / 2.4, 3: 2 / 3, 4: 2 / 3, 5: 2 / 3}
    assert got == {k: (pytest.approx(o / (1 + o)), "spam" if o > 1 else "ham") for k, o in odds.items()}
    assert spark.read.parquet(sink).count() == 5 and os.path.isdir(ck)


def test_a_load_counts_once(spark, tmp_path):
    schema = "user_log_acct string, item_sku_id string, order_count string"
    loads = {"0": [("ann", "7", "2"), ("ann", "7 ", "1"), ("bob", "x", "9")], "1": [("ann", "7", "4"), ("bob", "8", "NULL")]}
    path = str(tmp_path / "store")
    added = [accounts.merge_load(spark.createDataFrame(loads[name], schema), name, path) for name in ("0", "1", "0")]
    assert added == [True, True, False]
    rows = accounts.merged_ratings(spark, path).orderBy("product_id").collect()
    assert [(r.product_id, r.ordercount, r.last_load) for r in rows] == [(7, 7, "1"), (8, 0, "1")]
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{path}/rejected").collect()] == [("bob", "x", "9")]
