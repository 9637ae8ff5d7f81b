import pytest

from sparklab.streaming import words

from .oracle import assert_same

CASES = [
    (words.stream_tokens, words.STREAM_TOKENS_SQL),
    (words.stream_keyword_lines, words.STREAM_KEYWORD_LINES_SQL),
    (words.stream_word_batch_counts, words.STREAM_WORD_BATCH_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_running_counts_survive_restart(spark, small_dir, tmp_path):
    """Two runs against one checkpoint count every line exactly once."""
    import os
    from pyspark.sql import functions as F
    lines = spark.read.parquet(os.path.join(small_dir, "stream_lines.parquet"))
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    lines.where(F.col("line_id") % 2 == 0).write.parquet(src + "/part=0")
    words.running_word_counts(words.stream_source(spark, src, lines.schema), sink, ck).awaitTermination()
    first = {r.word: r["count"] for r in words.read_running_word_counts(spark, ck).collect()}
    lines.where(F.col("line_id") % 2 == 1).write.parquet(src + "/part=1")
    words.running_word_counts(words.stream_source(spark, src, lines.schema), sink, ck).awaitTermination()
    words.running_word_counts(words.stream_source(spark, src, lines.schema), sink, ck).awaitTermination()
    got = words.read_running_word_counts(spark, ck)
    assert_same(got, words.RUNNING_WORD_COUNTS_SQL, small_dir)
    assert first and all(first[w] <= c for w, c in ((r.word, r["count"]) for r in got.collect()) if w in first)


def test_second_batch_reports_only_its_words(spark, tmp_path):
    src, sink, ck = (str(tmp_path / x) for x in ("src", "sink", "ck"))
    schema = "line_id long, text string"
    for number, rows in enumerate(([(1, "a b a"), (2, "c")], [(3, "b d"), (4, " ")])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/part={number}")
        stream = words.stream_source(spark, src, spark.createDataFrame([], schema).schema)
        words.changed_word_counts(stream, sink, ck, {"availableNow": True}).awaitTermination()
    got = sorted(tuple(r)[1:] for r in words.read_changed_word_counts(spark, sink).collect())
    assert got == [(2, "a", 2), (2, "b", 1), (2, "c", 1), (4, "b", 2), (4, "d", 1)]
