import json

import pytest

from sparklab.plans import parsing

from .oracle import assert_same

CASES = [
    (parsing.score_lines_parse, parsing.SCORE_LINES_PARSE_SQL),
    (parsing.score_column_stats, parsing.SCORE_COLUMN_STATS_SQL),
    (parsing.libsvm_parse, parsing.LIBSVM_PARSE_SQL),
    (parsing.libsvm_write_roundtrip, parsing.LIBSVM_WRITE_ROUNDTRIP_SQL),
    (parsing.lpsa_parse, parsing.LPSA_PARSE_SQL),
    (parsing.entry_json_parse, parsing.ENTRY_JSON_PARSE_SQL),
    (parsing.passengers_csv_roundtrip, parsing.PASSENGERS_CSV_ROUNDTRIP_SQL),
    (parsing.passenger_title_sql, parsing.PASSENGER_TITLE_SQL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, digits=9)


def test_score_line_rules(spark):
    # Made-up lines covering each rejection rule.
    rows = [(1, "1\t0.5 ? 2"), (2, "no tab here"), (3, "label\t1 2"), (4, "0\t1  2"),
            (5, "1.0\t"), (6, " 0 \t 3 4 5 x"), (7, "1\t1 abc"), (8, "0.0\t?")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    from sparklab.sources.parsers import parse_score_lines
    acc, rej = parse_score_lines(df)
    got = {r.line_id: list(r.scores) for r in acc.collect()}
    assert got == {1: [0.5, None, 2.0], 6: [3.0, 4.0, 5.0], 8: [None]}
    assert sorted(r.line_id for r in rej.collect()) == [2, 3, 4, 5, 7]


def test_entry_host_buckets(spark, small_dir):
    from .test_orders import _java_hash
    rows = parsing.entry_host_buckets(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.bucket == _java_hash(r.host) % 3


def test_json_bodies_that_count(spark):
    # Made-up bodies: only one whole, valid object each is a record.
    good = {1: '{"name": "a", "info": {"k": "v"}}', 2: '\n {"name": "b"} ', 3: '{"name": "c", "info": "text"}',
            4: '{"name": "d", "info": [1]}', 5: "{}"}
    bad = {11: "{'name': 'x'}", 12: '{"name": "x"} trailing', 13: "NaN", 14: "[1]", 15: '{"name": "x"', 16: "", 17: None,
           18: '{"name": "x"}, {"name": "y"}', 19: '"text"'}
    from sparklab.sources.parsers import parse_entry_json
    accepted, rejected = parse_entry_json(spark.createDataFrame([*good.items(), *bad.items()], "record_id long, body string"))
    rows = {r.record_id: r for r in accepted.collect()}
    assert {i: r.name for i, r in rows.items()} == {1: "a", 2: "b", 3: "c", 4: "d", 5: None}
    assert rows[1].info == {"k": "v"} and rows[3].info is None
    assert {r.record_id for r in rejected.collect()} == set(bad)


def test_hosts_that_urls_have(spark, tmp_path):
    urls = ["http://my_host.com/a", "https://bücher.example/ü", "http://a.example/x y", "http://b.example|c", "http://u:p@c.example:80",
            "http://d.example", "mailto:x", "/path", None]
    rows = [(i, json.dumps({"url": u})) for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "record_id long, body string").write.parquet(str(tmp_path / "entry_records.parquet"))
    got = {r.record_id: r.host for r in parsing.entry_host_buckets(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(["my_host.com", "bücher.example", "a.example", "b.example", "c.example", "d.example"]))


def test_csv_keeps_texts_exactly(spark, tmp_path):
    from sparklab.sources.text import read_csv, write_csv
    rows = [(1, "  both ends  "), (2, "two\nlines"), (3, ""), (4, None), (5, 'a "quoted", one\\'), (6, "cr\r\nlf"), (7, "\t")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == rows


def test_titles_need_both_marks(spark):
    spark.sql(parsing.PASSENGER_TITLE_FUNCTION)
    names = ["Doe, Dr. Jo", "no marks", "Doe, no dot", "A. B", "Doe,  the Hon. X, Y. Z", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r.t for r in df.selectExpr("passenger_title(name) as t").collect()] == ["Dr.", None, None, None, "the Hon.", None, None]


def test_csv_keeps_texts_that_look_like_the_null_mark(spark, tmp_path):
    from sparklab.sources.text import read_csv, write_csv
    texts = [None, "", "N", "\\N", "\\\\N", "\\N\n", " \\N", "a\nb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(rows, str(tmp_path / "csv"))
    assert [r.text for r in read_csv(spark, str(tmp_path / "csv"), rows.schema).orderBy("id").collect()] == texts


def test_vector_lines(spark, odd_dir, tmp_path):
    from collections import Counter
    import math
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    want = Counter(tuple(r.embedding) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding))
    path = str(tmp_path / "vectors")
    assert Counter(tuple(r.features) for r in parsing.vector_lines_roundtrip(spark, odd_dir, path).collect()) == want
    assert all(set(r.value) <= set("0123456789.-E ") for r in spark.read.text(path).collect())


def test_rejected_rows_are_written_where_asked(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/score_lines.parquet")
    accepted = parsing.score_lines_parse(spark, odd_dir, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.columns == ["line_id", "line"] and rejected.count() == lines.count() - accepted.count() > 0
