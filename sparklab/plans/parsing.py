"""Ingest jobs for the text-line tables: parse, quarantine bad rows, and
round-trip through LIBSVM, CSV and Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import string_hash32
from ..session import work_dir
from ..sources import parsers
from ..sources.tables import read_table
from ..sources.text import read_csv, read_lines, write_csv, write_text


def _quarantine(rejected: DataFrame, name: str, path: str | None) -> None:
    """Write rejected rows as they are to a new folder, ``path`` if given."""
    rejected.write.parquet(path or work_dir(rejected.sparkSession, name))


def score_lines_parse(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Labels and the first three scores of each match-scoring line; lines
    that do not parse are written to ``rejected_path`` (by default a fresh folder)."""
    accepted, rejected = parsers.parse_score_lines(read_table(spark, data_dir, "score_lines"))
    _quarantine(rejected, "score_lines_rejected", rejected_path)
    return accepted


def score_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population stdev, max and min of each score position."""
    accepted, _ = parsers.parse_score_lines(read_table(spark, data_dir, "score_lines"))
    values = accepted.select(F.posexplode("scores").alias("pos", "v"))
    return (values.groupBy((F.col("pos") + 1).cast("int").alias("position"))
            .agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                 F.stddev_pop("v").alias("stdev"), F.max("v").alias("max"), F.min("v").alias("min"))
            .where(F.col("n") > 0))


def libsvm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM points with 0-based sparse indices and the table's dimension."""
    return parsers.parse_libsvm_lines(read_table(spark, data_dir, "libsvm_points"))


def libsvm_write_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed points as LIBSVM text and read the folder back."""
    points = libsvm_parse(spark, data_dir)
    path = work_dir(spark, "libsvm_points_text")
    parsers.format_libsvm(points).write.text(path)
    lines = spark.read.text(path).withColumn("_id", F.lit(0))
    back = parsers.parse_libsvm_lines(lines, "_id", "value")
    return back.select("label", "size", "indices", "values")


def lpsa_parse(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Labelled dense points from ``label,f1 ... f8`` lines; bad lines are
    written to ``rejected_path`` (by default a fresh folder)."""
    accepted, rejected = parsers.parse_lpsa_lines(read_table(spark, data_dir, "lpsa_points"))
    _quarantine(rejected, "lpsa_points_rejected", rejected_path)
    return accepted


def entry_json_parse(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Typed entity records from JSON bodies; invalid bodies are
    written to ``rejected_path`` (by default a fresh folder)."""
    accepted, rejected = parsers.parse_entry_json(read_table(spark, data_dir, "entry_records"))
    _quarantine(rejected, "entry_records_rejected", rejected_path)
    return accepted


def entry_host_buckets(spark: SparkSession, data_dir: str, buckets: int = 3) -> DataFrame:
    """Entity URLs bucketed by a 32-bit hash of their host, so one site's
    records land in one bucket."""
    accepted, _ = parsers.parse_entry_json(read_table(spark, data_dir, "entry_records"))
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#\s|]*)", 1)
    with_host = accepted.select("record_id", host.alias("host")).where(
        F.col("host").isNotNull() & (F.col("host") != ""))
    return with_host.select("record_id", "host",
                            F.pmod(string_hash32(F.col("host")), F.lit(buckets)).cast("int").alias("bucket"))


def passengers_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export passengers as CSV with a header and read them back typed."""
    passengers = read_table(spark, data_dir, "passengers")
    path = work_dir(spark, "passengers_csv")
    write_csv(passengers, path)
    return read_csv(spark, path, schema=passengers.schema)


#: The title in ``Surname, Title. Given``: from the first ', ' to the next '.'.
PASSENGER_TITLE_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION passenger_title(name STRING) RETURNS STRING
RETURN nullif(trim(regexp_extract(name, r'(?s)^.*?, ([^.]*[.])', 1)), '')"""


def vector_lines_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the embeddings as plain lines of numbers to ``path`` (by default
    a fresh folder) and read the folder back as vectors."""
    path = path or work_dir(spark, "vector_lines")
    write_text(parsers.format_vectors(read_table(spark, data_dir, "embeddings"), "embedding"), path)
    return parsers.parse_vectors(read_lines(spark, [path]))


def passenger_title_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the title function by name and count passengers per title
    in SQL; the title is null when either mark is missing."""
    spark.sql(PASSENGER_TITLE_FUNCTION)
    view = "passengers_for_titles"
    read_table(spark, data_dir, "passengers").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT passenger_title(name) AS title, count(*) AS n, "
        f"count_if(survived = 1) AS n_survived FROM {view} GROUP BY 1")


SCORE_LINES_PARSE_SQL = r"""
WITH s AS (
  SELECT line_id, line, strpos(line, chr(9)) AS tab FROM score_lines),
p AS (
  SELECT line_id, trim(substr(line, 1, tab - 1), ' ') AS label_text,
         string_split(trim(substr(line, tab + 1), ' '), ' ')[1:3] AS toks
  FROM s WHERE tab > 0)
SELECT line_id, label_text::DOUBLE AS label,
       list_transform(toks, lambda t: CASE WHEN t = '?' THEN NULL ELSE t::DOUBLE END) AS scores
FROM p
WHERE regexp_matches(label_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND list_bool_and(list_transform(toks, lambda t: t = '?' OR
        regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))"""

SCORE_COLUMN_STATS_SQL = f"""
WITH acc AS ({SCORE_LINES_PARSE_SQL}),
v AS (SELECT generate_subscripts(scores, 1) AS position, unnest(scores) AS v FROM acc)
SELECT position::INTEGER AS position, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS stdev,
       max(v) AS max, min(v) AS min
FROM v GROUP BY 1 HAVING count(v) > 0"""

_LIBSVM_TOKENS_SQL = """
WITH k AS (
  SELECT point_id, string_split_regex(trim(line, ' '), ' +') AS toks FROM libsvm_points
  WHERE trim(line, ' ') <> '' AND NOT starts_with(trim(line, ' '), '#')),
p AS (
  SELECT point_id, toks[1]::DOUBLE AS label,
         list_transform(toks[2:], lambda t: split_part(t, ':', 1)::INTEGER - 1) AS indices,
         list_transform(toks[2:], lambda t: split_part(t, ':', 2)::DOUBLE) AS "values"
  FROM k)"""

LIBSVM_PARSE_SQL = _LIBSVM_TOKENS_SQL + """
SELECT point_id, label, (SELECT max(list_max(indices)) + 1 FROM p)::INTEGER AS size, indices, "values"
FROM p"""

LIBSVM_WRITE_ROUNDTRIP_SQL = _LIBSVM_TOKENS_SQL + """
SELECT label, (SELECT max(list_max(indices)) + 1 FROM p)::INTEGER AS size, indices, "values" FROM p"""

LPSA_PARSE_SQL = r"""
WITH s AS (SELECT point_id, line, strpos(line, ',') AS c FROM lpsa_points),
p AS (
  SELECT point_id, trim(substr(line, 1, c - 1), ' ') AS label_text,
         string_split_regex(trim(substr(line, c + 1), ' '), ' +') AS feats
  FROM s WHERE c > 0)
SELECT point_id, label_text::DOUBLE AS label, list_transform(feats, lambda t: t::DOUBLE) AS features
FROM p
WHERE regexp_matches(label_text, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
  AND len(feats) = 8
  AND list_bool_and(list_transform(feats, lambda t:
        regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))"""

ENTRY_JSON_PARSE_SQL = """
SELECT record_id, body->>'$.name' AS name, body->>'$.url' AS url, body->>'$.introduct' AS introduct,
       CASE WHEN json_type(body, '$.info') = 'OBJECT'
            THEN (body->'$.info')::MAP(VARCHAR, VARCHAR) END AS info
FROM entry_records WHERE json_valid(body) AND json_type(body) = 'OBJECT'"""

PASSENGERS_CSV_ROUNDTRIP_SQL = "SELECT * FROM passengers"

PASSENGER_TITLE_SQL_SQL = """
WITH t AS (
  SELECT survived,
         CASE WHEN strpos(name, ', ') = 0 THEN NULL
              WHEN strpos(substr(name, strpos(name, ', ') + 2), '.') = 0 THEN NULL
              ELSE trim(substr(substr(name, strpos(name, ', ') + 2), 1,
                               strpos(substr(name, strpos(name, ', ') + 2), '.')))
         END AS title
  FROM passengers)
SELECT title, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS n_survived FROM t GROUP BY 1"""
