"""Web archives: WARC files, and one capture index over all of them.

Spark writes records as text whose rows end as WARC records do.  Reading an
archive back gives its captures sorted by URL key and time: a run.  The index
merges the runs externally: each task gets a range of keys and merges what the
runs hold of it with a loser tree, so captures are ordered over all tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("url_key string, captured string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint, archive string, offset bigint")


def base32_sha1(text: Column) -> Column:
    """The digest as WARC headers write it: 20 bits at a time, four letters each."""
    hexed, letters = F.sha1(text), F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    parts = []
    for i in range(8):
        bits = F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 10).cast("int")
        parts += [F.substring(letters, F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*parts)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z", records: int = 4096) -> None:
    """Write a record per page to gzipped WARC files of at most ``records``.

    Of pages with equal html of ``least_bytes`` or more, that with the least id
    is a response and the others are revisits of it, without the payload.
    Null html is empty.  Blanks and control characters in a URL become
    ``%20``.  Pages that share the least id are responses alike."""
    spark, base = pages.sparkSession, work_dir(pages.sparkSession, "payloads")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("_id"), F.col(url_col).alias("_url"), html.alias("_html"),
                        F.octet_length(html).alias("_n"), base32_sha1(html).alias("_digest"))
    # Written first, so that Spark knows its size when it picks the join.
    (rows.where(F.col("_n") >= least_bytes).groupBy("_digest").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_c"))
     .where("_c > 1").drop("_c").write.parquet(base))
    rows = rows.join(spark.read.schema("_digest string, _first bigint").parquet(base), "_digest", "left")
    again = F.coalesce((F.col("_first") != F.col("_id")) & (F.col("_n") >= least_bytes), F.lit(False))
    head = F.concat(F.lit(_HTTP), F.col("_n").cast("string"), F.lit(_END))
    block = F.octet_length(head) + F.when(again, 0).otherwise(F.col("_n"))
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("_id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("_url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest")),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), name(F.col("_first")))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), block.cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), head, F.when(again, "").otherwise(F.col("_html")))
    (rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", records).text(path))


def url_key(url: str) -> str:
    """The host's labels from last to first, then path and query."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL by its form
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(headers["Content-Length"])
        yield at, headers, data[end + 4:stop]
        at = stop + 4


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:capture:").rstrip(">")
    return int(digits) if digits else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures in order.  Payloads of responses are measured;
    a revisit has its payload's length in the stored HTTP headers."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows = []
            for offset, headers, block in records(gzip.decompress(content.as_py())):
                http, payload = block.split(b"\r\n\r\n", 1)
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                kind = headers["WARC-Type"]
                if kind == "revisit":
                    size, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _number(headers["WARC-Record-ID"]), size,
                             digest, kind, _number(headers.get("WARC-Refers-To")), path.as_py(), offset))
            rows.sort(key=_order)
            yield _batch(rows)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _INDEX.split(", ")]
    kinds = [pa.int64() if c.endswith("bigint") else pa.string() for c in _INDEX.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)], names=names)


class LoserTree:
    """Merges sorted runs.  Each inner node keeps the run that lost there, so
    the next row needs one comparison per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.size = len(runs)
        self.rows = [iter(run) for run in runs]
        self.heads = [next(rows, None) for rows in self.rows]
        self.losers = [0] * self.size
        self.winner = self._play(1) if self.size > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (_order(x), a) < (_order(y), b))

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._play(2 * node), self._play(2 * node + 1)
        won, self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        return won

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            now = self.winner
            self.heads[now] = next(self.rows[now], None)
            node = (now + self.size) // 2
            while node:
                if self._before(self.losers[node], now):
                    now, self.losers[node] = self.losers[node], now
                node //= 2
            self.winner = now


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(row[7], []).append(row)
    rows = []
    for row in LoserTree(list(runs.values())):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives of a folder, ordered by URL key, time and
    id over all partitions: ``url_key``, ``captured``, ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    the place of the record (``archive``, ``offset`` when unpacked)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs_path = work_dir(spark, "capture-runs")
    files.mapInArrow(_captures, _INDEX).write.parquet(runs_path)
    runs = spark.read.schema(_INDEX).parquet(runs_path)
    order = ["url_key", "captured", "page_id"]
    return (runs.repartitionByRange(*order, "archive").sortWithinPartitions("archive", *order).mapInArrow(_merged, _INDEX))
