"""Word streams: tokens per line, keyword flags, per-arrival-batch counts
and running counts kept in checkpointed state.

Sources are any file folder (or single file) of ``(line_id, arrived_at,
text)`` rows; every job also accepts a ready streaming DataFrame.  Tests
and one-shot runs use ``availableNow`` triggers, which process what is
there and stop; a service would pass a processing-time trigger instead."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.text import space_words
from ..session import work_dir


def stream_source(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a folder, or of one file through a one-file glob
    (the file source would otherwise treat a file path as a partition
    root)."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return lines.select("line_id", F.posexplode(space_words(F.col("text"))).alias("_p", "word"), "arrived_at") \
        .select("line_id", (F.col("_p") + 1).cast("int").alias("position"), "word", "arrived_at")


def keyword_flags(lines: DataFrame, keyword: str) -> DataFrame:
    """Whether any word of the line contains ``keyword`` (never null)."""
    hit = F.exists(space_words(F.col("text")), lambda w: w.contains(keyword))
    return lines.select("line_id", F.coalesce(hit, F.lit(False)).alias("has_keyword"))


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append a stateless stream to files and process everything available."""
    q = (stream.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def batch_word_counts(lines: DataFrame, sink: str, checkpoint: str, seconds: int = 10) -> StreamingQuery:
    """Word counts per ``seconds``-long arrival batch with no state across
    micro-batches: each micro-batch writes its own counts under its epoch
    id, replacing that epoch's folder if it is replayed, so a retried batch
    never adds twice.  ``read_batch_word_counts`` combines the epochs."""
    words = lines.select(F.window("arrived_at", f"{seconds} seconds")["start"].alias("batch_start"),
                         F.explode(space_words(F.col("text"))).alias("word"))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
        counts.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return (words.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_batch_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return (spark.read.parquet(sink).groupBy("batch_start", "word")
            .agg(F.sum("count").alias("count")))


def running_word_counts(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running count per word over the whole stream, state kept in the
    checkpoint folder (it never expires).  After each micro-batch the
    updated counts are written under the epoch id (update mode, replay
    safe); a restart with the same checkpoint resumes where it stopped."""
    counts = (lines.select(F.explode(space_words(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_running_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The count of every word after the last finished batch, from the state
    in the stream's checkpoint; past batches are not read."""
    return spark.read.format("statestore").load(checkpoint).select("key.word", "value.count")


def changed_word_counts(lines: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running word counts that report, after each micro-batch, only the words
    in it.  ``trigger`` takes the arguments of Spark's own, by default every
    10 seconds.  State stays in the checkpoint; a replayed batch replaces its
    rows.  Lines without a word only mark how far a batch reaches."""
    counts = (lines.select("line_id", F.explode_outer(space_words(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.max("line_id").alias("line_id")))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={epoch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_changed_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``(batch_id, last_line_id, word, count)`` of every batch so far."""
    rows = spark.read.parquet(sink).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    last = rows.groupBy("batch_id").agg(F.max("line_id").alias("last_line_id"))
    return rows.where("word is not null").join(last, "batch_id").select("batch_id", "last_line_id", "word", "count")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(data_dir, "stream_lines.parquet")
    return stream_source(spark, path, spark.read.parquet(path).schema)


def stream_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines, split them into word occurrences, write them out."""
    base = work_dir(spark, "stream_tokens")
    run_to_files(tokens(_lines(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_keyword_lines(spark: SparkSession, data_dir: str, keyword: str = "quo") -> DataFrame:
    """Stream the lines and flag those with a word containing ``keyword``."""
    base = work_dir(spark, "stream_keyword_lines")
    run_to_files(keyword_flags(_lines(spark, data_dir), keyword), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_word_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 10-second arrival batch, written idempotently."""
    base = work_dir(spark, "stream_batch_counts")
    batch_word_counts(_lines(spark, data_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_batch_word_counts(spark, f"{base}/out")


STREAM_TOKENS_SQL = """
SELECT line_id, pos::INTEGER AS position, word, arrived_at FROM (
  SELECT line_id, arrived_at, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT line_id, arrived_at, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
        FROM stream_lines))"""

STREAM_KEYWORD_LINES_SQL = """
SELECT line_id, coalesce(list_bool_or(list_transform(list_filter(string_split(text, ' '), lambda x: x <> ''),
                                                     lambda w: contains(w, 'quo'))), false) AS has_keyword
FROM stream_lines"""

STREAM_WORD_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at, TIMESTAMP '1970-01-01') AS batch_start, word,
       count(*) AS count
FROM (SELECT arrived_at, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM stream_lines)
GROUP BY 1, 2"""

RUNNING_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM stream_lines)
GROUP BY 1"""
