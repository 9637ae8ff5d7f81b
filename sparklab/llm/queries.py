"""Each job over its whole table, with production settings: functions of the
session and the folder that holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path, work_dir
from . import language
from .archives import capture_index, write_archives
from .licences import scan_licences
from .mixing import Mix
from .packing import pack_texts
from .personal import learn_spans, propose, span_list
from .rules import learn_rules, text_statistics
from .similarity import near_duplicates
from .vectors import near_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times
    the corpus, with the sources weighted 3, 1, 2, 3, 1, 2, ... and read twice
    at most, and the slot of the schedule in which the first of them stand."""
    mix = Mix(_table(spark, data_dir, "documents"), weights=(3, 1, 2), amount=1.5, epochs=2)
    return mix.taken.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 1,024 tokens that hold every document; a row per
    piece, its token ids given by their checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_texts(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never sees the
    quarter of the documents held out for measuring it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents.where(~F.coalesce(held_out, F.lit(True))))
    return language.identify(documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"),
                             model).drop("text")


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows from a table in the shared folder, computed once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind meet its
    exact rule, a checksum of where, and all spans."""
    proposed = _written(propose(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "proposed")
    found = proposed.select("doc_id", learn_spans(proposed).spans().alias("_found"))
    found = found.withColumn("_base", F.expr("filter(_found, x -> x.valid)"))
    counts = [F.expr(f"cast(size(filter(_base, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}")
              for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(span_list("_base"), 256).alias("base_sha256"),
                        span_list("_found").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept: it has ten
    words, repeats no more than a fifth of them in runs, and meets no rule
    learned from the quality labels."""
    stats = _written(text_statistics(_table(spark, data_dir, "documents")), "statistics")
    labels = _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(stats.join(labels, "doc_id"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & rules.kept()).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records, and the capture index read from the
    archives."""
    path = work_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    return capture_index(spark, path)
