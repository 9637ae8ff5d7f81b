"""From raw documents to packed training sequences, in stages that each read
what the one before has written.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")      # needs TOKENIZER_DIR
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklab.llm import language, personal
from sparklab.llm.mixing import Mix
from sparklab.llm.packing import pack_texts
from sparklab.llm.similarity import near_duplicates
from sparklab.session import stored, table_path, work_dir


#: Columns that the stages read or set; they keep all others as they are, whatever their names.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """Other columns under names that no stage uses."""
    return docs.toDF(*[c if c in COLUMNS else f"_column_{i}" for i, c in enumerate(docs.columns)])


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text.  Texts that are null or
    have no letter go.  Without any labelled text, all stay as they are."""
    model = language.train(docs)
    if model is None:
        return docs
    rows = _apart(docs)
    found = language.identify(rows, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of
    its five-word shingles, and one of rows with the same id and text.
    Documents without an id stay."""
    rows = _apart(docs)
    kept = near_duplicates(rows).where("kept").select("doc_id", F.lit(True).alias("_kept")).distinct()
    same = Window.partitionBy("doc_id", "_mark").orderBy("_mark")
    chosen = (rows.join(kept, "doc_id", "left").where("_kept or doc_id is null").withColumn("_mark", F.xxhash64("text"))
              .withColumn("_copy", F.row_number().over(same)))
    return chosen.where("_copy = 1 or doc_id is null").select(*rows.columns).toDF(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``[EMAIL]``.  A
    null text stays null."""
    rows = _apart(docs)
    proposed = personal.propose(rows)
    model = personal.learn_spans(stored(proposed.select("_spans"), "proposed"))
    found = proposed.withColumn("_found", model.spans())
    found = found.withColumn("text", F.when(F.size("_found") > 0, personal.redact("text", "_found")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*rows.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One and a half times the words that there are, with the sources weighted
    3, 1, 2, 3, ...; none is read more than twice.  A larger mix leaves fewer
    words of a large source unread.  A document read twice is two rows; texts
    without words are never read."""
    return Mix(docs, weights=(3, 1, 2), amount=1.5, epochs=2).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024; a row per piece."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, path = spark.read.parquet(table_path(data_dir, "documents")), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        docs.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(docs.schema).parquet(f"{path}/{number}")
    return docs
