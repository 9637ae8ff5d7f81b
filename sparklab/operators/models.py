"""Helpers around ``pyspark.ml``: vector columns, saving and reloading
models, and reading class probabilities without a Python UDF."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored, work_dir


def with_vector(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def probability_of(col: str = "probability", cls: int = 1) -> Column:
    """The probability of class ``cls`` from a probability vector."""
    return vector_to_array(F.col(col))[cls]


def save_and_reload(model, loader, spark, name: str):
    """Write a model (or unfitted pipeline) to a fresh folder under the
    shared checkpoint root and read it back with ``loader``."""
    path = work_dir(spark, name)
    model.write().save(path)
    return loader.load(path), path


def topics_by_em(texts: DataFrame, id_col: str, counts_col: str, n_terms: int, k: int, seed: int,
                 iterations: int = 20) -> tuple[np.ndarray, DataFrame]:
    """Latent Dirichlet allocation by expectation-maximisation, with the update
    and the priors of ``pyspark.ml``'s optimizer ``"em"``.

    That one keeps an edge of a graph for every word of every text and shuffles
    along them in each iteration.  Here the texts stay where they are, each with
    its words' expected numbers per topic, and only sums per term are shuffled.
    The model, ``k`` numbers a term, goes to all tasks.

    ``counts_col`` holds sparse term counts below ``n_terms``.  Returns the
    terms' shares of each topic, ``[n_terms, k]``, and ``id_col`` with each
    text's ``mixture`` of topics, zeros for a text without words.  The start
    depends on the seed alone, not on how the rows are partitioned."""
    kind = texts.schema[id_col].dataType
    prior, smooth = 50.0 / k, 0.1
    names = ["_id", "_terms", "_times", "_given"]
    schema = f"_id {kind.simpleString()}, _terms array<int>, _times array<double>, _given array<double>"

    def lists(values: np.ndarray, each: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, each), pa.int32()), pa.array(values))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = (batch.column(1).field(name) for name in ("indices", "values"))
            yield pa.record_batch([batch.column(0), terms, times, lists(np.zeros(len(batch) * k), k)], names=names)

    def iterate(rows: DataFrame, model: np.ndarray) -> DataFrame:
        weight = (model + smooth) / (model.sum(axis=0) + smooth * n_terms)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, id_type = np.zeros((n_terms, k)), None
            for batch in batches:
                ids, terms, times, given = batch.columns
                id_type = ids.type
                text = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy(zero_copy_only=False))
                term = terms.flatten().to_numpy()
                share = weight[term] * (given.flatten().to_numpy().reshape(-1, k)[text] + prior)
                share *= (times.flatten().to_numpy() / share.sum(axis=1))[:, None]
                for topic in range(k):
                    sums[:, topic] += np.bincount(term, share[:, topic], n_terms)
                given = np.stack([np.bincount(text, share[:, topic], len(batch)) for topic in range(k)], axis=1)
                yield pa.record_batch([ids, terms, times, lists(given.ravel(), k)], names=names)
            seen = np.flatnonzero(sums.any(axis=1))
            if len(seen):  # one row a term, known by its lack of counts
                yield pa.record_batch([pa.nulls(len(seen), id_type), lists(seen.astype(np.int32), 1),
                                       pa.nulls(len(seen), pa.list_(pa.float64())), lists(sums[seen].ravel(), k)], names=names)

        return rows.mapInArrow(expect, schema)

    model = np.random.default_rng(seed).random((n_terms, k))
    rows, before = texts.select(F.col(id_col).alias("_id"), counts_col).mapInArrow(unpack, schema), None
    for done in range(1, iterations + 1):
        rows = iterate(rows, model)
        rows = rows.persist() if done % 10 else stored(rows, "topic_texts")  # now and then, so that the lineage stays short
        sums = (rows.where("_times is null").groupBy(F.col("_terms")[0].alias("term"))
                .agg(*[F.sum(F.col("_given")[topic]).alias(f"t{topic}") for topic in range(k)])).toPandas()
        model = np.zeros((n_terms, k))
        model[sums["term"].to_numpy()] = sums.drop(columns="term").to_numpy()
        if before is not None:
            before.unpersist()
        before, rows = rows, rows.where("_times is not null")
    words = F.aggregate("_given", F.lit(0.0), lambda total, x: total + x)
    mixture = F.transform("_given", lambda x: F.when(words > 0, (x + prior) / (words + k * prior)).otherwise(0.0))
    return model / model.sum(axis=0), rows.select(F.col("_id").alias(id_col), mixture.alias("mixture"))
