"""Sparse matrices in square tiles of a fixed size.

A tile ``(ti, tj, i, j, value)`` holds the entries of one square as arrays,
with places counted from its corner.  However many rows or columns a matrix
has, no row of its table holds more than ``size * size`` entries, also after
a transpose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums of finished squares that a task holds before it passes them on.
_HELD = 64


def to_tiles(entries: DataFrame, size: int = 256) -> DataFrame:
    """Coordinate entries ``(i, j, value)``, each place once, as tiles."""
    cell = F.struct(F.pmod("i", F.lit(size)).cast("int").alias("i"), F.pmod("j", F.lit(size)).cast("int").alias("j"), "value")
    return (entries.groupBy(F.floor(F.col("i") / size).alias("ti"), F.floor(F.col("j") / size).alias("tj"))
            .agg(F.sort_array(F.collect_list(cell)).alias("_c"))
            .select("ti", "tj", F.col("_c.i").alias("i"), F.col("_c.j").alias("j"), F.col("_c.value").alias("value")))


def from_tiles(tiles: DataFrame, size: int = 256) -> DataFrame:
    """Tiles back to coordinate entries."""
    cells = tiles.select("ti", "tj", F.inline(F.arrays_zip("i", "j", "value")))
    return cells.select((F.col("ti") * size + F.col("i")).alias("i"), (F.col("tj") * size + F.col("j")).alias("j"), "value")


def transpose_tiles(tiles: DataFrame) -> DataFrame:
    """Rows and columns swapped; no entry leaves its row of the table."""
    return tiles.select(F.col("tj").alias("ti"), F.col("ti").alias("tj"), F.col("j").alias("i"), F.col("i").alias("j"), "value")


def multiply_tiles(left: DataFrame, right: DataFrame, size: int = 256) -> DataFrame:
    """The entries of ``left`` times ``right``, without those that are 0.

    Tiles meet where a column of the one is a row of the other.  A task adds
    up the squares of the product that it comes across before they are
    shuffled, so a tall matrix times its transpose sends little."""
    def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], np.ndarray] = {}

        def ready() -> pd.DataFrame:
            parts = []
            for (ti, tj), square in held.items():
                i, j = np.nonzero(square)
                parts.append(pd.DataFrame({"i": ti * size + i, "j": tj * size + j, "value": square[i, j]}))
            held.clear()
            return pd.concat(parts)

        for batch in batches:
            for row in batch.itertuples():
                a, b = np.zeros((size, size)), np.zeros((size, size))
                a[row.i, row.k] = row.value
                b[row.k2, row.j] = row.value2
                at = (row.ti, row.tj)
                held[at] = held[at] + a @ b if at in held else a @ b
                if len(held) >= _HELD:
                    yield ready()
        if held:
            yield ready()

    a = left.select("ti", F.col("tj").alias("_t"), "i", F.col("j").alias("k"), "value")
    b = right.select(F.col("ti").alias("_t"), "tj", F.col("i").alias("k2"), "j", F.col("value").alias("value2"))
    parts = a.join(b, "_t").drop("_t").mapInPandas(product, "i bigint, j bigint, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value")).where("value != 0")
