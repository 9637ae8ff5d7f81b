"""Mixing text sources to target weights.

The documents of each source are put in a fixed shuffled order and read as
one stream of words, as often as the target asks, cut into blocks of equal
length.  A low-discrepancy schedule says which source gives the next block:
slot i falls at the fractional part of i times the golden ratio, and the
source whose share of the cumulative weights covers that point is next.  So
every stretch of the mix holds the sources close to their weights."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

_GOLDEN = (math.sqrt(5) - 1) / 2
_LOW = 1 << 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("bigint")


def capped_targets(sizes: list[int], weights: list[float], total: float, epochs: float) -> list[float]:
    """Share ``total`` by weight, none above ``epochs`` times its size; what a
    capped source can't take goes to the others by weight."""
    targets, free = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    left = float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > epochs * sizes[i]}
        for i in full or free:
            targets[i] = float(epochs * sizes[i]) if full else unit * weights[i]
            left -= targets[i] if full else 0.0
        free -= full or free
    return targets


def _schedule(spark, slots: int, shares: list[float]) -> DataFrame:
    """``(_s, _block, slot)``: the slots in order, ranked within each source."""
    total, bounds, at = sum(shares), [], 0.0
    for share in shares[:-1]:
        at += share / total
        bounds.append(at)
    # i * golden ratio, modulo 1, without losing digits for a large i
    high, low = F.floor(F.col("slot") / _LOW), F.col("slot") % _LOW
    point = high * math.fmod(_LOW * _GOLDEN, 1.0) + low * _GOLDEN
    source = F.lit(0)
    if bounds:
        source = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("_u")))
    chunk = max(1, math.isqrt(slots))
    drawn = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("_u", point - F.floor(point))
             .select("slot", source.alias("_s"), F.floor(F.col("slot") / chunk).alias("_chunk")))
    before = (drawn.groupBy("_s", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select("_s", "_chunk", (F.sum("_n").over(Window.partitionBy("_s").orderBy("_chunk")) - F.col("_n"))
                      .alias("_before")))
    within = F.row_number().over(Window.partitionBy("_s", "_chunk").orderBy("slot")) - 1
    return (drawn.withColumn("_within", within).join(before, ["_s", "_chunk"])
            .select("_s", (F.col("_before") + F.col("_within")).alias("_block"), "slot"))


class Mix:
    """A mix of the sources of ``documents``.

    ``weights``: the weight of each source, in code-point order with the null
    source last, repeating.  ``amount``: words of the mix as a multiple of all
    words there are.  ``epochs``: how often a source can be read at most.

    ``layout``: every input row with ``size`` (its words), ``source_size``,
    ``target`` and its place in its source's stream.  ``blocks``: what each
    slot of the mix holds, as ``(slot, epoch, id, first_word, n_words)`` and
    the document's place.  ``taken``: the layout with ``taken``, its words in
    the mix.

    Texts that are null or blank have no words and are never taken.  Rows that
    repeat an id are separate documents.  The order depends on ids and sizes
    alone, so reruns agree.  One row per source passes through the driver; the
    sources are the ones the weights are set for."""

    def __init__(self, documents: DataFrame, weights: Iterable[float] = (1.0,), amount: float = 1.0,
                 epochs: int = 1, block_words: int = 1024, id_col: str = "doc_id", source_col: str = "source",
                 text_col: str = "text"):
        spark, path = documents.sparkSession, work_dir(documents.sparkSession, "mix")
        self.epochs, self.block = epochs, block_words
        self.given, self.key = documents, [F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                                           F.xxhash64(text_col).alias("_mark")]
        slim = documents.select(*self.key, word_count(F.col(text_col)).alias("_size"))
        slim.write.parquet(f"{path}/sizes")
        slim = spark.read.schema(slim.schema).parquet(f"{path}/sizes")
        found = sorted(slim.groupBy("_source").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).collect(),
                       key=lambda r: (r["_source"] is None, r["_source"] or ""))
        cycle = list(weights)
        sizes = [r["size"] for r in found]
        targets = capped_targets(sizes, [cycle[i % len(cycle)] for i in range(len(found))], amount * sum(sizes), epochs)
        table = spark.createDataFrame(
            [(r["_source"], i, r["size"], t, round(t)) for i, (r, t) in enumerate(zip(found, targets))],
            "_name string, _s int, source_size bigint, target double, _words bigint")
        parts = max(1, math.isqrt(sum(r["n"] for r in found)))
        order = F.xxhash64("_id", "_size")

        def placed(df: DataFrame) -> DataFrame:
            return (df.join(F.broadcast(table), F.col("_source").cast("string").eqNullSafe(F.col("_name")))
                    .withColumn("_order", order).withColumn("_part", F.pmod(order, F.lit(parts))).drop("_name"))

        sums = placed(slim).groupBy("_s", "_part").agg(F.sum("_size").alias("_n"))
        before = sums.select("_s", "_part", (F.sum("_n").over(Window.partitionBy("_s").orderBy("_part")) - F.col("_n"))
                             .alias("_before"))
        run = (Window.partitionBy("_s", "_part").orderBy("_order", "_id", "_size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        self.layout = (placed(slim)
                       .withColumn("_ahead", F.sum("_size").over(run) - F.col("_size"))
                       .join(before, ["_s", "_part"])
                       .select("_s", (F.col("_before") + F.col("_ahead")).alias("_at"), F.col("_id").alias(id_col),
                               F.col("_source").alias(source_col), F.col("_size").alias("size"), "source_size",
                               "target", "_words", "_mark"))
        self.source_col = source_col
        self.id_col = id_col
        shares = [t for t in targets]
        self.slots = sum(-(-round(t) // block_words) for t in targets)
        self.schedule = _schedule(spark, self.slots, shares) if self.slots else None
        self.spark, self.sources = spark, len(found)

    def read(self) -> DataFrame:
        """The layout with a row for each time a document is read: ``epoch``
        and ``n_words``, fewer than its size where the target cuts it."""
        start = F.col("_at") + F.col("epoch") * F.col("source_size")
        return (self.layout.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(self.epochs - 1))))
                .withColumn("_start", start)
                .withColumn("n_words", F.least("size", F.col("_words") - F.col("_start"))).where("n_words > 0"))

    @property
    def blocks(self) -> DataFrame:
        size = F.lit(self.block)
        cut = (self.read().withColumn("_end", F.col("_start") + F.col("n_words"))
               .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_start") / size),
                                                          F.floor((F.col("_end") - 1) / size)))))
        low, high = F.greatest("_start", F.col("_block") * size), F.least("_end", (F.col("_block") + 1) * size)
        pieces = cut.select("_s", "_at", "_block", self.id_col, "epoch", (low - F.col("_start")).alias("first_word"),
                            (high - low).alias("n_words"))
        if self.schedule is None:
            return pieces.withColumn("slot", F.lit(0).cast("bigint"))
        # A source that the points gave a few slots too few has its last blocks at the end.
        late = F.lit(self.slots) + F.col("_block") * self.sources + F.col("_s")
        return pieces.join(self.schedule, ["_s", "_block"], "left").withColumn("slot", F.coalesce("slot", late))

    @property
    def taken(self) -> DataFrame:
        used = self.blocks.groupBy("_s", "_at").agg(F.sum("n_words").alias("_taken"), F.min("slot").alias("first_slot"))
        return (self.layout.join(used, ["_s", "_at"], "left")
                .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("bigint")))

    def documents(self) -> DataFrame:
        """The rows of every document that the mix reads, one for each time,
        in the order of the slots that they begin in over the whole table.  A
        document in which its source's target ends is taken whole.

        Slots are worked out without the texts, which meet them in one shuffle
        by id, source and text; a second one puts them in order.  Equal rows
        are numbered on both sides, so each gets slots of its own."""
        if self.schedule is None:
            return self.given.limit(0)
        late = F.lit(self.slots) + F.col("_block") * self.sources + F.col("_s")
        read = (self.read().withColumn("_block", F.floor(F.col("_start") / self.block)).join(self.schedule, ["_s", "_block"], "left")
                .groupBy("_s", "_at", F.col(self.id_col).alias("_id"), F.col(self.source_col).alias("_source"), "_mark")
                .agg(F.collect_list(F.struct(F.coalesce("slot", late).alias("slot"), F.col("_start").alias("at"))).alias("_slots")))
        texts = self.given.select(*self.key, F.lit(None).cast(read.schema["_slots"].dataType).alias("_slots"),
                                  F.struct(*self.given.columns).alias("_row"))
        key = ["_id", "_source", "_mark"]
        both = (texts.unionByName(read.select(*key, "_slots", F.lit(None).cast(texts.schema["_row"].dataType).alias("_row")))
                .withColumn("_text", F.col("_row").isNotNull()).repartition(*key))
        both = both.withColumn("_copy", F.row_number().over(Window.partitionBy(*key, "_text").orderBy("_text")))
        found = both.withColumn("_slots", F.max("_slots").over(Window.partitionBy(*key, "_copy")))
        rows = found.where("_text").select("_row", F.explode("_slots").alias("_slot"))
        return rows.repartitionByRange("_slot").sortWithinPartitions("_slot").select("_row.*")
