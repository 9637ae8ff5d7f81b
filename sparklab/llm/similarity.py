"""Near-duplicate documents by a set similarity join over word shingles.

Candidates come from chosen-path trees: each document walks down every tree
by its minwise shingle under that level's hash; a node with few documents is
compared exhaustively, a larger one branches again.  Two documents of
similarity s share the first d nodes of a tree with probability s^d, so
t independent trees miss a pair with (1 - s^d)^t.  There are as many trees as
keep this below 0.001 at the wanted similarity: 12 for 0.85, 18 for 0.8.

Nodes are compared by small sketches, which gather documents into clusters of
possible copies; within a cluster every pair is decided on the full sets, in
blocks of bounded size that go to different tasks.  Documents with the same
set form one class and take part once.  Nodes that stay large after the last
level are compared exhaustively too, in pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_stars
from ..session import work_dir
from .tokens import WordHasher, mix, shingles

LEVELS, LEAF, MISSED = 5, 8, 0.001
#: Digests in a sketch; they come from the first trees.
DIGESTS = 60
#: Documents, and shingles, of a cluster that one block holds.
BLOCK, BLOCK_ITEMS = 512, 2_000_000
_SLICE = 4096


def trees_for(percent: int) -> int:
    """Trees that miss at most ``MISSED`` of the pairs with this similarity."""
    met = (percent / 100) ** LEVELS
    return max(DIGESTS // LEVELS, ceil(log(MISSED) / log(1 - met)) if 0 < met < 1 else 0)


def _minima(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    low = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(items), _SLICE):
        np.minimum(low, (items[i:i + _SLICE, None] * seeds).min(axis=0), out=low)
    return mix(low)


def _pack(values: np.ndarray) -> np.ndarray:
    """Sixty 4-bit digests in four words of 15."""
    nibbles = (values >> np.uint64(60)).reshape(len(values), 4, 15)
    return (nibbles << (np.arange(15, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sign(size: int, trees: int):
    seeds = mix(np.arange(1, trees * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            n = len(batch)
            sizes, marks = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            low = np.zeros((n, len(seeds)), np.uint64)
            for i, words in enumerate(hasher.texts(batch.column(1))):
                items = shingles(words, size)
                if len(items):
                    sizes[i], low[i] = len(items), _minima(items, seeds)
                    marks[i] = items.sum(dtype=np.uint64), mix(items + np.uint64(7)).sum(dtype=np.uint64)
            digest = _pack(low[:, :DIGESTS])
            yield pa.record_batch([
                batch.column(0), pa.array(sizes), pa.array(marks[:, 0].view(np.int64)),
                pa.array(marks[:, 1].view(np.int64)), *[pa.array(digest[:, k]) for k in range(4)],
                pa.array([x.tobytes() for x in low], pa.binary())],
                names=["_doc", "_n", "_f1", "_f2", "_s0", "_s1", "_s2", "_s3", "_low"])
    return run


def _paths(trees: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document and tree: the nodes on its path, root first."""
        for batch in batches:
            low = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint64).reshape(-1, trees, LEVELS)
            nodes, above = [], np.broadcast_to(np.arange(1, trees + 1, dtype=np.uint64), low.shape[:2])
            for level in range(LEVELS):
                above = mix(above * np.uint64(31) + low[:, :, level])
                nodes.append(pa.array(above.reshape(-1).view(np.int64)))
            ids = pa.array(np.repeat(batch.column(0).to_numpy(), trees))
            yield pa.record_batch([ids, *nodes], names=["_rep", *[f"_p{i}" for i in range(LEVELS)]])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingles(words, size).view(np.int64) for words in hasher.texts(batch.column(2))]
            yield pa.record_batch([*batch.columns[:2], pa.array(sets, pa.list_(pa.int64())), *batch.columns[3:]],
                                  names=["_rep", "_cluster", "_set", "_blocks"])
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over
    the items that occur in several sets."""
    items, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(place, minlength=len(items)) > 1
    column = np.cumsum(common) - 1
    keep = common[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(common.sum()), _SLICE):
        i, j = np.searchsorted(column, [low, low + _SLICE])
        part = np.zeros((len(sets), _SLICE), dtype=np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        total += part @ part.T
    return total


def _trees(ids: np.ndarray, near: np.ndarray) -> pa.Table:
    """The links of a matrix, thinned to one star for each group that they
    connect."""
    below, above, left = [], [], np.ones(len(ids), dtype=bool)
    for i in np.argsort(ids, kind="stable"):
        if left[i]:
            left[i] = False
            edge = np.array([i])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & left)
                left[edge] = False
                below += [ids[i]] * len(edge)
                above += ids[edge].tolist()
    return pa.table({"_a": pa.array(above, pa.int64()), "_b": pa.array(below, pa.int64())})


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """The links within two blocks of a cluster."""
        sets = [np.asarray(x.values) for x in table.column("_set").combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        common = _overlaps(sets)
        return _trees(table.column("_rep").to_numpy(), common * 100 >= (sizes[:, None] + sizes - common) * percent)
    return run


def _sketched(most: float):
    def run(table: pa.Table) -> pa.Table:
        """Documents in two blocks of a node whose sketches are alike."""
        total = np.zeros((len(table), len(table)), dtype=np.uint8)
        for name in ("s0", "s1", "s2", "s3"):
            word = table.column(name).to_numpy().view(np.uint64)
            x = word[:, None] ^ word
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            x &= np.uint64(0x111111111111111)
            total += np.bitwise_count(x)
        return _trees(table.column("_rep").to_numpy(), total <= most)
    return run


def _differing(a: str, b: str) -> Column:
    """How many of the 60 digests of two sketches differ."""
    total = F.lit(0)
    for i in range(4):
        x = F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x111111111111111)))
    return total


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id of its group) and ``kept`` (whether it is that one).
    Words are split at ASCII white space, with A-Z as a-z.  A text with fewer
    words than a shingle is one shingle.  Null and blank texts have no
    shingles and stand alone.  Rows that repeat an id are one document if
    their texts are equal; else each text may link the id to others."""
    spark, trees = documents.sparkSession, trees_for(percent)
    base = work_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    texts = documents.select(F.col(id_col).cast("bigint").alias("_doc"), F.col(text_col).alias("_text"))
    signed = written(texts.mapInArrow(
        _sign(shingle_words, trees), "_doc bigint, _n bigint, _f1 bigint, _f2 bigint, _s0 bigint, _s1 bigint, "
        "_s2 bigint, _s3 bigint, _low binary"), "signatures")
    mark = ["_f1", "_f2", "_n"]
    classes = written(signed.where("_n > 0").groupBy(*mark).agg(F.min("_doc").alias("_rep")), "classes")
    reps = written(signed.where("_n > 0").join(classes, mark).where(F.col("_doc") == F.col("_rep"))
                   .dropDuplicates(["_rep", "_f1"])
                   .select("_rep", "_n", "_low", F.struct(*[F.col(f"_s{i}").alias(f"s{i}") for i in range(4)]).alias("_k")),
                   "representatives")

    # Walk down: a level keeps the rows whose node is shared; large nodes go on.
    front = reps.select("_rep", "_low").mapInArrow(
        _paths(trees), ", ".join(["_rep bigint", *[f"_p{i} bigint" for i in range(LEVELS)]]))
    leaves = []
    for level in range(LEVELS):
        node = f"_p{level}"
        shared = front.groupBy(node).agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
        met = written(front.join(shared, node).withColumnRenamed(node, "_node"), f"level-{level}")
        leaves.append(met.where(F.col("_members") <= LEAF).select("_node", "_rep"))
        front = met.where(F.col("_members") > LEAF).drop("_node", "_members")
        large = met.where(F.col("_members") > LEAF).select("_node", "_rep")
    members = reduce(DataFrame.unionByName, leaves)
    alike = [written(_alike(
        members.join(members.toDF("_node", "_b"), "_node").where(F.col("_rep") > F.col("_b"))
        .select(F.col("_rep").alias("_a"), "_b").distinct(), reps, percent), "alike")]
    large = large.join(large.groupBy("_node").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks")), "_node")
    alike.append(written(
        _in_blocks(large.join(reps.select("_rep", "_k.*"), "_rep")).groupBy("_node", "_i", "_j")
        .applyInArrow(_sketched(_most_differing(percent)), "_a bigint, _b bigint").distinct(), "alike-large"))

    # Decide every pair of a cluster on the full sets, block against block.
    stars = component_stars(reduce(DataFrame.unionByName, alike).distinct(), "_a", "_b").toDF("_rep", "_cluster")
    clusters = stars.unionByName(stars.select(F.col("_cluster").alias("_rep"), "_cluster").distinct())
    clusters = written(clusters.join(reps.select("_rep", "_n"), "_rep"), "clusters")
    shape = clusters.groupBy("_cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("_n") / BLOCK_ITEMS)).cast("int").alias("_blocks"))
    wanted = clusters.join(shape, "_cluster").select(F.col("_rep").alias("_doc"), "_cluster", "_blocks")
    sets = _in_blocks(texts.join(wanted.hint("merge"), "_doc").select("_doc", "_cluster", "_text", "_blocks").mapInArrow(
        _full_sets(shingle_words), "_rep bigint, _cluster bigint, _set array<bigint>, _blocks int"))
    links = written(sets.groupBy("_cluster", "_i", "_j").applyInArrow(_linked(percent), "_a bigint, _b bigint")
                    .where("_a != _b").distinct(), "links")
    joined = component_stars(links, "_a", "_b")

    labels = classes.join(joined.toDF("_rep", "_least"), "_rep", "left").select(
        *mark, F.coalesce("_least", "_rep").alias("component_id"))
    return (signed.select("_doc", *mark).join(written(labels, "labels"), mark, "left")
            .withColumn("component_id", F.coalesce("component_id", "_doc"))
            .select(F.col("_doc").alias(id_col), F.col("_n").alias("n_shingles"), "component_id",
                    (F.col("component_id") == F.col("_doc")).alias("kept")))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of a group into its ``_blocks`` and give each one to
    every pair ``_i``, ``_j`` of blocks that has its own."""
    own, other = F.pmod(F.xxhash64("_rep"), F.col("_blocks")).cast("int"), F.col("_other")
    return (members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_i", F.least(own, other)).withColumn("_j", F.greatest(own, other)).drop("_blocks", "_other"))


def _most_differing(percent: int) -> float:
    """Digests that may differ at the wanted similarity: five standard
    deviations more than it implies."""
    p = (1 - percent / 100) * 15 / 16
    return 60 * p + 5 * (60 * p * (1 - p)) ** 0.5 + 1


def _alike(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches don't rule out the wanted similarity."""
    k = reps.select("_rep", "_k")
    return (pairs.join(k.toDF("_a", "_ka"), "_a").join(k.toDF("_b", "_kb"), "_b")
            .where(_differing("_ka", "_kb") <= _most_differing(percent)).select("_a", "_b"))
