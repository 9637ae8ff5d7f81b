"""Near-duplicate embeddings by product quantisation.

Every vector lies in the inverted list of its nearest coarse centre, as codes
of what is left after the centre is taken off, one code per subspace.  As a
query it visits the lists of its nearest centres.  Table look-ups give its
product with each coded vector there; pairs that these can't rule out are
decided on the full vectors in double precision.

The look-ups lose no pair: if |q - x| <= d, then q.x' >= x.x' - d |x'| for the
decoded x', and the right side is kept with the codes.  Only the choice of
lists is approximate.  Large lists are cut into blocks that meet each other in
separate tasks; a block sends links on as counts and one tree per group."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_stars
from ..session import work_dir

#: Vectors of a list that one task holds; rows that training reads.
BLOCK, SAMPLE = 2048, 32_768
SUBSPACES, CODES = 8, 32


def k_means(rows: np.ndarray, k: int, seed: int = 7, rounds: int = 8) -> np.ndarray:
    """Centres of ``rows``; a centre that loses all rows stays where it is."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        near = nearest(rows, centres, 1)[:, 0]
        order = np.argsort(near, kind="stable")
        held, first = np.unique(near[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], first, axis=0) / np.diff(np.append(first, len(rows)))[:, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the ``n`` nearest centres of each row, nearest first."""
    n, out = min(n, len(centres)), []
    half = (centres ** 2).sum(axis=1) / 2
    for i in range(0, len(rows), 4096):
        away = half - rows[i:i + 4096] @ centres.T
        best = np.argpartition(away, n - 1, axis=1)[:, :n]
        out.append(np.take_along_axis(best, np.argsort(np.take_along_axis(away, best, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out) if out else np.zeros((0, n), dtype=np.int64)


class Quantiser:
    """Coarse centres and, per subspace, code words for the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, min(lists, len(sample)))
        left = sample - self.centres[nearest(sample, self.centres, 1)[:, 0]]
        self.parts = [p for p in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(p)]
        self.words = [k_means(left[:, p], min(CODES, len(left)), seed=i) for i, p in enumerate(self.parts)]

    def encode(self, rows: np.ndarray, home: np.ndarray) -> np.ndarray:
        left = rows - self.centres[home]
        return np.stack([nearest(left[:, p], w, 1)[:, 0] for p, w in zip(self.parts, self.words)], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        return self.centres[home] + np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)

    def products(self, queries: np.ndarray, codes: np.ndarray, cell: int) -> np.ndarray:
        """Of each query with each coded vector of a list, by look-up."""
        total = np.repeat((queries @ self.centres[cell])[:, None], len(codes), axis=1)
        for i, (p, words) in enumerate(zip(self.parts, self.words)):
            total += (queries[:, p] @ words.T)[:, codes[:, i]]
        return total


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null where there is no direction."""
    for batch in batches:
        out = []
        for values in batch.column(2).to_pylist():
            row = np.array([np.nan if v is None else v for v in values or ()], dtype=np.float64)
            size = np.abs(row).max() if len(row) else 0.0
            row = row / size if 0 < size < np.inf else row[:0]
            out.append((row / np.sqrt(row @ row)).tobytes() if len(row) else None)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, pa.binary())], names=["_id", "_label", "_unit"])


def _placed(quantiser: Quantiser, probes: int):
    names = ["_label", "_cell", "_rep", "_w", "_unit", "_home", "_probes", "_codes", "_own", "_size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = np.frombuffer(b"".join(batch.column(3).to_pylist())).reshape(len(batch), -1)
            near = nearest(rows, quantiser.centres, probes)
            home, n = near[:, 0], near.shape[1]
            codes = quantiser.encode(rows, home)
            decoded = quantiser.decode(codes, home)
            visits, which = np.repeat(np.arange(len(rows)), n), near.reshape(-1)
            at_home = np.arange(len(visits)) % n == 0
            coded = pa.array([c.tobytes() if h else None for c, h in zip(codes[visits], at_home)], pa.binary())
            take = lambda i: batch.column(i).take(pa.array(visits))
            yield pa.record_batch([
                take(0), pa.array(which.astype(np.int32)), take(1), take(2), take(3),
                pa.array(home[visits].astype(np.int32)), pa.array([near[v].astype("<i4").tobytes() for v in visits], pa.binary()),
                coded, pa.array((rows * decoded).sum(axis=1)[visits]),
                pa.array(np.sqrt((decoded ** 2).sum(axis=1))[visits])], names=names)
    return run


def _trees(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that its links reach."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _linked(quantiser: Quantiser, least: float):
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def run(table: pa.Table) -> pa.Table:
        """Links between the queries and the coded vectors of a block pair:
        rows ``(rep, null, links)`` and ``(rep, root, 0)``."""
        ids, weight = table.column("_rep").to_numpy(), table.column("_w").to_numpy()
        home, cell = table.column("_home").to_numpy(), table.column("_cell")[0].as_py()
        units = np.frombuffer(b"".join(table.column("_unit").to_pylist())).reshape(len(ids), -1)
        probes = np.frombuffer(b"".join(table.column("_probes").to_pylist()), "<i4").reshape(len(ids), -1)
        asks, listed = (np.flatnonzero(table.column(c).to_numpy(zero_copy_only=False)) for c in ("_asks", "_listed"))
        if not len(asks) or not len(listed):
            return pa.table({"_a": pa.array([], pa.int64()), "_b": pa.array([], pa.int64()), "_n": pa.array([], pa.int64())})
        codes = np.frombuffer(b"".join(table.column("_codes").take(pa.array(listed)).to_pylist()), np.uint8).reshape(len(listed), -1)
        need = table.column("_own").to_numpy()[listed] - reach * table.column("_size").to_numpy()[listed]
        links, ends = np.zeros(len(ids), dtype=np.int64), []
        for i in range(0, len(asks), 256):
            some = asks[i:i + 256]
            q, x = np.nonzero(quantiser.products(units[some], codes, cell) >= need)
            if len(q) > 0.05 * len(some) * len(listed):
                right = (units[some] @ units[listed].T)[q, x] >= least
            else:
                right = np.einsum("ij,ij->i", units[some[q]], units[listed[x]]) >= least
            q, x = some[q[right]], listed[x[right]]
            differ = ids[q] != ids[x]
            q, x = q[differ], x[differ]
            np.add.at(links, q, weight[x])
            # The other finds the query itself if it visits the query's own list.
            away = home[q] != cell
            unseen = np.flatnonzero(away)[~(probes[x[away]] == home[q[away]][:, None]).any(axis=1)]
            np.add.at(links, x[unseen], weight[q[unseen]])
            ends.append((q.astype(np.int32), x.astype(np.int32)))
        root = _trees(len(ids), *(np.concatenate(e) for e in zip(*ends)))
        counted, tied = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({
            "_a": pa.array(np.concatenate([ids[counted], ids[tied]])),
            "_b": pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(ids[root[tied]])]),
            "_n": pa.array(np.concatenate([links[counted], np.zeros(len(tied), np.int64)]))})
    return run


def near_vectors(embeddings: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", probes: int = 12) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether it is that one).  Every vector is indexed; training
    reads at most about ``SAMPLE`` of them.

    Rows without a label, and vectors that are null, empty, zero or hold a
    null or non-finite value, link with nothing.  Vectors of each length are
    indexed and compared on their own.  Rows that repeat an id are vectors of their own."""
    spark, base = embeddings.sparkSession, work_dir(embeddings.sparkSession, "near-vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    kind = embeddings.schema[label_col].dataType.simpleString()
    rows = written(embeddings.select(F.col(id_col).cast("bigint").alias("_id"), F.col(label_col).alias("_label"), vector_col)
                   .mapInArrow(_units, f"_id bigint, _label {kind}, _unit binary")
                   .withColumn("_key", F.when(F.col("_label").isNotNull(), F.sha2("_unit", 256))), "units")
    lengths = rows.where("_key is not null").groupBy(F.length("_unit").alias("size")).count().where("count > 1").orderBy("size").collect()
    if not lengths:
        return rows.select(F.col("_id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("_id").alias("component_id"), F.lit(True).alias("kept"))

    def linked(size: int) -> DataFrame:
        """Links and group of each distinct vector of ``size`` bytes."""
        reps = written(rows.where((F.length("_unit") == size) & F.col("_key").isNotNull()).groupBy("_label", "_key")
                       .agg(F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_w"), F.any_value("_unit").alias("_unit")), f"classes-{size}")
        n = reps.count()
        draw = F.pmod(F.xxhash64("_key"), F.lit(1 << 30))
        sample = reps.where(draw < (1 << 30) * min(1.0, SAMPLE / n)).select("_key", "_unit").toArrow().sort_by("_key")
        sample = np.frombuffer(b"".join(sample.column("_unit").to_pylist())).reshape(len(sample), -1)
        quantiser = Quantiser(sample, lists=int(np.clip(n ** 0.5, 1, SAMPLE // 16)))

        visits = written(reps.select("_label", "_rep", "_w", "_unit").mapInArrow(
            _placed(quantiser, probes), f"_label {kind}, _cell int, _rep bigint, _w bigint, _unit binary, _home int, "
            "_probes binary, _codes binary, _own double, _size double"), f"visits-{size}")
        shape = visits.groupBy("_label", "_cell").agg(
            F.ceil(F.count("_codes") / BLOCK).cast("int").alias("_lists"),
            F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_queries")).where("_lists > 0")
        # A vector at home is both a query, to all blocks of the list, and a member of the list, for all blocks of queries.
        own, asked = F.pmod(F.xxhash64("_rep"), F.col("_lists")), F.pmod(F.xxhash64("_rep", F.lit(1)), F.col("_queries"))
        met = (visits.join(shape, ["_label", "_cell"])
               .withColumn("_own_i", F.when(F.col("_codes").isNotNull(), own).cast("int")).withColumn("_own_j", asked.cast("int"))
               .withColumn("_place", F.explode(F.expr("""array_distinct(concat(
                   transform(sequence(0, _lists - 1), i -> struct(i as i, _own_j as j)),
                   if(_own_i is null, cast(array() as array<struct<i:int,j:int>>),
                      transform(sequence(0, _queries - 1), j -> struct(_own_i as i, j as j)))))""")))
               .select("*", F.col("_place.i").alias("_i"), F.col("_place.j").alias("_j"))
               .withColumn("_asks", F.expr("_j = _own_j")).withColumn("_listed", F.expr("coalesce(_i = _own_i, false)"))
               .drop("_place", "_own_i", "_own_j", "_lists", "_queries"))
        found = written(met.groupBy("_label", "_cell", "_i", "_j").applyInArrow(
            _linked(quantiser, least), "_a bigint, _b bigint, _n bigint"), f"links-{size}")
        counts = found.where("_b is null").groupBy(F.col("_a").alias("_rep")).agg(F.sum("_n").alias("_n"))
        ties = found.where("_b is not null").select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).distinct()
        roots = component_stars(ties, "_a", "_b").toDF("_rep", "_root")
        return reps.select("_label", "_key", "_rep", "_w").join(counts, "_rep", "left").join(roots, "_rep", "left").select(
            "_label", "_key", (F.col("_w") - 1 + F.coalesce("_n", F.lit(0))).alias("n_links"),
            F.coalesce("_root", "_rep").alias("component_id"))

    classes = reduce(DataFrame.unionByName, [linked(r["size"]) for r in lengths])
    return (rows.select("_id", "_label", "_key").join(classes, ["_label", "_key"], "left")
            .select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col(id_col)))
