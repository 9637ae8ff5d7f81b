"""Property-graph jobs on two DataFrames: ``vertices(id, ...)`` and
``edges(src, dst, ...)``.  Iterative algorithms run as driver loops of
joins and aggregations, cache the small per-vertex state between rounds,
checkpoint it to the shared folder every few rounds to cut lineage, and
test convergence with one aggregate per round."""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored, work_dir
from .pairs import pairs_within_key


def build_vertices(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                   src: str = "src", dst: str = "dst",
                   attrs: tuple[str, ...] = ()) -> DataFrame:
    """One row per id among the vertex table and both edge endpoints.

    Endpoints without a vertex row get null attributes and
    ``has_vertex = false``.  Vertex ids are assumed unique.  The known ids
    grow with the graph, so they are never sent whole to the driver."""
    ends = (edges.select(F.col(src).alias(id_col))
            .unionByName(edges.select(F.col(dst).alias(id_col))).distinct())
    known = vertices.select(id_col, *attrs, F.lit(True).alias("has_vertex"))
    missing = ends.join(vertices.select(id_col).hint("merge"), id_col, "left_anti").select(
        id_col, *[F.lit(None).cast(vertices.schema[a].dataType).alias(a) for a in attrs],
        F.lit(False).alias("has_vertex"))
    return known.unionByName(missing)


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst", id_col: str = "id") -> DataFrame:
    """In-, out- and total degree of every endpoint; parallel edges count
    each time and a self-loop adds one each way.  One shuffle: each edge
    contributes to both endpoints and the counts combine map-side, so a hub
    vertex never gathers its raw edges in one task."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col(src).alias(id_col), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col(dst).alias(id_col), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return (ends.groupBy(id_col)
            .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def degree_summary(deg: DataFrame, id_col: str = "id") -> DataFrame:
    """Per degree kind: top vertex (ties to the smaller id) and count, mean,
    population stdev, max and min over vertices with that degree above 0."""
    long = deg.select(id_col, F.inline(F.array(
        F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("d")),
        F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("d")),
        F.struct(F.lit("total").alias("kind"), F.col("degree").alias("d"))))).where(F.col("d") > 0)
    best = F.max(F.struct(F.col("d"), (-F.col(id_col)).alias("neg_id")))
    return long.groupBy("kind").agg(
        (-best["neg_id"]).alias("top_id"), best["d"].alias("top_degree"),
        F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean"), F.stddev_pop("d").alias("stdev"),
        F.max("d").alias("max"), F.min("d").alias("min"))


def strongest_in_neighbour(vertex_ids: DataFrame, edges: DataFrame, id_col: str = "id",
                           src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Each vertex's heaviest incoming edge source (ties to the smaller
    source), or nulls; the reduction is a partial max, so hubs are cheap."""
    best = F.max(F.struct(F.col(weight).alias("w"), (-F.col(src)).alias("neg_src")))
    agg = edges.groupBy(F.col(dst).alias(id_col)).agg(best.alias("_b"))
    return vertex_ids.join(agg, id_col, "left").select(
        id_col, (-F.col("_b.neg_src")).alias("best_src"), F.col("_b.w").alias("best_weight"))


def subgraph(vertices: DataFrame, edges: DataFrame, keep, id_col: str = "id",
             src: str = "src", dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Vertices matching ``keep`` and the edges whose ends are both kept
    (two semi-joins; the vertex side is only read for its ids)."""
    kept = vertices.where(keep)
    ids = kept.select(id_col)
    e = (edges.join(ids.withColumnRenamed(id_col, src), src, "left_semi")
         .join(ids.withColumnRenamed(id_col, dst), dst, "left_semi"))
    return kept, e.select(*edges.columns)


def triangles(vertex_ids: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Each vertex's number of neighbours in either direction, the triangles
    through it and its clustering coefficient (null below two neighbours).

    Every edge belongs to its end with fewer neighbours, so even a hub has few
    edges of its own: at most the square root of twice their number.  Two of
    them that a third edge closes are a triangle, found once."""
    a, b = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    sides = stored(edges.where(F.col(src) != F.col(dst)).select(a, b).distinct(), "sides")
    degree = stored(sides.select(F.explode(F.array("a", "b")).alias(id_col)).groupBy(id_col)
                    .agg(F.count(F.lit(1)).alias("neighbours")), "neighbours")
    ends = [degree.select(F.col(id_col).alias(c), F.struct("neighbours", F.col(id_col).alias("id")).alias(f"_{c}")) for c in "ab"]
    low, high = F.least("_a", "_b"), F.greatest("_a", "_b")
    owned = sides.join(ends[0], "a").join(ends[1], "b").select(low["id"].alias("low"), high["id"].alias("far"))
    corners = pairs_within_key(owned, "low", "far", []).select("low", F.col("far_a").alias("a"), F.col("far_b").alias("b"))
    found = (corners.join(sides, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias(id_col))
             .groupBy(id_col).agg(F.count(F.lit(1)).alias("triangles")))
    every = vertex_ids.select(id_col).join(degree, id_col, "left").join(found, id_col, "left").fillna(0, ["neighbours", "triangles"])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return every.withColumn("clustering", F.when(pairs > 0, F.col("triangles") / pairs))


class _Rounds:
    """Per-round state of an iterative job, written once per round as a
    small table under a fresh folder in the shared checkpoint root and read
    back, which cuts the lineage every round.  The round's stopping measures
    are one aggregate over the written table.  Tables of earlier rounds,
    written by this run, are removed once the next round has been written."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = work_dir(spark, name)
        self.previous: str | None = None

    def write(self, df: DataFrame, round_no: int, **measures: Column) -> tuple[DataFrame, dict]:
        path = f"{self.base}/round={round_no}"
        df.write.parquet(path)
        if self.previous:
            _remove_own_folder(self.spark, self.previous)
        self.previous = path
        written = self.spark.read.schema(df.schema).parquet(path)
        if not measures:
            return written, {}
        metrics = written.agg(*[m.alias(k) for k, m in measures.items()]).collect()[0].asDict()
        return written, metrics


def _remove_own_folder(spark, path: str) -> None:
    """Delete a folder this run wrote (never a path from an argument)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def pagerank(vertex_ids: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             id_col: str = "id", src: str = "src", dst: str = "dst",
             rounds_per_job: int = 5, extrapolate: bool = True) -> DataFrame:
    """Unnormalised PageRank ``r(v) = reset + (1 - reset) * sum r(u)/outdeg(u)``
    over edges ``u -> v`` (parallel edges count; sinks pass nothing on),
    iterated until no vertex moves by ``tol`` or more.

    Parallel edges are collapsed into one weighted edge up front, and every
    vertex gets a zero-weight self edge that carries its previous rank, so
    one join and one aggregation per round yield both the new rank and its
    change.  ``rounds_per_job`` rounds are chained into one job (one write,
    one stopping test on the last round's change); the extra rounds after
    the change first drops below ``tol`` only move ranks closer to the
    fixed point.

    With ``extrapolate``, once the per-round shrink rate of the change is
    steady across two jobs, the remaining geometric tail along the dominant
    direction is added in one step (extrapolation in the manner of Kamvar
    et al., 2003); the stopping test is always taken on a plain round."""
    spark = edges.sparkSession
    out = edges.groupBy(F.col(src).alias("_u")).agg(F.count(F.lit(1)).alias("_out"))
    weighted = (edges.groupBy(F.col(src).alias("_u"), F.col(dst).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_m"))
                .join(out.hint("merge"), "_u")
                .select("_u", "_v", (F.col("_m") / F.col("_out")).alias("_w"), F.lit(False).alias("_self")))
    selves = vertex_ids.select(F.col(id_col).alias("_u"), F.col(id_col).alias("_v"), F.lit(0.0).alias("_w"),
                               F.lit(True).alias("_self"))
    # Kept by source, where each round brings the ranks; they grow with the graph, so no task or driver holds all of them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    graph = (weighted.unionByName(selves).repartition(parts, "_u").sortWithinPartitions("_u")
             .persist(StorageLevel.MEMORY_AND_DISK))
    rounds = _Rounds(spark, "pagerank")
    ranks = vertex_ids.select(id_col, F.lit(reset).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        side = r.select(F.col(id_col).alias("_u"), F.col("rank").alias("_r"))
        return (graph.join(side.hint("merge"), "_u")
                .groupBy(F.col("_v").alias(id_col))
                .agg(F.sum(F.col("_r") * F.col("_w")).alias("_s"),
                     F.max(F.when(F.col("_self"), F.col("_r"))).alias("_old"))
                .select(id_col, (F.lit(reset) + F.lit(1 - reset) * F.col("_s")).alias("rank"), "_old"))
    try:
        done, norms, last_jump = 0, [], -10
        while True:
            new = ranks
            for _ in range(rounds_per_job):
                new = step(new.select(id_col, "rank"))
                done += 1
            delta = F.col("rank") - F.col("_old")
            new, m = rounds.write(new, done, moved=F.max(F.abs(delta)), sq=F.sum(delta * delta))
            ranks = new.select(id_col, "rank")
            if m["moved"] is None or m["moved"] < tol:
                return ranks
            norms.append(math.sqrt(m["sq"] or 0.0))
            rate = _stable_rate(norms, rounds_per_job)
            if extrapolate and rate is not None and len(norms) - last_jump >= 2:
                # The error shrinks by ``rate`` per round along the dominant
                # direction; add the rest of that geometric tail at once.
                ranks = new.select(id_col, (F.col("rank") + (F.col("rank") - F.col("_old")) * (rate / (1 - rate)))
                                   .alias("rank"))
                last_jump = len(norms)
    finally:
        graph.unpersist()


def _stable_rate(norms: list[float], rounds_per_job: int, agree: float = 0.02) -> float | None:
    """Per-round shrink rate of the change norm from the last three jobs,
    when the two estimates agree within ``agree`` and lie in (0, 1)."""
    if len(norms) < 3 or min(norms[-3:]) <= 0:
        return None
    r1 = (norms[-2] / norms[-3]) ** (1.0 / rounds_per_job)
    r2 = (norms[-1] / norms[-2]) ** (1.0 / rounds_per_job)
    if 0 < r2 < 1 and abs(r1 - r2) <= agree * r2:
        return r2
    return None


def connected_components(vertex_ids: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest id of its weakly connected
    component.

    The alternating star contraction of Kiveris et al. (2014): links are kept
    as child -> smaller parent.  Each round first moves every link to its
    parent's smallest parent, then ties all parents of a child to the
    smallest one, which joins component roots to each other, so a chain of n
    vertices settles in about log n rounds.  The loop ends when a round
    leaves the links unchanged; then they are one star per component."""
    links = (edges.select(F.greatest(src, dst).alias("_c"), F.least(src, dst).alias("_p"))
             .where(F.col("_c") != F.col("_p")).distinct())
    stars = component_stars(links, "_c", "_p")
    return vertex_ids.join(stars.withColumnRenamed("_c", id_col), id_col, "left").select(
        id_col, F.coalesce("_p", id_col).alias("label"))


def component_stars(links: DataFrame, child: str, parent: str) -> DataFrame:
    """The contracted form of ``links`` (each child above its parent): one
    row ``(child, smallest id of its component)`` for every vertex that is
    not itself the smallest.  Two small tables are written per round; the
    per-child minimum is read back from its own table, so Spark can split a
    hub's links over several tasks."""
    spark = links.sparkSession
    rounds, mins = _Rounds(spark, "components"), _Rounds(spark, "component-parents")
    state = {"n": F.count(F.lit(1)), "mark": F.bit_xor(F.xxhash64("_c", "_p"))}
    links, before = rounds.write(links.select(F.col(child).alias("_c"), F.col(parent).alias("_p")), 0, **state)
    number = 0
    while before["n"]:
        number += 1
        lowest, _ = mins.write(links.groupBy(F.col("_c").alias("_p")).agg(F.min("_p").alias("_g")), number)
        raised = links.join(lowest, "_p", "left").select("_c", F.coalesce("_g", "_p").alias("_p"))
        roots = raised.groupBy("_c").agg(F.min("_p").alias("_m"))
        tied = (raised.join(roots, "_c").where(F.col("_p") != F.col("_m"))
                .select(F.col("_p").alias("_c"), F.col("_m").alias("_p")))
        links, after = rounds.write(roots.select("_c", F.col("_m").alias("_p")).unionByName(tied).distinct(),
                                    number, **state)
        if after == before:
            break
        before = after
    return links.select(F.col("_c").alias(child), F.col("_p").alias(parent))


def shortest_paths(vertex_ids: DataFrame, edges: DataFrame, source: int, id_col: str = "id",
                   src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Directed weighted distances from ``source`` (+inf when unreachable).

    A frontier version of Bellman-Ford: each round relaxes only the edges
    leaving vertices whose distance improved in the previous round, so the
    work per round follows the frontier rather than the whole graph.
    Parallel edges are reduced to their lightest one first; negative weights
    are rejected."""
    spark = edges.sparkSession
    lightest = (edges.groupBy(F.col(src).alias("_u"), F.col(dst).alias("_v"))
                .agg(F.min(weight).cast("double").alias("_w"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    if lightest.where(F.col("_w") < 0).limit(1).count():
        lightest.unpersist()
        raise ValueError("shortest_paths needs non-negative weights")
    rounds = _Rounds(spark, "shortest_paths")
    # One state table per round: (vertex, distance, improved-last-round flag).
    state = vertex_ids.where(F.col(id_col) == F.lit(source)).select(
        F.col(id_col).alias("_u"), F.lit(0.0).alias("d"), F.lit(True).alias("_fresh"))
    try:
        for i in itertools.count(1):
            cand = (state.where("_fresh").join(lightest, "_u")
                    .groupBy(F.col("_v").alias("_u")).agg(F.min(F.col("d") + F.col("_w")).alias("_c")))
            better = F.col("_c").isNotNull() & (F.col("d").isNull() | (F.col("_c") < F.col("d")))
            state, m = rounds.write(
                state.join(cand, "_u", "full").select(
                    "_u", F.when(better, F.col("_c")).otherwise(F.col("d")).alias("d"),
                    better.alias("_fresh")), i, fresh=F.count_if(F.col("_fresh")))
            if m["fresh"] == 0:
                break
        out = vertex_ids.join(state.select(F.col("_u").alias(id_col), "d"), id_col, "left")
        return out.select(id_col, F.coalesce("d", F.lit(float("inf"))).alias("distance"))
    finally:
        lightest.unpersist()
