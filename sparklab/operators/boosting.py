"""Boosted trees grown on gradients and curvatures of the logistic loss.

A thousand rounds of depth 5 would be five thousand Spark jobs if each level
were one.  Instead the tasks of one barrier stage keep their rows, as bin
numbers of a byte per feature, and add up their histograms level by level;
all of them then choose the same splits.  A stage grows some hundred rounds
and returns them, so a lost executor costs no more than that."""

from __future__ import annotations

import base64
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


@dataclass
class BoostedTrees:
    """Trees as heaps: node i has the children 2i + 1 and 2i + 2.  A row goes
    right unless its ``features`` value is at most the one in ``cuts``;
    ``values`` are added up over the nodes in which the rows end."""
    depth: int
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of each row of feature values."""
        out, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + ~(rows[every, feature[at]] <= cut[at])
            out += value[at]
        return out

    def probability(self, rows: DataFrame, features: str, name: str = "probability") -> DataFrame:
        """Add the probability of the positive class."""
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    margins = self.margins(np.array(batch[features].tolist(), dtype=float))
                    yield batch.assign(**{name: 1 / (1 + np.exp(-margins))})

        return rows.mapInPandas(score, rows.select("*", F.lit(0.0).alias(name)).schema)


def _added(context: BarrierTaskContext, sums: np.ndarray) -> np.ndarray:
    """The sum over all tasks, the same in each."""
    if len(context.getTaskInfos()) == 1:
        return sums
    parts = context.allGather(base64.b64encode(sums.tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(part)).reshape(sums.shape) for part in parts)


def _grow(context: BarrierTaskContext, codes: list[np.ndarray], slope: np.ndarray, curvature: np.ndarray, bins: int,
          depth: int, penalty: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree: the feature and bin of each split, the weight of each last
    node, and the node of each row.  ``codes`` holds the rows' bins by feature."""
    inner = 2 ** depth - 1
    features, cut = np.zeros(inner, dtype=np.int64), np.full(inner, bins, dtype=np.int64)  # bins: all go left
    at = np.zeros(len(slope), dtype=np.int64)
    for level in range(depth):
        nodes, start = 2 ** level, 2 ** level - 1
        base = (at - start) * bins
        sums = np.array([[np.bincount(base + code, x, nodes * bins) for code in codes] for x in (slope, curvature)])
        g, h = _added(context, sums).reshape(2, len(codes), nodes, bins).swapaxes(1, 2)
        left_g, left_h = np.cumsum(g, axis=2), np.cumsum(h, axis=2)
        all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = left_g ** 2 / (left_h + penalty) + right_g ** 2 / (right_h + penalty) - all_g ** 2 / (all_h + penalty)
        gain = np.where((left_h >= least) & (right_h >= least), gain, 0.0).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        split = gain[np.arange(nodes), best] > 1e-9
        features[start:start + nodes] = np.where(split, best // bins, 0)
        cut[start:start + nodes] = np.where(split, best % bins, bins)
        chosen, code = features[at], np.zeros(len(at), dtype=np.uint8)
        for feature in np.unique(features[start:start + nodes]):
            np.copyto(code, codes[feature], where=chosen == feature)
        at = 2 * at + 1 + (code > cut[at])
    g, h = _added(context, np.array([np.bincount(at - inner, x, inner + 1) for x in (slope, curvature)]))
    return features, cut, -g / (h + penalty), at


def fit_boosted_trees(points: DataFrame, label: str, features: str, dims: int, rounds: int = 1000, depth: int = 5,
                      rate: float = 0.1, penalty: float = 1.0, least_curvature: float = 1.0, bins: int = 64,
                      rounds_per_stage: int = 250, rows_per_task: int = 2_000_000) -> BoostedTrees:
    """Fit ``label`` (0 or 1) to an array of ``dims`` numbers.

    Features are cut at up to ``bins`` - 1 quantiles.  A node's weight is the
    Newton step of its rows' loss, shrunk by ``penalty`` on its square and by
    ``rate``; ``least_curvature`` is what each side of a split must hold.

    Trees see the bins only, so rows with the same bins are one row with their
    number as its weight, and of features that are cut alike (as x and its
    logarithm) only the first is looked at; the splits are the same.

    A task takes ``rows_per_task`` such rows, or more where the session has too few
    cores: all tasks run at once, so the rows' bins have to fit in memory (a
    byte per feature, and 60 more a row).  Spark takes about a second to bring
    tasks together, which happens at each level, so small tables are one task.
    Barrier stages don't work with dynamic allocation."""
    spark = points.sparkSession
    rows = points.select(F.col(label).cast("double").alias("y"), F.col(features).alias("x"))
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    found = rows.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(F.col("x")[d], shares).alias(f"q{d}") for d in range(dims)]).first()
    trees = BoostedTrees(depth)
    if not found["n"]:
        return trees
    edges = [np.unique(np.array(found[f"q{d}"], dtype=float)) for d in range(dims)]

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=float).reshape(-1, dims)
            code = np.stack([np.searchsorted(e, x[:, d]) for d, e in enumerate(edges)], axis=1).astype(np.uint8)
            yield pd.DataFrame({"y": batch["y"], "code": [row.tobytes() for row in code]})

    rows = stored(rows.mapInPandas(cut_up, "y double, code binary").groupBy("code")
                  .agg(F.sum("y").alias("y"), F.count(F.lit(1)).cast("double").alias("n")), "boosting_rows")
    byte = [F.substring("code", d + 1, 1) for d in range(dims)]
    twins = rows.agg(F.count(F.lit(1)).alias("n"), *[F.bool_and(byte[d] == byte[e]).alias(f"t{e}_{d}") for d in range(dims) for e in range(d)]).first()
    looked_at = np.array([d for d in range(dims) if not any(twins[f"t{e}_{d}"] for e in range(d))])
    tasks = max(1, min(spark.sparkContext.defaultParallelism, -(-twins["n"] // rows_per_task)))

    def train(grown: BoostedTrees, more: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            context, ys, ns, codes, margins = BarrierTaskContext.get(), [], [], [], []
            for batch in batches:
                code = np.frombuffer(b"".join(batch["code"]), dtype=np.uint8).reshape(-1, dims)
                ys.append(batch["y"].to_numpy())
                ns.append(batch["n"].to_numpy())
                codes.append(code[:, looked_at])
                # The highest value of each bin stands for all in it.
                margins.append(grown.margins(np.stack([np.append(e, np.inf)[code[:, d]] for d, e in enumerate(edges)], axis=1)))
            y, n, margin = (np.concatenate([np.zeros(0), *parts]) for parts in (ys, ns, margins))
            code = list(np.ascontiguousarray(np.concatenate([np.zeros((0, len(looked_at)), np.uint8), *codes]).T))
            new = BoostedTrees(depth)
            for _ in range(more):
                p = 1 / (1 + np.exp(-margin))
                feature, cut, weight, at = _grow(context, code, n * p - y, n * p * (1 - p), bins, depth, penalty, least_curvature)
                feature = looked_at[feature]
                value = np.concatenate([np.zeros(2 ** depth - 1), rate * weight])
                margin += value[at]
                new.features.append(feature)
                new.cuts.append(np.array([edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]))
                new.values.append(value)
            if context.partitionId() == 0:
                yield pd.DataFrame({"trees": [pickle.dumps((new.features, new.cuts, new.values))]})
        return run

    for start in range(0, rounds, rounds_per_stage):
        # One task per partition that repartition() made, however the files would be split.
        stage = rows.repartition(tasks).mapInPandas(train(trees, min(rounds_per_stage, rounds - start)), "trees binary", barrier=True)
        for part, new in zip((trees.features, trees.cuts, trees.values), pickle.loads(bytes(stage.collect()[0]["trees"]))):
            part += new
    return trees
