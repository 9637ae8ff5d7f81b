"""A trie of the openings that conversations share.

Conversations are paths of turns.  Equal ones are counted first, so a text
copied a million times is one path.  The paths are dealt out in order, so that
a shard holds a range of the trie; in each, turns are numbered by a dictionary
and inserted median first into a ternary search tree, which keeps it balanced.
Only the nodes on a shard's first and last path can have members elsewhere;
those are merged at the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

#: Turns that one search tree holds, about 300 bytes each.
SHARD_TURNS = 1 << 18
#: Characters of the digest that stands for a turn.
_KEY = 32
#: Ids whose text is hashed in one piece.
_IDS = 1 << 16


class TernaryTree:
    """Paths of numbers.  Node 0 is the empty path; a node comes after its
    parent, so one pass backwards sums up all subtrees."""

    def __init__(self):
        self.code, self.low, self.high, self.below, self.parent = [-1], [-1], [-1], [-1], [-1]

    def _new(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.low, -1), (self.high, -1), (self.below, -1), (self.parent, parent)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, path: list[int]) -> list[int]:
        """The nodes of a path, without the root."""
        node, out = 0, []
        for code in path:
            at, links, last = self.below[node], self.below, node
            while at >= 0 and self.code[at] != code:
                links, last = (self.low if code < self.code[at] else self.high), at
                at = links[at]
            if at < 0:
                at = links[last] = self._new(code, node)
            node = at
            out.append(node)
        return out


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle before both halves."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


_COUNTS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_NAMES = ["first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "size",
          "node", "above"]


def _schema(kind: str) -> str:
    return (f"first {kind}, depth bigint, parent_first {kind}, {_COUNTS}, ends_sha256 string, size bigint, node string, "
            "above string")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    number, text = pa.int64(), pa.string()
    kinds = [id_type, number, id_type, number, number, number, number, text, number, text, text]
    return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names=_NAMES)


def shard_nodes(paths: list[tuple]) -> list[tuple]:
    """The nodes of sorted ``(path, sizes, id, members, digest)`` rows.  Those
    on the first and last path have a name (``node``), and hold what their
    other children sum up to; the children of these name them in ``above``."""
    split = [[path[i:i + _KEY] for i in range(0, len(path), _KEY)] for path, *_ in paths]
    numbers = {turn: i for i, turn in enumerate(sorted({turn for turns in split for turn in turns}))}
    tree, places = TernaryTree(), [[] for _ in paths]
    for i in median_first(len(paths)):
        places[i] = tree.insert([numbers[turn] for turn in split[i]])
    n = len(tree.code)
    first, members, digest, size, depth = [None] * n, [0] * n, [None] * n, [0] * n, [0] * n
    children, leaves, saved, names = [0] * n, [0] * n, [0] * n, [None] * n
    for nodes, (_, sizes, key, count, ends) in zip(places, paths):
        for level, (node, chars) in enumerate(zip(nodes, sizes), 1):
            size[node], depth[node] = chars, level
        last = nodes[-1] if nodes else 0
        first[last], members[last], digest[last] = key, count, ends
    for nodes, turns in ((places[0], split[0]), (places[-1], split[-1])):
        state = hashlib.md5()
        names[0] = state.hexdigest()
        for node, turn in zip(nodes, turns):
            state.update(turn.encode())
            names[node] = state.hexdigest()
    for node in range(n - 1, 0, -1):
        above = tree.parent[node]
        members[above] += members[node]
        first[above] = first[node] if first[above] is None else min(first[above], first[node])
        if names[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    return [(first[i], depth[i], first[up] if (up := tree.parent[i]) >= 0 and names[up] is None else None, members[i],
             children[i], leaves[i], saved[i], digest[i], size[i], names[i], names[up] if up >= 0 else None)
            for i in range(n)]


def merged_nodes(rows: list[tuple]) -> list[tuple]:
    """Complete the named nodes of all shards, each given once."""
    rows = sorted(map(list, rows), key=lambda r: r[1])
    place = {row[9]: i for i, row in enumerate(rows)}
    for row in reversed(rows):
        row[5] = row[5] if row[4] else 1
        row[6] += (row[3] - 1) * row[8]
        if row[10] is not None:
            above = rows[place[row[10]]]
            above[4] += 1
            above[5] += row[5]
            above[6] += row[6]
            row[2] = above[0]
    return list(map(tuple, rows))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order as texts of many ids each."""
    for batch in batches:
        rows, keys, ids = [], batch.column(0).to_pylist(), batch.column(1).to_pylist()
        begin = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[begin] or i - begin == _IDS:
                rows.append((keys[begin], ids[begin], i - begin, ",".join(map(str, ids[begin:i]))))
                begin = i
        yield pa.record_batch([pa.array(c, k) for c, k in zip(
            list(zip(*rows)) or [()] * 4, (pa.string(), batch.schema.field(1).type, pa.int64(), pa.string()))],
            names=["key", "first", "n", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, rows, kind = None, [], None

    def ready() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(c, k) for c, k in zip(
            list(zip(*rows)) or [()] * 3, (kind, pa.int64(), pa.string()))], names=["first", "n", "ends"])
        rows.clear()
        return out

    for batch in batches:
        kind = batch.schema.field(1).type
        for key, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[0] == key:
                now[2] += n
                now[3].update(b"," + ids.encode())
                continue
            if now:
                rows.append((now[1], now[2], now[3].hexdigest()))
            now = [key, first, n, hashlib.sha256(ids.encode())]
        yield ready()
    if now:
        rows.append((now[1], now[2], now[3].hexdigest()))
        yield ready()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row per distinct opening (role and text of the first turns): the
    smallest id of the conversations that start so, ``depth`` in turns, the
    parent's id, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (characters that the subtree saves by storing shared
    turns once), and ``ends_sha256`` over the ids of those that end there.

    ``members`` may name further conversations, which have no turns.  The root
    has depth 0 and no parent.  A null role or text is empty; null turn
    numbers come first, and equal ones are ordered by a digest of the turn.
    Rows without an id are left out.  Other columns don't matter.  Without a
    conversation there are no rows.  Of one conversation, the digests of its
    turns are held together, not its texts."""
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "trie")
    kind = turns.schema[id_col].dataType.simpleString()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("first"), F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(
            F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
            F.char_length(text).alias("size")).alias("turn"))
    whole = said.groupBy("first").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if members is not None:
        whole = members.select(F.col(id_col).alias("first")).where("first is not null").distinct().join(whole, "first", "full")
    whole = _written(whole.select("first", F.coalesce(F.array_join("turns.key", ""), F.lit("")).alias("path"),
                                  F.coalesce("turns.size", F.array().cast("array<int>")).alias("sizes")), f"{path}/paths")
    ends = (whole.select(F.md5("path").alias("key"), "first").repartitionByRange("key", "first")
            .sortWithinPartitions("key", "first").mapInArrow(_join_ids, f"key string, first {kind}, n bigint, ids string")
            .repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(_digest_ids, f"first {kind}, n bigint, ends string"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns_held, id_type = [], 0, None
        for batch in batches:
            id_type = batch.schema.field(2).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                turns_held += len(row[1])
                if turns_held >= shard_turns:
                    yield _batch(shard_nodes(held), id_type)
                    held, turns_held = [], 0
        if held:
            yield _batch(shard_nodes(held), id_type)

    nodes = _written(whole.join(ends, "first").select("path", "sizes", "first", "n", "ends").repartitionByRange("path")
                     .sortWithinPartitions("path").mapInArrow(build, _schema(kind)), f"{path}/nodes")

    def merge(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[c].to_pylist() for c in _NAMES)))
        return pa.Table.from_batches([_batch(merged_nodes(rows), table.schema.field("first").type)])

    # Two paths a shard: few enough for one task.
    shared = (nodes.where("node is not null").groupBy("node")
              .agg(*[how(c).alias(c) for how, c in zip(
                  (F.min, F.max, F.max, F.sum, F.sum, F.sum, F.sum, F.max, F.max), _NAMES[:9])], F.max("above").alias("above"))
              .select(*_NAMES).groupBy().applyInArrow(merge, _schema(kind)))
    shared = _written(shared, f"{path}/shared")
    inner = nodes.where("node is null")
    parents = shared.select(F.col("node").alias("above"), F.col("first").alias("_parent"))
    under = inner.where("above is not null").join(parents, "above").withColumn("parent_first", F.col("_parent"))
    empty = hashlib.sha256().hexdigest()
    every = [df.select(*_NAMES[:8]) for df in (inner.where("above is null"), under, shared)]
    return every[0].unionByName(every[1]).unionByName(every[2]).select(
        F.col("first").alias(id_col), "depth", F.col("parent_first").alias(f"parent_{id_col}"), *_NAMES[3:7],
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
