import hashlib
import random
from collections import defaultdict

from sparklab.llm.prefixes import prefix_trie


def test_trie_matches_plain_python(spark):
    draw, rows, said = random.Random(2), [], {}
    for key in range(300):
        turns = [draw.choice([("user", "hi"), ("user", "é🙂"), (None, None), ("bot", "x" * 40)]) for _ in range(draw.randint(0, 5))]
        if draw.random() < 0.4:
            turns = [("user", "hi"), ("bot", "hello")]
        said[key] = [(r or "", t or "") for r, t in turns]
        rows += [(key, None if i == 0 and key % 2 else i, r, t, 7) for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 7)],
                                  "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.range(300).withColumnRenamed("id", "conv_id")
    members, children = defaultdict(list), defaultdict(list)
    for key, path in said.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(key)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, want = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        keys = members[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(keys) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(k) for k in keys if len(said[k]) == len(path))
        want.add((keys[0], len(path), members[path[:-1]][0] if path else None, len(keys), len(children[path]), leaves[path],
                  saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    for size in (1 << 18, 3):  # one search tree, and many that share nodes
        assert set(map(tuple, prefix_trie(turns, ids, shard_turns=size).collect())) == want


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(5,), (3,), (5,)], "conv_id bigint")
    root, = prefix_trie(none, ids).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (3, 0, 2, 1)
