"""Chats, vectors and archives.  All content is made up for the tests."""

import base64
import hashlib
import os

import numpy as np

from sparklab.llm.archives import LoserTree, capture_index, write_archives
from sparklab.llm.chat import chat_digests, escape, format_chats, loss_texts, unescape
from sparklab.llm.vectors import near_vectors
from sparklab.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chats_read_back(spark):
    turns = [(1, 1, "assistant", " <|end|> é\n"), (1, 0, "user", "hi <|endoftext|>"), (1, 2, "assistant", "日本\\<\\|end|>"),
             (2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "assistant", "alone"), (3, 5, "user", "x" * 5000)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = format_chats(table, TOKENIZER)
    said = {r["conv_id"]: loss_texts(r["formatted"], r["ends"], r["loss"]) for r in rows.collect()}
    assert said == {1: [" <|end|> é\n", "日本\\<\\|end|>"], 2: [], None: ["alone"], 3: []}
    for r in chat_digests(rows).collect():
        own = sorted((t for t in turns if t[0] == r["conv_id"]), key=lambda t: t[1])
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
    assert format_chats(table.limit(0), TOKENIZER).count() == 0
    assert all(unescape(escape(t)) == t for t in ("<|end|>", "<\\|end|>", "<\\\\|turn|>", "a<|says|"))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = base[:20] + 0.04 * rng.normal(size=(20, 16))
    vectors = [*base, *near, base[0], 2 * base[1]]
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [None] * 16, 0), (103, [float("nan")] * 16, 0), (104, base[0].tolist(), None),
             (105, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.array([r[2] for r in rows[:len(vectors)]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    assert [found[i]["n_links"] for i in range(len(unit))] == near.sum(axis=1).tolist()
    assert all(found[i]["component_id"] == min(i, *np.flatnonzero(near[i]), i) for i in range(len(unit)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(100, 106))
    assert near_vectors(table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "https://b.example.com/x", "same"), (1, "http://a.example.com/\r\ny", "same"), (2, None, None), (4, "http://[", ""),
             (5, "https://www.a.example.com/", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\né"), (6, "https://a.example.com/?q", "same")]
    path = work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, records=2)
    rows = capture_index(spark, path).collect()
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    first = {"same": 1, "": 2}
    for r in rows:
        html = next(p[2] or "" for p in pages if p[0] == r["page_id"])
        origin = first.get(html, r["page_id"])
        assert (r["payload_bytes"], r["payload_digest"]) == (
            len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if origin == r["page_id"] else ("revisit", origin))
    assert len(rows) == 6


def test_loser_tree_merges():
    rng = np.random.default_rng(2)
    for n in range(6):
        runs = [sorted((str(x), "", int(x)) for x in rng.integers(0, 50, 7 * (i % 3))) for i in range(n)]
        assert list(LoserTree(runs)) == sorted(row for run in runs for row in run)
