import heapq
import math
import os
from collections import defaultdict

import duckdb
import pytest

from sparklab.operators import graph as g
from sparklab.plans import graph as plans

from .oracle import assert_same

CASES = [
    (plans.wiki_build_graph, plans.WIKI_BUILD_GRAPH_SQL),
    (plans.wiki_degrees, plans.WIKI_DEGREES_SQL),
    (plans.wiki_degree_summary, plans.WIKI_DEGREE_SUMMARY_SQL),
    (plans.wiki_heavy_triplets, plans.WIKI_HEAVY_TRIPLETS_SQL),
    (plans.wiki_titled_subgraph, plans.WIKI_TITLED_SUBGRAPH_SQL),
    (plans.wiki_balanced_vertices, plans.WIKI_BALANCED_VERTICES_SQL),
    (plans.wiki_strongest_in_neighbour, plans.WIKI_STRONGEST_IN_NEIGHBOUR_SQL),
    (plans.wiki_triangles, plans.WIKI_TRIANGLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def _graph(data_dir):
    links = duckdb.sql(f"SELECT src_id, dst_id, weight FROM '{os.path.join(data_dir, 'wiki_links.parquet')}'").fetchall()
    ids = {r[0] for r in duckdb.sql(f"SELECT article_id FROM '{os.path.join(data_dir, 'wiki_articles.parquet')}'").fetchall()}
    for s, d, _ in links:
        ids.update((s, d))
    return ids, links


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ids, links = _graph(data_dir)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d, _ in links:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    expected = {i: min(m) for m in members.values() for i in m}
    got = {r.article_id: r.component for r in plans.wiki_connected_components(spark, data_dir).collect()}
    assert got == expected
    sizes = plans.wiki_component_sizes(spark, data_dir).collect()
    order = sorted(((len(m), min(m)) for m in members.values()), key=lambda t: (-t[0], t[1]))
    assert [(r.size, r.component) for r in sorted(sizes, key=lambda r: r.position)] == order


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_shortest_paths_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ids, links = _graph(data_dir)
    adj = defaultdict(list)
    for s, d, w in links:
        adj[s].append((d, w))
    source = 1
    best = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > best.get(u, math.inf):
            continue
        for v, w in adj[u]:
            if d + w < best.get(v, math.inf):
                best[v] = d + w
                heapq.heappush(heap, (d + w, v))
    got = {r.article_id: r.distance for r in plans.wiki_shortest_paths(spark, data_dir, source).collect()}
    assert set(got) == ids
    for i in ids:
        assert got[i] == best.get(i, math.inf) if source in ids else math.inf


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pagerank_near_fixed_point(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ids, links = _graph(data_dir)
    out = defaultdict(int)
    for s, _, _ in links:
        out[s] += 1
    r = {i: 0.15 for i in ids}
    for _ in range(300):
        nxt = {i: 0.15 for i in ids}
        for s, d, _ in links:
            nxt[d] += 0.85 * r[s] / out[s]
        r = nxt
    got = {row.article_id: row.rank for row in plans.wiki_pagerank(spark, data_dir).collect()}
    assert set(got) == ids
    for i in ids:
        assert got[i] == pytest.approx(r[i], rel=0.05)
    top = plans.wiki_pagerank_top_titles(spark, data_dir).collect()
    assert len(top) == min(10, len(ids))
    assert [t.position for t in sorted(top, key=lambda t: t.position)] == list(range(1, len(top) + 1))
    ranks = [t["rank"] for t in sorted(top, key=lambda t: t.position)]
    assert ranks == sorted(ranks, reverse=True) and ranks[0] == pytest.approx(max(got.values()), rel=1e-6)


def test_degrees_and_paths_by_hand(spark):
    edges = spark.createDataFrame([(10, 11, 4), (10, 12, 1), (12, 11, 2), (11, 13, 5), (12, 13, 9)], "src long, dst long, weight int")
    verts = spark.createDataFrame([(i,) for i in range(10, 15)], "id long")
    total = g.degree_summary(g.degrees(edges)).where("kind = 'total'").collect()[0]
    assert (total.n, total.max, total.min, total.mean, total.stdev) == (4, 3, 2, 2.5, 0.5)
    dist = {r.id: r.distance for r in g.shortest_paths(verts, edges, 10).collect()}
    assert dist == {10: 0, 11: 3, 12: 1, 13: 8, 14: math.inf}


def test_a_long_chain_is_one_component(spark):
    chain = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = g.connected_components(spark.range(300), edges).collect()
    assert {r.label for r in found} == {0} and len(found) == 300


def test_pagerank_never_broadcasts_the_ranks(spark, monkeypatch):
    plans_, write = [], g._Rounds.write
    monkeypatch.setattr(g._Rounds, "write", lambda self, df, *args, **measures: (
        plans_.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]), write(self, df, *args, **measures))[1])
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    g.pagerank(spark.range(1, 4), edges)
    assert plans_ and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans_)


def test_vertices_are_never_broadcast(spark):
    verts = spark.createDataFrame([(1, "one"), (4, "four")], "id long, title string")
    found = g.build_vertices(verts, spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long"), attrs=("title",))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.title, r.has_vertex) for r in found.collect()} == {(1, "one", True), (4, "four", True), (2, None, False), (3, None, False)}
