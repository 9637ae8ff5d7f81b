"""Article link-graph jobs (``wiki_articles`` vertices, ``wiki_links``
edges).  The vertex set is every article plus every link endpoint without
an article; all links are edges, duplicates and self-links included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators.ranking import ordered_index, top_k
from ..sources.tables import read_table, save_table

ID = "article_id"


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    articles = read_table(spark, data_dir, "wiki_articles")
    links = read_table(spark, data_dir, "wiki_links")
    return articles, links


def _vertices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    articles, links = _load(spark, data_dir)
    v = g.build_vertices(articles, links, ID, "src_id", "dst_id", attrs=("title",))
    return v, links


def wiki_build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table: one row per id, endpoints without an article added."""
    v, _ = _vertices(spark, data_dir)
    return v.select(ID, "title", F.col("has_vertex").alias("has_article"))


def wiki_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every linked article."""
    _, links = _load(spark, data_dir)
    return g.degrees(links, "src_id", "dst_id", ID)


def wiki_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top vertex and degree statistics for each kind of degree."""
    return g.degree_summary(wiki_degrees(spark, data_dir), ID)


def wiki_heavy_triplets(spark: SparkSession, data_dir: str, min_weight: int = 18) -> DataFrame:
    """Links of weight ``min_weight`` or more with both endpoints' titles."""
    articles, links = _load(spark, data_dir)
    titles = articles.select(ID, "title")
    heavy = links.where(F.col("weight") >= min_weight)
    return (heavy
            .join(titles.select(F.col(ID).alias("src_id"), F.col("title").alias("src_title")), "src_id", "left")
            .join(titles.select(F.col(ID).alias("dst_id"), F.col("title").alias("dst_title")), "dst_id", "left")
            .select("src_id", "src_title", "dst_id", "dst_title", "weight"))


def wiki_titled_subgraph(spark: SparkSession, data_dir: str,
                         vertex_table: str = "titled_vertices") -> DataFrame:
    """Links between titled articles; the kept vertex table is saved too."""
    articles, links = _load(spark, data_dir)
    kept, edges = g.subgraph(articles.select(ID, "title"), links, F.col("title").isNotNull(),
                             ID, "src_id", "dst_id")
    save_table(kept, vertex_table)
    return edges.select("src_id", "dst_id", "weight")


def wiki_balanced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (missing = 0)."""
    v, links = _vertices(spark, data_dir)
    deg = g.degrees(links, "src_id", "dst_id", ID)
    joined = v.select(ID).join(deg, ID, "left")
    i, o = F.coalesce("in_degree", F.lit(0)), F.coalesce("out_degree", F.lit(0))
    return joined.where(i == o).select(ID, i.cast("bigint").alias("degree"))


def wiki_strongest_in_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's heaviest incoming link source, or none."""
    v, links = _vertices(spark, data_dir)
    return g.strongest_in_neighbour(v.select(ID), links, ID, "src_id", "dst_id", "weight")


def wiki_pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank of every vertex to tolerance ``tol``."""
    v, links = _vertices(spark, data_dir)
    return g.pagerank(v.select(ID), links, tol, id_col=ID, src="src_id", dst="dst_id")


def wiki_pagerank_top_titles(spark: SparkSession, data_dir: str, k: int = 10,
                             tol: float = 0.001) -> DataFrame:
    """The link-graph job: load, rank to tolerance, list the ``k`` top titles."""
    v, links = _vertices(spark, data_dir)
    ranks = g.pagerank(v.select(ID), links, tol, id_col=ID, src="src_id", dst="dst_id")
    top = top_k(ranks, [F.col("rank").desc(), F.col(ID).asc()], k, "position")
    return v.select(ID, "title").join(F.broadcast(top), ID).select(ID, "title", "rank", F.col("position").cast("int"))


def wiki_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex labelled with the smallest id of its component."""
    v, links = _vertices(spark, data_dir)
    labels = g.connected_components(v.select(ID), links, ID, "src_id", "dst_id")
    return labels.select(ID, F.col("label").alias("component"))


def wiki_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components by descending size, ties to the smaller component id."""
    comps = wiki_connected_components(spark, data_dir)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    ranked = ordered_index(sizes, [F.col("size").desc(), F.col("component").asc()], "_i")
    return ranked.select("component", "size", (F.col("_i") + 1).cast("int").alias("position"))


def wiki_shortest_paths(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """Weighted directed distances from ``source`` to every vertex."""
    v, links = _vertices(spark, data_dir)
    return g.shortest_paths(v.select(ID), links, source, ID, "src_id", "dst_id", "weight")


def wiki_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each article's surroundings are linked."""
    v, links = _vertices(spark, data_dir)
    return g.triangles(v, links, ID, "src_id", "dst_id")


WIKI_TRIANGLES_SQL = """
WITH v AS (SELECT article_id FROM wiki_articles UNION SELECT src_id FROM wiki_links UNION SELECT dst_id FROM wiki_links),
e AS (SELECT src_id AS a, dst_id AS b FROM wiki_links WHERE src_id <> dst_id
      UNION SELECT dst_id, src_id FROM wiki_links WHERE src_id <> dst_id),
d AS (SELECT a, count(*) AS n FROM e GROUP BY 1),
t AS (SELECT x.a, count(*) AS n FROM e x JOIN e y ON y.a = x.a AND y.b > x.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT article_id, coalesce(d.n, 0) AS neighbours, coalesce(t.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM v LEFT JOIN d ON d.a = article_id LEFT JOIN t ON t.a = article_id"""

_VERTICES_SQL = """
WITH ends AS (SELECT src_id AS id FROM wiki_links UNION SELECT dst_id FROM wiki_links),
v AS (
  SELECT article_id, title, true AS has_article FROM wiki_articles
  UNION ALL
  SELECT id, NULL, false FROM ends WHERE id NOT IN (SELECT article_id FROM wiki_articles)),
deg AS (
  SELECT id AS article_id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree,
         (sum(i) + sum(o))::BIGINT AS degree
  FROM (SELECT src_id AS id, 0 AS i, 1 AS o FROM wiki_links
        UNION ALL SELECT dst_id, 1, 0 FROM wiki_links) GROUP BY 1)"""

WIKI_BUILD_GRAPH_SQL = _VERTICES_SQL + "\nSELECT article_id, title, has_article FROM v"

WIKI_DEGREES_SQL = _VERTICES_SQL + "\nSELECT article_id, in_degree, out_degree, degree FROM deg"

WIKI_DEGREE_SUMMARY_SQL = _VERTICES_SQL + """,
long AS (
  SELECT article_id, 'in' AS kind, in_degree AS d FROM deg UNION ALL
  SELECT article_id, 'out', out_degree FROM deg UNION ALL
  SELECT article_id, 'total', degree FROM deg)
SELECT kind, arg_max(article_id, d * 1e12 - article_id) AS top_id, max(d) AS top_degree, count(*) AS n,
       avg(d) AS mean, stddev_pop(d) AS stdev, max(d) AS max, min(d) AS min
FROM long WHERE d > 0 GROUP BY kind"""

WIKI_HEAVY_TRIPLETS_SQL = """
SELECT l.src_id, s.title AS src_title, l.dst_id, d.title AS dst_title, l.weight
FROM wiki_links l LEFT JOIN wiki_articles s ON s.article_id = l.src_id
LEFT JOIN wiki_articles d ON d.article_id = l.dst_id WHERE l.weight >= 18"""

WIKI_TITLED_SUBGRAPH_SQL = """
SELECT src_id, dst_id, weight FROM wiki_links
WHERE src_id IN (SELECT article_id FROM wiki_articles WHERE title IS NOT NULL)
  AND dst_id IN (SELECT article_id FROM wiki_articles WHERE title IS NOT NULL)"""

WIKI_BALANCED_VERTICES_SQL = _VERTICES_SQL + """
SELECT v.article_id, coalesce(deg.in_degree, 0)::BIGINT AS degree
FROM v LEFT JOIN deg USING (article_id)
WHERE coalesce(deg.in_degree, 0) = coalesce(deg.out_degree, 0)"""

WIKI_STRONGEST_IN_NEIGHBOUR_SQL = _VERTICES_SQL + """,
best AS (
  SELECT dst_id, arg_max(src_id, weight * 1e12 - src_id) AS best_src, max(weight) AS best_weight
  FROM wiki_links GROUP BY dst_id)
SELECT v.article_id, best.best_src, best.best_weight
FROM v LEFT JOIN best ON best.dst_id = v.article_id"""
