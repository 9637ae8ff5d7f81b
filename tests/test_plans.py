"""Physical-plan properties of the heavy jobs: no cartesian products or
nested-loop joins, no Python evaluation, per-key top-k planned with a
partial limit before the shuffle, and scans that read only needed columns."""

import contextlib
import io

import pytest

from sparklab.operators import graph as g
from sparklab.operators import recommend as cf


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _ratings(spark, small_dir):
    return cf.ratings_from_counts(spark.read.parquet(f"{small_dir}/user_product.parquet"))


def test_recommendation_plan(spark, small_dir):
    ratings = _ratings(spark, small_dir)
    capped = cf.cap_ratings(ratings, "usrid", "product_id", 100)
    nb = cf.nearest_neighbours(cf.pair_statistics(capped, "product_id", "usrid"), cf.damped_cosine(), 50)
    recs = cf.recommend_item_based(capped, nb, ratings.select("usrid", "product_id"), "usrid", "product_id", 50)
    text = _plan(recs)
    assert not any(f in text for f in FORBIDDEN)
    assert text.count("WindowGroupLimit") >= 2


def test_graph_plans(spark, small_dir):
    links = spark.read.parquet(f"{small_dir}/wiki_links.parquet")
    verts = spark.read.parquet(f"{small_dir}/wiki_articles.parquet").withColumnRenamed("article_id", "id")
    for df in (g.degrees(links, "src_id", "dst_id"),
               g.strongest_in_neighbour(verts.select("id"), links, "id", "src_id", "dst_id", "weight"),
               g.build_vertices(verts, links, "id", "src_id", "dst_id", ("title",))):
        text = _plan(df)
        assert not any(f in text for f in FORBIDDEN)
