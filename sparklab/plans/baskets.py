"""Shopping-basket jobs (``basket_lines``): frequent itemsets, association
rules and co-occurrence counts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.8


def basket_items(text: Column) -> Column:
    """Trimmed, split at runs of spaces, repeats removed; blank lines give
    an empty basket."""
    return F.array_distinct(F.filter(F.split(F.trim(text), " +"), lambda t: t != ""))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines").select("basket_id", basket_items(F.col("items")).alias("items"))


def _model(spark: SparkSession, data_dir: str, min_support: float, min_confidence: float):
    """FP-growth: a parallel conditional-pattern-base mining (PFP), so item
    groups are mined in parallel; the support threshold is
    ``ceil(min_support * N)`` with empty baskets counted in ``N``."""
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        _baskets(spark, data_dir))


def basket_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every itemset in at least ``ceil(min_support * N)`` baskets."""
    sets = _model(spark, data_dir, min_support, MIN_CONFIDENCE).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"), "freq")


def basket_association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                             min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> item`` with confidence at least ``min_confidence``."""
    rules = _model(spark, data_dir, min_support, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                        "confidence", "lift")


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """What each basket ``(basket_id, items)`` lacks by the rules
    ``(antecedent, consequent, confidence)`` whose antecedent it holds: the
    item, the highest confidence and the number of such rules.

    A rule meets only baskets with the first item of its antecedent, so each
    basket meets it once at most."""
    anchored = rules.select(F.col("antecedent")[0].alias("_item"), "antecedent", F.col("consequent").alias("item"), "confidence")
    met = baskets.select("basket_id", "items", F.explode("items").alias("_item")).join(anchored, "_item")
    fits = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("item"))
    return met.where(fits).groupBy("basket_id", "item").agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that the association rules predict for each basket that lacks them."""
    return suggest_items(_baskets(spark, data_dir), basket_association_rules(spark, data_dir))


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many baskets hold each unordered item pair.  Each item meets those
    after it in its basket as rows of their own, counted map-side first."""
    items = read_table(spark, data_dir, "basket_lines").select(F.array_sort(basket_items(F.col("items"))).alias("_items"))
    return (items.select("_items", F.posexplode("_items").alias("_at", "item_a"))
            .select("item_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))


BASKET_PAIR_COUNTS_SQL = """
WITH b AS (SELECT basket_id, list_distinct(list_filter(string_split_regex(trim(items, ' '), ' +'),
                                                       lambda t: t <> '')) AS s FROM basket_lines),
i AS (SELECT DISTINCT basket_id, unnest(s) AS item FROM b)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets
FROM i x JOIN i y ON x.basket_id = y.basket_id AND x.item < y.item GROUP BY 1, 2"""
