import math
import os
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from sparklab.plans import baskets as plans

from .oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pair_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(plans.basket_pair_counts(spark, data_dir), plans.BASKET_PAIR_COUNTS_SQL, data_dir)


def _baskets(data_dir):
    rows = duckdb.sql(f"SELECT items FROM '{os.path.join(data_dir, 'basket_lines.parquet')}'").fetchall()
    return [frozenset(t for t in r[0].strip(" ").split(" ") if t) for r in rows]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_itemsets_and_rules_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    baskets = _baskets(data_dir)
    need = math.ceil(0.02 * len(baskets))
    freq = {}
    level = Counter(frozenset([i]) for b in baskets for i in b)
    k = 1
    while level:
        kept = {s: c for s, c in level.items() if c >= need}
        freq.update(kept)
        k += 1
        items = sorted({i for s in kept for i in s})
        cands = {frozenset(c) for c in combinations(items, k)
                 if all(frozenset(sub) in kept for sub in combinations(c, k - 1))}
        level = Counter(c for b in baskets for c in cands if c <= b) if cands else {}
    got = {frozenset(r["items"]): (r["freq"], r["size"]) for r in plans.basket_frequent_itemsets(spark, data_dir).collect()}
    assert got == {s: (c, len(s)) for s, c in freq.items()}
    rules = {(frozenset(r.antecedent), r.consequent): r for r in plans.basket_association_rules(spark, data_dir).collect()}
    expected = {}
    for s, c in freq.items():
        for item in s:
            a = s - {item}
            if a and c / freq[a] >= 0.8:
                expected[(a, item)] = (c / freq[a], c / freq[a] / (freq[frozenset([item])] / len(baskets)))
    assert set(rules) == set(expected)
    for key, (conf, lift) in expected.items():
        assert rules[key].confidence == pytest.approx(conf)
        assert rules[key].lift == pytest.approx(lift)


def test_suggestions_follow_the_rules(spark):
    from sparklab.plans.baskets import suggest_items
    baskets = [(1, ["a", "b"]), (2, ["b", "a", "c"]), (3, []), (4, ["a"]), (5, ["d", "b"])]
    rules = [(["a", "b"], "c", 0.9), (["b"], "c", 0.8), (["a"], "d", 0.85), (["c"], "a", 1.0)]
    got = suggest_items(spark.createDataFrame(baskets, "basket_id bigint, items array<string>"),
                        spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double"))
    want = {}
    for key, items in baskets:
        for needs, item, confidence in rules:
            if set(needs) <= set(items) and item not in items:
                best, n = want.get((key, item), (0, 0))
                want[key, item] = (max(best, confidence), n + 1)
    assert {(r.basket_id, r.item): (r.confidence, r.rules) for r in got.collect()} == want


def test_suggested_items_are_new_to_their_basket(spark, small_dir):
    from sparklab.plans.baskets import _baskets, basket_suggestions
    items = {r.basket_id: set(r["items"]) for r in _baskets(spark, small_dir).collect()}
    rows = basket_suggestions(spark, small_dir).collect()
    assert rows and all(r.item not in items[r.basket_id] and r.confidence >= 0.8 and r.rules >= 1 for r in rows)
