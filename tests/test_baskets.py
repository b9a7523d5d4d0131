"""Frequent product sets and pairs against an exhaustive count over small baskets."""

import datetime as dt
import itertools
import math
import os
from collections import Counter

from martworks.operators import baskets
from martworks.plans.batch import SalesBatch
from martworks.sources.tables import load_tables


def _baskets(known):
    return [frozenset(r["items"]) for r in baskets.baskets(known).collect()]


def test_frequent_sets_match_exhaustive_count(spark, data_root):
    known = SalesBatch(load_tables(spark, os.path.join(data_root, "sf0.001"))).known
    bs = _baskets(known)
    min_support = 0.02
    need = math.ceil(min_support * len(bs))
    counts = Counter()
    for b in bs:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] += 1
    want = {c: n for c, n in counts.items() if n >= need}
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_product_sets(known, min_support).collect()}
    assert got == want


def test_pairs_and_lift(spark, data_root):
    known = SalesBatch(load_tables(spark, os.path.join(data_root, "sf0.01"))).known
    bs = _baskets(known)
    singles = Counter(i for b in bs for i in b)
    pairs = Counter(p for b in bs for p in itertools.combinations(sorted(b), 2))
    want = {p: n for p, n in pairs.items() if n >= 20}
    got = {(r.item_a, r.item_b): r for r in baskets.product_affinity_pairs(known).collect()}
    assert set(got) == set(want)
    for (a, b), r in got.items():
        assert r.together == want[(a, b)]
        assert r.baskets_a == singles[a] and r.baskets_b == singles[b]
        assert abs(r.lift - want[(a, b)] * len(bs) / (singles[a] * singles[b])) < 1e-9


def test_pair_counts_of_large_and_small_baskets(spark):
    # Made-up baskets: one very large basket and several small ones.
    rows = [(["a", "b", "c", "d", "e", "f", "g"],)] + [(["a", "b"],)] * 3 + [(["c", "d", "e"],)] * 2 + [(["g"],)]
    df = spark.createDataFrame(rows, "items array<string>")
    got = {(r.item_a, r.item_b): r.together for r in baskets.item_cooccurrence(df, 2).collect()}
    counts = Counter(p for (items,) in rows for p in itertools.combinations(sorted(set(items)), 2))
    assert got == {p: n for p, n in counts.items() if n >= 2}


def test_one_pass_counts_pairs_items_and_baskets(spark):
    # Made-up baskets; "c" is never held twice, yet its own count is kept.
    df = spark.createDataFrame([(["b", "a"],), (["a", "b", "c"],), (["a"],)], "items array<string>")
    got = {(r.item_a, r.item_b): r.together for r in baskets.item_cooccurrence(df, 2, totals=True).collect()}
    assert got == {("a", "b"): 2, ("a", None): 3, ("b", None): 2, ("c", None): 1, (None, None): 3}


def test_pairs_of_repeated_and_unreadable_lines(spark):
    # Made-up lines: a repeated line counts once, one without a date or product belongs to no basket.
    rows = [(c, 1, dt.date(2023, 5, 1), p) for c in (1, 2) for p in ("Soap", " soap", "Tea")]
    rows += [(3, 1, dt.date(2023, 5, 1), "Tea"), (4, 1, None, "Tea"), (5, 1, dt.date(2023, 5, 1), None)]
    known = spark.createDataFrame(rows, "customer_id long, store_id long, sales_date date, product_name string")
    assert [tuple(r) for r in baskets.product_affinity_pairs(known, 2).collect()] == [("soap", "tea", 2, 2, 3, 1.0)]
    assert baskets.product_affinity_pairs(known.limit(0), 2).collect() == []


def test_association_rules_match_set_counts(spark, data_root):
    known = SalesBatch(load_tables(spark, os.path.join(data_root, "sf0.001"))).known
    bs = _baskets(known)
    n = len(bs)

    def count(items):
        return sum(1 for b in bs if set(items) <= b)

    rules = baskets.product_association_rules(known, min_support=0.02, min_confidence=0.1).collect()
    assert rules
    need = math.ceil(0.02 * n)
    for r in rules:
        both = count(r.antecedent + r.consequent)
        ante = count(r.antecedent)
        cons = count(r.consequent)
        assert both >= need
        assert abs(r.confidence - both / ante) < 1e-9
        assert abs(r.support - both / n) < 1e-9
        assert abs(r.lift - (both / ante) / (cons / n)) < 1e-9
        assert r.confidence >= 0.1
