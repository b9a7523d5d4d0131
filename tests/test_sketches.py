"""Approximate results stay within their stated error of the exact answers."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from martworks.operators import sketches
from martworks.plans.batch import SalesBatch
from martworks.sources.tables import load_tables


def _batch(spark, data_root, sf="sf0.01"):
    return SalesBatch(load_tables(spark, os.path.join(data_root, sf)))


def test_distinct_customers_within_error(spark, data_root):
    b = _batch(spark, data_root)
    approx = {(r.store_id, r.sales_month): r.approx_customers for r in sketches.approx_distinct_customers(b.known).collect()}
    exact = {
        (r.store_id, r.sales_month): r.n
        for r in b.known.groupBy("store_id", "sales_month").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_tolerance(spark, data_root):
    b = _batch(spark, data_root)
    costs = {}
    for r in b.known.where("total_cost IS NOT NULL").select("store_id", "total_cost").collect():
        costs.setdefault(r.store_id, []).append(float(r.total_cost))
    for r in sketches.approx_cost_quantiles(b.known).collect():
        values = sorted(costs[r.store_id])
        assert r.lines == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            tolerance = 0.01 * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance


def test_heavy_hitters_complete_and_sound(spark, data_root):
    b = _batch(spark, data_root)
    ids = [r.customer_id for r in b.fact.where("customer_id IS NOT NULL").select("customer_id").collect()]
    n = len(ids)
    counts = Counter(ids)
    got = {r.customer_id: r.approx_lines for r in sketches.heavy_hitter_customers(b.fact).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * n for c in got)
    assert 1 in got


def test_stratified_sample(spark, data_root):
    b = _batch(spark, data_root)
    sample = sketches.stratified_sales_sample(b.known, 0.01, seed=5)
    rows = sample.collect()
    keys = [(r.path, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    lines = {(r.path, r.line_no): r.store_id for r in b.known.select("path", "line_no", "store_id").collect()}
    assert all(lines[k] == r.store_id for k, r in zip(keys, rows))
    per_store = Counter(lines.values())
    kept = Counter(r.store_id for r in rows)
    for store, total in per_store.items():
        expected = 0.01 * total
        sd = math.sqrt(total * 0.01 * 0.99)
        assert kept[store] >= 1
        assert abs(kept[store] - expected) <= 4 * sd or kept[store] == 1
    again = sorted((r.path, r.line_no) for r in sketches.stratified_sales_sample(b.known.repartition(3), 0.01, seed=5).collect())
    assert again == sorted(keys)
