"""Physical plans: no Python on the fact path, pruning on read-back, bounded windows."""

import os

from martworks.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_path_stays_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("conform_sales_rows", "star_enrich", "customer_monthly_sales", "sales_team_incentive", "bad_value_counts"):
        plan = _plan(getattr(catalog, name)(spark, base))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(catalog.store_monthly_sales(spark, base))
    scans = [line for line in plan.splitlines() if "landed_sales" in line and "ReadSchema" in line]
    assert scans and all("product_name" not in s and "payment_mode" not in s for s in scans)


def test_month_and_store_read_prunes_partitions(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = catalog.team_detail_for_month_store(spark, base, "2024-03", 122)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(sales_month" in plan and "store_id" in plan


def test_summary_windows_are_partitioned(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("sales_team_incentive", "store_month_rank", "top_customers_per_month", "customer_running_spend"):
        plan = _plan(getattr(catalog, name)(spark, base))
        assert "SinglePartition" not in plan, name


def test_top_k_window_is_limited_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = catalog.top_customers_per_month(spark, base)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_only_lines_whose_digest_repeats_are_grouped_by_their_text(spark, data_root):
    plan = _plan(catalog.exact_duplicate_lines(spark, os.path.join(data_root, "sf0.001")))
    first = [step for step in plan.splitlines() if "HashAggregate(" in step and "partial_count(1)" in step]
    assert len(first) == 2  # by text, over the join, and by digest
    assert "ShuffledHashJoin [digest" in plan and "LeftSemi, BuildRight" in plan
    assert "keys=[digest" in first[1] and "product_name" not in first[1]
