"""Cumulative customer mart: run-by-run merges equal one batch, repeats change nothing, late objects count."""

import os

from pyspark.sql import functions as F

from martworks.plans import catalog, merge
from martworks.sources.tables import load_tables
from tests import oracle


def test_merges_equal_batch_totals_and_repeats_are_ignored(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    tables = load_tables(spark, base)
    rows = oracle.rows_of_spark(merge.customer_mart_merge(tables, scratch))
    batch = catalog.customer_monthly_sales(spark, base).select("customer_id", "sales_date_month", "total_sales")
    assert oracle.diff([r[:3] for r in rows], oracle.rows_of_spark(batch)) == ""
    assert oracle.diff(oracle.rows_of_spark(merge.customer_mart_merge(tables, scratch)), rows) == ""


def test_objects_that_arrive_after_their_day_was_merged(spark, data_root, scratch):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    # All objects land on two days here, and one of the first day is seen only after both were merged.
    day = F.when(F.crc32("path") % 2 == 0, F.lit("2024-05-01 09:00:00")).otherwise(F.lit("2024-05-02 09:00:00"))
    tables = tables.with_files(tables.landing_files.withColumn("modified_at", day.cast("timestamp")))
    late = tables.landing_files.where("path LIKE '%.csv'").agg(F.min(F.struct("modified_at", "path"))).first()[0].path
    merge.customer_mart_merge(tables.with_files(tables.landing_files.where(F.col("path") != late)), scratch)
    rows = oracle.rows_of_spark(merge.customer_mart_merge(tables, scratch))
    expected = {}
    for r in merge.run_totals(tables).collect():
        runs, last, total = expected.get((r.customer_id, r.sales_date_month), (0, r.run_day, None))
        total = r.total_sales if total is None else total + (r.total_sales or 0)
        expected[r.customer_id, r.sales_date_month] = (runs + 1, max(last, r.run_day), total)
    got = {(r.customer_id, r.sales_date_month): (r.runs, r.last_run_day, r.total_sales) for r in merge.customer_mart_merge(tables, scratch).collect()}
    assert got == expected and len(rows) == len(expected)


def test_many_runs_take_no_more_jobs_than_two(spark, data_root, tmp_path):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))

    def jobs(days: int) -> int:  # the days of arrival are made up
        arrival = F.timestamp_seconds(F.lit(1714550400) + F.crc32("path") % days * 86400)
        moved = tables.with_files(tables.landing_files.withColumn("modified_at", arrival))
        group = f"merge-{days}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            merge.customer_mart_merge(moved, str(tmp_path / group))
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(40) <= jobs(2) + 10
