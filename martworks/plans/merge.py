"""Cumulative customer mart: merge each run's partial month totals into true totals.

A run loads the objects that arrived on one day, so a month that spans several
runs has several partial totals. Each run's totals are kept in a log, one
folder per run. The mart has a folder per run too: the true totals, after that
run, of the customers and months that the run has sales of. The last row of a
customer and month is the current one. All runs that have new objects are
merged in one go, and the later ones with them, so a run that is merged again,
after a stop or because more objects arrived on its day, replaces its own share
and is never counted twice. The objects merged so far are recorded beside the
mart; a day without new ones is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.contract import MONEY
from martworks.functions.cells import month_key
from martworks.operators.conform import conform_lines
from martworks.operators.enrich import dimensions, of_known_customers, placed_lines
from martworks.operators.gates import accepted_objects
from martworks.sources import sinks
from martworks.sources.tables import SalesTables

# Folder name of the totals without a month.
NO_MONTH = "none"
CUMULATIVE = "customer_id bigint, sales_date_month string, total_sales decimal(18,2), runs bigint, last_run_day date"
CUMULATIVE_COLUMNS = tuple(c.split()[0] for c in CUMULATIVE.split(", "))
LOG = "customer_id bigint, sales_date_month string, total_sales decimal(18,2), month string, run_day date"


def run_totals(tables: SalesTables) -> DataFrame:
    """Per run (UTC arrival day of its objects): customer, month and the run's total."""
    fact = conform_lines(tables.landed_sales, tables.landing_files).withColumn("run_day", F.to_date("file_modified_at"))
    dims = dimensions(tables.shoppers, tables.shops, tables.sellers)
    totals = (
        placed_lines(fact, dims)
        .groupBy("run_day", "customer_id", month_key("sales_date").alias("sales_date_month"))
        .agg(F.sum("total_cost").cast(MONEY).alias("total_sales"))
    )
    return of_known_customers(totals, dims)


def _replace_folders(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` by folders of ``keys``, replacing those it has rows for and no others."""
    dealt = df.hint("rebalance", *keys)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def customer_mart_merge(tables: SalesTables, mart_root: str) -> DataFrame:
    """Merge every run with new objects into the mart at ``mart_root``; return the mart."""
    spark = tables.landing_files.sparkSession
    mart, log, applied = (f"{mart_root}/{name}" for name in ("mart", "runs", "applied"))
    objects = accepted_objects(tables.landing_files).withColumn("run_day", F.to_date("modified_at"))
    fresh = objects.select("run_day", "path")
    if sinks.path_exists(spark, applied):
        fresh = fresh.join(spark.read.schema("path string, run_day date").parquet(applied), "path", "left_anti")
    days = sorted(r[0] for r in fresh.select("run_day").distinct().collect())
    if days:
        pending = objects.where(F.col("run_day").isin(days))
        totals = run_totals(tables.with_files(pending.drop("run_day")))
        keyed = totals.withColumn("month", F.coalesce("sales_date_month", F.lit(NO_MONTH)))
        _replace_folders(keyed, log, "run_day")
        _replace_folders(_after_each_run(spark.read.schema(LOG).parquet(log), days[0]), mart, "run_day")
        _replace_folders(pending.select("path", "run_day"), applied, "run_day")
    if not sinks.path_exists(spark, mart):
        return spark.createDataFrame([], CUMULATIVE)
    merged = spark.read.schema(f"{CUMULATIVE}, run_day date").parquet(mart)
    current = F.max_by(F.struct(*CUMULATIVE_COLUMNS), "last_run_day").alias("current")
    return merged.groupBy("customer_id", "sales_date_month").agg(current).select("current.*")


def _after_each_run(runs: DataFrame, first_day: dt.date) -> DataFrame:
    """What each run from ``first_day`` on merges: the totals that its customers and months have after it."""
    months = runs.where(F.col("run_day") >= F.lit(first_day)).select("month").distinct()
    so_far = Window.partitionBy("customer_id", "month").orderBy("run_day")
    merged = runs.join(months, "month", "left_semi").select(
        "customer_id",
        "sales_date_month",
        F.sum("total_sales").over(so_far).cast(MONEY).alias("total_sales"),
        F.count(F.lit(1)).over(so_far).alias("runs"),
        F.col("run_day").alias("last_run_day"),
        "run_day",
    )
    return merged.where(F.col("run_day") >= F.lit(first_day))
