"""Named jobs over one table location.

Each function takes a session and the folder holding the Parquet tables
(``<base_dir>/<table>.parquet``) and returns the job's result DataFrame.
Read-only jobs return an unevaluated plan; jobs that load, publish or
stream perform their writes when called (under the shared checkpoint
folder) and return a plan over what they wrote. They are the entry points
a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from martworks.operators import baskets, conform, enrich, gates, graphs, ledger, marts, models, reports, sketches
from martworks.plans import load_run, merge, publish, runs
from martworks.plans.batch import SalesBatch
from martworks.session import ensure_checkpoint_dir, new_work_dir
from martworks.streaming import ingest
from martworks.sources import sinks
from martworks.sources.tables import load_tables


def batch_of(spark: SparkSession, base_dir: str) -> SalesBatch:
    """The batch of every landed object at ``base_dir``."""
    return SalesBatch(load_tables(spark, base_dir))


# File gates -----------------------------------------------------------------


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed object once with folder, name, suffix, size and arrival time."""
    return gates.file_manifest(load_tables(spark, base_dir).landing_files)


def file_format_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed objects split into CSV and wrong-format by the '.csv' suffix."""
    return gates.file_format_gate(load_tables(spark, base_dir).landing_files)


def csv_header_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names of each CSV object."""
    return gates.csv_header_scan(load_tables(spark, base_dir).landing_files)


def mandatory_column_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV objects accepted only when their header holds all mandatory names."""
    return gates.mandatory_column_gate(load_tables(spark, base_dir).landing_files)


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of rejected objects, with reason and missing columns; return it read back."""
    path = f"{new_work_dir(spark, 'quarantine_rejects')}/quarantine"
    rejects = gates.quarantine_rejects(load_tables(spark, base_dir).landing_files)
    sinks.write_parquet(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path)


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and extra header names of each CSV object."""
    return gates.schema_drift_report(load_tables(spark, base_dir).landing_files)


# Conform ----------------------------------------------------------------------


def fold_extra_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folded extra-column text of each accepted line."""
    t = load_tables(spark, base_dir)
    return conform.fold_extra_columns(t.landed_sales, t.landing_files)


def conform_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales fact of all accepted objects."""
    t = load_tables(spark, base_dir)
    return conform.conform_sales_rows(t.landed_sales, t.landing_files)


def bad_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unparseable cells per accepted object and column."""
    t = load_tables(spark, base_dir)
    return conform.bad_value_counts(t.landed_sales, t.landing_files)


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw line contents that occur more than once across accepted objects."""
    t = load_tables(spark, base_dir)
    return conform.exact_duplicate_lines(t.landed_sales, t.landing_files)


def cost_mismatch_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose total cost is not price times quantity."""
    return conform.cost_mismatch_lines(batch_of(spark, base_dir).fact)


# Star join --------------------------------------------------------------------


def join_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed lines whose customer is known, with the customer's name, address, pincode and phone."""
    t = load_tables(spark, base_dir)
    return enrich.join_customer(conform.conform_sales_rows(t.landed_sales, t.landing_files), t.shoppers)


def join_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed lines whose store is known, with the store's address, pincode and manager."""
    t = load_tables(spark, base_dir)
    return enrich.join_store(conform.conform_sales_rows(t.landed_sales, t.landing_files), t.shops)


def join_sales_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed lines whose salesperson is known, with the salesperson's attributes and manager."""
    t = load_tables(spark, base_dir)
    return enrich.join_sales_team(conform.conform_sales_rows(t.landed_sales, t.landing_files), t.sellers)


def star_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines known to customer, store and sales-team dimensions, with attributes."""
    b = batch_of(spark, base_dir)
    return enrich.star_enrich(b.fact, b.dims)


def orphan_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the star join drops and the dimensions they fail to match."""
    b = batch_of(spark, base_dir)
    return enrich.orphan_sales_report(b.fact, b.dims)


# Marts ------------------------------------------------------------------------


def customer_detail_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level customer mart: every enriched sale with the customer's contact details."""
    return marts.customer_detail_mart(batch_of(spark, base_dir).enriched)


def sales_team_detail_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level sales-team mart: every enriched sale with store, seller and manager attributes."""
    return marts.sales_team_detail_mart(batch_of(spark, base_dir).enriched)


def customer_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary mart: each customer's spend per month, with name, address and phone."""
    b = batch_of(spark, base_dir)
    return marts.customer_monthly_sales(b.placed, b.dims)


def salesperson_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each salesperson's sales per store and month."""
    b = batch_of(spark, base_dir)
    return marts.salesperson_monthly_sales(b.known, b.dims)


def store_month_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salespeople ranked by sales within each store and month (ties share a rank)."""
    b = batch_of(spark, base_dir)
    return marts.store_month_rank(marts.salesperson_monthly_sales(b.known, b.dims))


def sales_team_incentive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per seller and store with the top seller's 1% incentive."""
    b = batch_of(spark, base_dir)
    return marts.sales_team_incentive(marts.salesperson_monthly_sales(b.known, b.dims))


def partition_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched line with its customer's whole-month total."""
    return marts.partition_total(batch_of(spark, base_dir).known)


# Reports ------------------------------------------------------------------------


def top_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten biggest-spending customers of each month, ties at the boundary kept."""
    b = batch_of(spark, base_dir)
    return reports.top_customers_per_month(marts.customer_monthly_sales(b.placed, b.dims))


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime profile per buying customer: first and last sale, lines, months, stores, spend."""
    b = batch_of(spark, base_dir)
    return reports.customer_lifetime_summary(b.placed, b.dims)


def customer_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend scores (fifths of the customer base) per buying customer."""
    b = batch_of(spark, base_dir)
    return reports.customer_rfm_segments(b.placed, b.dims)


def customer_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's spend per sale date with the running total of the calendar year."""
    b = batch_of(spark, base_dir)
    return reports.customer_running_spend(b.placed, b.dims)


def new_vs_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: buyers, first-time buyers, returning buyers and first-timers' spend."""
    b = batch_of(spark, base_dir)
    return reports.new_vs_returning_customers(b.placed, b.dims)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each joining-month cohort that buys in each month."""
    b = batch_of(spark, base_dir)
    return reports.cohort_retention(b.placed, b.tables.shoppers)


def inactive_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers in the dimension without any enriched sale in the batch."""
    b = batch_of(spark, base_dir)
    return reports.inactive_customers(b.tables.shoppers, b.placed)


def store_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct buyers and revenue per store and month."""
    b = batch_of(spark, base_dir)
    return reports.store_monthly_sales(b.placed, b.dims)


def store_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and revenue per store and sale date, with lines that arrived late."""
    return reports.store_daily_sales(batch_of(spark, base_dir).known)


def store_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's monthly revenue next to the previous calendar month, with the change."""
    b = batch_of(spark, base_dir)
    return reports.store_month_over_month(reports.store_monthly_sales(b.placed, b.dims))


def sales_rollup_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by store and month, by store, and overall in one result (rollup)."""
    return reports.sales_rollup_store_month(batch_of(spark, base_dir).known)


def store_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per store with revenue per quarter of 2023 and 2024 as columns."""
    return reports.store_month_pivot(batch_of(spark, base_dir).known)


def returns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned goods (negative quantities) per store and month."""
    b = batch_of(spark, base_dir)
    return reports.returns_report(b.placed, b.dims)


def stores_without_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and calendar months (from opening) without any enriched sale."""
    b = batch_of(spark, base_dir)
    return reports.stores_without_sales(b.tables.shops, b.known)


def seller_store_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salespeople selling in more than one store, with their main store."""
    return reports.seller_store_conflicts(batch_of(spark, base_dir).known)


def seller_win_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months each seller was a store's top seller and the longest consecutive run."""
    b = batch_of(spark, base_dir)
    return reports.seller_win_streaks(marts.salesperson_monthly_sales(b.known, b.dims))


def manager_team_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales of each manager's team (the manager and direct reports)."""
    b = batch_of(spark, base_dir)
    return reports.manager_team_sales(b.known, b.tables.sellers)


def product_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per normalised product name and month, flagged if catalogued."""
    b = batch_of(spark, base_dir)
    return reports.product_monthly_sales(b.known, b.tables.products)


def payment_mode_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, revenue and line share per payment mode and month."""
    b = batch_of(spark, base_dir)
    return reports.payment_mode_mix(b.placed, b.dims)


def late_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that arrived after their month had passed, by sale and arrival month."""
    return reports.late_sales_report(batch_of(spark, base_dir).known)


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after its newest sale each accepted object landed."""
    return reports.file_arrival_lag(batch_of(spark, base_dir).fact)


def price_vs_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose unit price matches neither the current nor the old catalogue price."""
    b = batch_of(spark, base_dir)
    return reports.price_vs_catalog(b.fact, b.tables.products)


def dimension_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, NULL-key and duplicate-key counts of the four dimensions, read whole."""
    t = load_tables(spark, base_dir)
    return reports.dimension_load(
        {
            "shoppers": (t.shoppers, "customer_id"),
            "shops": (t.shops, "id"),
            "sellers": (t.sellers, "id"),
            "products": (t.products, "id"),
        }
    )


# Ledger ---------------------------------------------------------------------------


def ledger_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current load state of every file named in the ledger."""
    return ledger.ledger_current_state(load_tables(spark, base_dir).load_audit)


def audit_unfinished_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose earlier load started but never finished."""
    t = load_tables(spark, base_dir)
    return ledger.audit_unfinished_files(t.landing_files, t.load_audit)


def pending_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted files a new run must still load, with their failed attempts."""
    t = load_tables(spark, base_dir)
    return ledger.pending_files(t.landing_files, t.load_audit)


def audit_open_run(spark: SparkSession, base_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Append an 'A' entry to the ledger for each object a run is about to load; return the new entries."""
    t = load_tables(spark, base_dir)
    pending = ledger.pending_files(t.landing_files, t.load_audit).select("path")
    return load_run.open_ledger(t, new_work_dir(spark, "audit_open_run"), _run_id(), pending, run_time)


def audit_close_run(
    spark: SparkSession, base_dir: str, run_time: dt.datetime | None = None, close_time: dt.datetime | None = None
) -> DataFrame:
    """Load the pending objects, close their ledger entries after the last write; return the whole ledger."""
    t, out_root = load_tables(spark, base_dir), new_work_dir(spark, "audit_close_run")
    pending = ledger.pending_files(t.landing_files, t.load_audit).select("path")
    objects = t.landing_files.join(pending, "path", "left_semi")
    if not objects.isEmpty():
        url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
        load_run.batch_load_run(t.with_files(objects), out_root, _run_id(), run_time, jdbc_url=url, close_time=close_time)
    return load_run.run_ledger(t, out_root).select(*ledger.LEDGER_COLUMNS)


# Sketches, graphs and baskets ------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per store and month (HyperLogLog)."""
    return sketches.approx_distinct_customers(batch_of(spark, base_dir).known)


def approx_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per store."""
    return sketches.approx_cost_quantiles(batch_of(spark, base_dir).known)


def heavy_hitter_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers holding at least 1% of all sales lines."""
    return sketches.heavy_hitter_customers(batch_of(spark, base_dir).fact)


def stratified_sales_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable 1% sample of enriched lines from every store."""
    return sketches.stratified_sales_sample(batch_of(spark, base_dir).known, fraction, seed)


def reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's management chain up to the top of the hierarchy."""
    return graphs.reporting_chain(load_tables(spark, base_dir).sellers)


def customer_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records of the same person, linked by phone or by name and pincode."""
    return graphs.customer_duplicate_groups(load_tables(spark, base_dir).shoppers)


def customer_golden_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person with merged contact details and the spend of all the person's ids."""
    b = batch_of(spark, base_dir)
    return graphs.customer_golden_records(b.tables.shoppers, runs.sums_of_known(b.fact, b.dims))


def frequent_product_sets(spark: SparkSession, base_dir: str, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    """Product sets bought together in at least a minimum share of baskets."""
    return baskets.frequent_product_sets(batch_of(spark, base_dir).known, min_support)


def product_affinity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs sharing at least 20 baskets, with counts and lift."""
    return baskets.product_affinity_pairs(batch_of(spark, base_dir).known)


def resent_file_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base names held by several landed objects and whether the copies are identical."""
    t = load_tables(spark, base_dir)
    return conform.resent_file_detection(t.landed_sales, t.landing_files)


# Loads and publishing (outputs go under the shared checkpoint folder) --------------


def _run_id(prefix: str = "run") -> str:
    return f"{prefix}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def batch_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed object end to end; one verdict row per object."""
    out_root = new_work_dir(spark, "batch_load_run")
    return load_run.batch_load_run(
        load_tables(spark, base_dir),
        out_root,
        _run_id(),
        jdbc_url=sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}"),
    )


def resume_interrupted_run(spark: SparkSession, base_dir: str, stop_after: str = "sales_team_detail") -> DataFrame:
    """Stop a load after one of its writes, restart it with the same run id, count each output."""
    out_root = new_work_dir(spark, "resume_interrupted_run")
    tables = load_tables(spark, base_dir)
    run_id = _run_id()
    url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
    try:
        load_run.batch_load_run(tables, out_root, run_id, jdbc_url=url, stop_after=stop_after)
    except load_run.RunInterrupted:
        pass
    load_run.batch_load_run(tables, out_root, run_id, jdbc_url=url)
    return load_run.run_output_counts(spark, out_root, run_id)


def detail_marts_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both detail marts (sales-team detail also partitioned); return the sales-team detail."""
    return publish.detail_marts_publish(batch_of(spark, base_dir), new_work_dir(spark, "detail_marts_publish"))


def partitioned_team_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales-team detail partitioned by month and store; summarise each partition."""
    out = new_work_dir(spark, "partitioned_team_detail")
    return publish.partitioned_team_detail(batch_of(spark, base_dir), f"{out}/sales_team_detail_partitioned")


def team_detail_for_month_store(spark: SparkSession, base_dir: str, month: str = "2024-03", store_id=None) -> DataFrame:
    """One month and store of the partitioned sales-team detail (default: the month's busiest store)."""
    batch = batch_of(spark, base_dir)
    out = new_work_dir(spark, "team_detail_for_month_store")
    path = f"{out}/sales_team_detail_partitioned"
    publish.partitioned_team_detail(batch, path)
    if store_id is None:
        store_id = publish.busiest_store(batch, month)
    return publish.team_detail_for_month_store(spark, path, month, store_id)


def archive_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the conformed lines under a run id; return the run's archived rows."""
    out = new_work_dir(spark, "archive_processed")
    return publish.archive_processed(batch_of(spark, base_dir), f"{out}/archive", _run_id())


def customer_mart_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer monthly spend, snapshot under a run id and appended to the database."""
    out = new_work_dir(spark, "customer_mart_publish")
    url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
    return publish.customer_mart_publish(batch_of(spark, base_dir), out, _run_id(), url)


def sales_team_mart_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller monthly sales with the incentive, snapshot under a run id and appended to the database."""
    out = new_work_dir(spark, "sales_team_mart_publish")
    url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
    return publish.sales_team_mart_publish(batch_of(spark, base_dir), out, _run_id(), url)


def snapshot_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish both summary marts under two run ids; count each run's rows read back."""
    return publish.snapshot_publish(batch_of(spark, base_dir), new_work_dir(spark, "snapshot_publish"))


def mart_database_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append both summary marts to empty database tables; report rows and totals read back."""
    url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
    return publish.mart_database_append(batch_of(spark, base_dir), url)


def mart_file_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incentive mart as its CSV, JSON and ORC files hold it."""
    return publish.mart_file_export(batch_of(spark, base_dir), new_work_dir(spark, "mart_file_export"))


def customer_mart_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative customer-month totals merged run by run (runs = arrival days)."""
    return merge.customer_mart_merge(load_tables(spark, base_dir), new_work_dir(spark, "customer_mart_merge"))


# Several runs -------------------------------------------------------------------------


def true_monthly_totals_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive each arrival day as a run; both summary marts with true month totals over all archived runs."""
    out = new_work_dir(spark, "true_monthly_totals_from_archive")
    return runs.totals_from_archive(load_tables(spark, base_dir), f"{out}/archive")


def incentive_true_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the separate runs paid each seller as incentive, what the month earns, and the difference."""
    t = load_tables(spark, base_dir)
    return runs.incentive_true_up(runs.fact_by_run(t), runs.dimensions_of(t))


def run_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line of each run by outcome, with the money involved."""
    ensure_checkpoint_dir(spark)
    return runs.run_revenue_reconciliation(load_tables(spark, base_dir))


def resend_corrected_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's monthly revenue without the files that were sent twice."""
    ensure_checkpoint_dir(spark)
    return runs.resend_corrected_sales(load_tables(spark, base_dir))


# Streaming (each job runs its stream to the end of the available input) --------------


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def incremental_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed objects as a stream of listing files; every fact line once."""
    out = new_work_dir(spark, "incremental_file_ingest")
    url = sinks.embedded_database_url(f"marts_{uuid.uuid4().hex}")
    files = _table_path(base_dir, "landing_files")
    return ingest.incremental_file_ingest(spark, files, load_tables(spark, base_dir), out, jdbc_url=url)


def stream_customer_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer monthly spend kept current while objects stream in."""
    out = new_work_dir(spark, "stream_customer_month_totals")
    return ingest.stream_customer_month_totals(spark, _table_path(base_dir, "landing_files"), load_tables(spark, base_dir), out)


def stream_store_daily_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per store over event time while objects stream in."""
    out = new_work_dir(spark, "stream_store_daily_windows")
    return ingest.stream_store_daily_windows(spark, _table_path(base_dir, "landing_files"), load_tables(spark, base_dir), out)


def stream_reject_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per rejected object as objects stream in."""
    out = new_work_dir(spark, "stream_reject_alerts")
    return ingest.stream_reject_alerts(spark, _table_path(base_dir, "landing_files"), out)


def stream_ledger_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current load state per file from ledger entries read as a stream."""
    out = new_work_dir(spark, "stream_ledger_events")
    return ingest.stream_ledger_events(spark, _table_path(base_dir, "load_audit"), out)


# Models -------------------------------------------------------------------------------


def customer_spend_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers clustered by monthly spend, frequency and basket size."""
    return models.customer_spend_segments(batch_of(spark, base_dir).known)


def monthly_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's revenue per store from its monthly trend."""
    b = batch_of(spark, base_dir)
    return models.monthly_sales_forecast(reports.store_monthly_sales(b.placed, b.dims))


def customer_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buying customer's risk of not buying within three months."""
    return models.customer_churn_risk(batch_of(spark, base_dir).known)


def product_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association rules between products bought in the same basket."""
    return baskets.product_association_rules(batch_of(spark, base_dir).known)
