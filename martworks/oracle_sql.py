"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is assembled from the per-operator SQL that sits beside the
operator code; the tables are expected as views named after the Parquet
tables. The test suite compares each job with its SQL.
"""

from martworks.operators import baskets, conform, enrich, gates, marts, reports

on_enriched = enrich.on_enriched

REFERENCE_SQL = {
    "file_manifest": gates.FILE_MANIFEST_SQL,
    "file_format_gate": gates.FILE_FORMAT_GATE_SQL,
    "csv_header_scan": gates.CSV_HEADER_SCAN_SQL,
    "mandatory_column_gate": gates.MANDATORY_COLUMN_GATE_SQL,
    "quarantine_rejects": gates.QUARANTINE_REJECTS_SQL,
    "schema_drift_report": gates.SCHEMA_DRIFT_REPORT_SQL,
    "fold_extra_columns": conform.FOLD_EXTRA_COLUMNS_SQL,
    "conform_sales_rows": conform.CONFORM_SALES_ROWS_SQL,
    "exact_duplicate_lines": conform.EXACT_DUPLICATE_LINES_SQL,
    "bad_value_counts": conform.BAD_VALUE_COUNTS_SQL,
    "cost_mismatch_lines": conform.COST_MISMATCH_LINES_SQL,
    "join_customer": enrich.JOIN_CUSTOMER_SQL,
    "join_store": enrich.JOIN_STORE_SQL,
    "join_sales_team": enrich.JOIN_SALES_TEAM_SQL,
    "star_enrich": enrich.STAR_ENRICH_SQL,
    "orphan_sales_report": enrich.ORPHAN_SALES_REPORT_SQL,
    "customer_detail_mart": on_enriched(marts.CUSTOMER_DETAIL_MART_SQL),
    "sales_team_detail_mart": on_enriched(marts.SALES_TEAM_DETAIL_MART_SQL),
    "customer_monthly_sales": on_enriched(marts.CUSTOMER_MONTHLY_SALES_SQL),
    "salesperson_monthly_sales": on_enriched(marts.SALESPERSON_MONTHLY_SALES_SQL),
    "store_month_rank": on_enriched(marts.STORE_MONTH_RANK_SQL),
    "sales_team_incentive": on_enriched(marts.SALES_TEAM_INCENTIVE_SQL),
    "partition_total": on_enriched(marts.PARTITION_TOTAL_SQL),
    "top_customers_per_month": on_enriched(reports.TOP_CUSTOMERS_PER_MONTH_SQL),
    "customer_lifetime_summary": on_enriched(reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "customer_rfm_segments": on_enriched(reports.CUSTOMER_RFM_SEGMENTS_SQL),
    "customer_running_spend": on_enriched(reports.CUSTOMER_RUNNING_SPEND_SQL),
    "new_vs_returning_customers": on_enriched(reports.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "cohort_retention": on_enriched(reports.COHORT_RETENTION_SQL),
    "inactive_customers": on_enriched(reports.INACTIVE_CUSTOMERS_SQL),
    "store_monthly_sales": on_enriched(reports.STORE_MONTHLY_SALES_SQL),
    "store_daily_sales": on_enriched(reports.STORE_DAILY_SALES_SQL),
    "store_month_over_month": on_enriched(reports.STORE_MONTH_OVER_MONTH_SQL),
    "sales_rollup_store_month": on_enriched(reports.SALES_ROLLUP_STORE_MONTH_SQL),
    "store_month_pivot": on_enriched(reports.STORE_MONTH_PIVOT_SQL),
    "returns_report": on_enriched(reports.RETURNS_REPORT_SQL),
    "stores_without_sales": on_enriched(reports.STORES_WITHOUT_SALES_SQL),
    "seller_store_conflicts": on_enriched(reports.SELLER_STORE_CONFLICTS_SQL),
    "seller_win_streaks": on_enriched(reports.SELLER_WIN_STREAKS_SQL),
    "manager_team_sales": on_enriched(reports.MANAGER_TEAM_SALES_SQL),
    "product_monthly_sales": on_enriched(reports.PRODUCT_MONTHLY_SALES_SQL),
    "payment_mode_mix": on_enriched(reports.PAYMENT_MODE_MIX_SQL),
    "late_sales_report": on_enriched(reports.LATE_SALES_REPORT_SQL),
    "file_arrival_lag": on_enriched(reports.FILE_ARRIVAL_LAG_SQL),
    "price_vs_catalog": on_enriched(reports.PRICE_VS_CATALOG_SQL),
    "dimension_load": reports.DIMENSION_LOAD_SQL,
    "product_affinity_pairs": on_enriched(baskets.PRODUCT_AFFINITY_PAIRS_SQL),
    "incremental_file_ingest": conform.CONFORM_SALES_ROWS_SQL,
}
