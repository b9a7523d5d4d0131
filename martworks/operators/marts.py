"""Detail and summary marts of one batch.

Summary marts aggregate the known fact lines first (partial, map-side
aggregation, so a hot customer or store never funnels its raw lines into
one task) and fetch dimension attributes afterwards for the aggregated
rows only. Ranking windows run on those aggregated rows, where a store and
month group holds at most the store's sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.contract import INCENTIVE_RATE, MONEY
from martworks.functions.cells import full_name, month_key
from martworks.operators.enrich import Dimensions

# Stand-in join key for the NULL month (month keys are never empty text).
_NULL_MONTH_KEY = ""


def customer_detail_mart(enriched: DataFrame) -> DataFrame:
    """One row per enriched line with the customer's contact details, date and cost."""
    return enriched.select(
        "customer_id",
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_address").alias("address"),
        F.col("customer_pincode").alias("pincode"),
        "phone_number",
        "sales_date",
        "total_cost",
    )


SALES_TEAM_DETAIL_COLUMNS = (
    "store_id",
    "sales_person_id",
    "sales_person_first_name",
    "sales_person_last_name",
    "store_manager_name",
    "manager_id",
    "is_manager",
    "sales_person_address",
    "sales_person_pincode",
    "sales_date",
    "total_cost",
    "sales_month",
)


def sales_team_detail_mart(enriched: DataFrame) -> DataFrame:
    """One row per enriched line with store, salesperson and manager attributes."""
    return enriched.select(
        "store_id",
        "sales_person_id",
        F.col("seller_first_name").alias("sales_person_first_name"),
        F.col("seller_last_name").alias("sales_person_last_name"),
        "store_manager_name",
        "manager_id",
        "is_manager",
        F.col("seller_address").alias("sales_person_address"),
        F.col("seller_pincode").alias("sales_person_pincode"),
        "sales_date",
        "total_cost",
        month_key("sales_date").alias("sales_month"),
    )


def money_sum(c: str = "total_cost"):
    """Sum ignoring NULLs (NULL when all are NULL), kept at the money type."""
    return F.sum(c).cast(MONEY)


def customer_monthly_sales(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Total spend per known customer and month, with name, address and phone.

    Takes lines with a known store and seller; the join that adds the
    attributes drops the totals of unknown customers.
    """
    totals = placed.groupBy("customer_id", month_key("sales_date").alias("sales_date_month")).agg(
        money_sum().alias("total_sales")
    )
    attrs = dims.customers.select(
        "customer_id",
        full_name("customer_first_name", "customer_last_name").alias("full_name"),
        F.col("customer_address").alias("address"),
        "phone_number",
    )
    return totals.join(attrs, "customer_id").select(
        "customer_id", "full_name", "address", "phone_number", "sales_date_month", "total_sales"
    )


def salesperson_monthly_sales(known: DataFrame, dims: Dimensions) -> DataFrame:
    """Total sales per store, salesperson and month, with the seller's full name."""
    totals = known.groupBy("store_id", "sales_person_id", month_key("sales_date").alias("sales_month")).agg(
        money_sum().alias("total_sales")
    )
    names = dims.sellers.select(
        "sales_person_id", full_name("seller_first_name", "seller_last_name").alias("full_name")
    )
    return totals.join(names, "sales_person_id").select(
        "store_id", "sales_person_id", "full_name", "sales_month", "total_sales"
    )


def _store_month_window(*within: str):
    return Window.partitionBy(*within, "store_id", "sales_month").orderBy(F.col("total_sales").desc_nulls_last())


def top_seller_incentive(*within: str, rate=INCENTIVE_RATE) -> Column:
    """A share of ``total_sales`` (half-up, 2 places) for the top seller of a store and month, 0 for all others.

    ``within`` names columns that the ranking is also split by.
    """
    first = F.rank().over(_store_month_window(*within)) == 1
    return F.when(first, F.round(F.col("total_sales") * F.lit(rate), 2)).otherwise(F.lit(0)).cast(MONEY)


def store_month_rank(salesperson_totals: DataFrame) -> DataFrame:
    """Rank sellers within store and month by total, ties sharing a rank (1, 1, 3)."""
    return salesperson_totals.select(
        "store_id",
        "sales_person_id",
        "sales_month",
        "total_sales",
        F.rank().over(_store_month_window()).cast("int").alias("sales_rank"),
    )


def sales_team_incentive(salesperson_totals: DataFrame, rate=INCENTIVE_RATE) -> DataFrame:
    """Each seller's monthly total with the top seller's incentive (half-up, 2 places)."""
    return salesperson_totals.select(
        "store_id", "sales_person_id", "full_name", "sales_month", "total_sales", top_seller_incentive(rate=rate).alias("incentive")
    )


def partition_total(known: DataFrame) -> DataFrame:
    """Every enriched line with its customer's whole-month total.

    The totals come from a grouped aggregate joined back on (customer, month)
    rather than a window, so a hot customer's lines never have to sit in a
    single window partition.
    """
    lines = known.select(
        "path", "line_no", "customer_id", month_key("sales_date").alias("sales_date_month"), "total_cost"
    ).withColumn("_month_key", F.coalesce("sales_date_month", F.lit(_NULL_MONTH_KEY)))
    totals = lines.groupBy("customer_id", "_month_key").agg(money_sum().alias("month_total"))
    return lines.join(totals, ["customer_id", "_month_key"]).select(
        "path", "line_no", "customer_id", "sales_date_month", "total_cost", "month_total"
    )


# Reference SQL (DuckDB) of the marts, on top of the enriched lines.
CUSTOMER_DETAIL_MART_SQL = """
SELECT customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
       customer_address AS address, customer_pincode AS pincode, phone_number, sales_date, total_cost
FROM enriched
"""

SALES_TEAM_DETAIL_MART_SQL = """
SELECT store_id, sales_person_id, seller_first_name AS sales_person_first_name,
       seller_last_name AS sales_person_last_name, store_manager_name, manager_id, is_manager,
       seller_address AS sales_person_address, seller_pincode AS sales_person_pincode,
       sales_date, total_cost, sales_month
FROM enriched
"""

CUSTOMER_MONTHLY_SALES_SQL = """
SELECT customer_id, customer_first_name || ' ' || customer_last_name AS full_name,
       customer_address AS address, phone_number, sales_month AS sales_date_month,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales
FROM enriched
GROUP BY customer_id, customer_first_name, customer_last_name, customer_address, phone_number, sales_month
"""

SALESPERSON_MONTHLY_SALES_SQL = """
SELECT store_id, sales_person_id, seller_first_name || ' ' || seller_last_name AS full_name,
       sales_month, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales
FROM enriched
GROUP BY store_id, sales_person_id, seller_first_name, seller_last_name, sales_month
"""

STORE_MONTH_RANK_SQL = (
    "WITH sp AS (" + SALESPERSON_MONTHLY_SALES_SQL + """)
SELECT store_id, sales_person_id, sales_month, total_sales,
       CAST(rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM sp
"""
)

SALES_TEAM_INCENTIVE_SQL = (
    "WITH sp AS (" + SALESPERSON_MONTHLY_SALES_SQL + """),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) AS rk FROM sp
)
SELECT store_id, sales_person_id, full_name, sales_month, total_sales,
       CAST(CASE WHEN rk = 1 THEN round(total_sales * 0.01, 2) ELSE 0 END AS DECIMAL(18,2)) AS incentive
FROM ranked
"""
)

PARTITION_TOTAL_SQL = """
SELECT path, line_no, customer_id, sales_month AS sales_date_month, total_cost,
       CAST(sum(total_cost) OVER (PARTITION BY customer_id, sales_month) AS DECIMAL(18,2)) AS month_total
FROM enriched
"""
