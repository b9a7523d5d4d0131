"""Star join of the sales fact with the customer, store and sales-team dimensions.

All joins are single-key inner equi-joins, so a NULL or unknown key drops the
line from every mart. The fixed-size dimensions (stores, sellers) are
broadcast after a bounded size check and joined first, which shrinks the
fact before the customer join; the customer dimension grows with the data,
so its strategy is left to the planner and AQE (broadcast when small, a
skew-aware sort-merge join otherwise).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.sizing import DIMENSION_BROADCAST_ROWS, broadcast_if_bounded, row_counts_at_most


@dataclass(frozen=True)
class Dimensions:
    """Projected dimension frames, keyed by the fact column they match."""

    customers: DataFrame
    stores: DataFrame
    sellers: DataFrame


def customer_dimension(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("address").alias("customer_address"),
        F.col("pincode").alias("customer_pincode"),
        "phone_number",
        "customer_joining_date",
    )


def store_dimension(shops: DataFrame) -> DataFrame:
    return shops.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_pincode",
        "store_manager_name",
        "store_opening_date",
    )


def seller_dimension(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        F.col("id").alias("sales_person_id"),
        F.col("first_name").alias("seller_first_name"),
        F.col("last_name").alias("seller_last_name"),
        F.col("address").alias("seller_address"),
        F.col("pincode").alias("seller_pincode"),
        "manager_id",
        "is_manager",
    )


def dimensions(shoppers: DataFrame, shops: DataFrame, sellers: DataFrame, small: dict | None = None) -> Dimensions:
    """Project the dimensions once; stores and sellers are broadcast when proven small.

    ``small`` holds the caller's size verdicts ("stores", "sellers"); when
    absent, both size checks run as one bounded job.
    """
    stores, team = store_dimension(shops), seller_dimension(sellers)
    if small is None:
        small = row_counts_at_most({"stores": stores, "sellers": team}, DIMENSION_BROADCAST_ROWS)
    return Dimensions(
        customers=customer_dimension(shoppers),
        stores=F.broadcast(stores) if small["stores"] else stores,
        sellers=F.broadcast(team) if small["sellers"] else team,
    )


def join_customer(fact: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Lines whose customer is known, with the customer's attributes as stored."""
    c = shoppers.select("customer_id", "first_name", "last_name", "address", "pincode", "phone_number")
    return fact.select("path", "line_no", "customer_id").join(c, "customer_id").select(
        "path", "line_no", "customer_id", "first_name", "last_name", "address", "pincode", "phone_number"
    )


def join_store(fact: DataFrame, shops: DataFrame) -> DataFrame:
    """Lines whose store is known, with the store's address, pincode and manager."""
    s = broadcast_if_bounded(store_dimension(shops))
    return fact.select("path", "line_no", "store_id").join(s, "store_id").select(
        "path", "line_no", "store_id", "store_address", "store_pincode", "store_manager_name"
    )


def join_sales_team(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lines whose salesperson is known, with the salesperson's attributes."""
    t = broadcast_if_bounded(seller_dimension(sellers))
    return fact.select("path", "line_no", "sales_person_id").join(t, "sales_person_id").select(
        "path",
        "line_no",
        "sales_person_id",
        F.col("seller_first_name").alias("sales_person_first_name"),
        F.col("seller_last_name").alias("sales_person_last_name"),
        F.col("seller_address").alias("sales_person_address"),
        F.col("seller_pincode").alias("sales_person_pincode"),
        "manager_id",
        "is_manager",
    )


def placed_lines(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact lines whose store and seller are known, whoever the customer is.

    Totals per customer start here: one customer can hold a tenth of all
    lines, so lines are aggregated before the customers are looked up.
    """
    return fact.join(dims.stores.select("store_id"), "store_id", "left_semi").join(
        dims.sellers.select("sales_person_id"), "sales_person_id", "left_semi"
    )


def of_known_customers(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Rows whose customer_id is in the customer dimension."""
    return rows.join(dims.customers.select("customer_id"), "customer_id", "left_semi")


def known_lines(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact lines whose three keys all match a dimension row, fact columns only.

    Semi joins filter without widening the rows, so aggregates can run on the
    fact columns and fetch dimension attributes only for their (far fewer)
    result rows.
    """
    return of_known_customers(placed_lines(fact, dims), dims)


def enrich(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact lines known to all three dimensions, widened with every attribute."""
    return fact.join(dims.stores, "store_id").join(dims.sellers, "sales_person_id").join(dims.customers, "customer_id")


STAR_ENRICH_COLUMNS = (
    "path",
    "line_no",
    "customer_id",
    "store_id",
    "sales_person_id",
    "product_name",
    "sales_date",
    "total_cost",
    "customer_first_name",
    "customer_last_name",
    "customer_address",
    "phone_number",
    "store_manager_name",
    "seller_first_name",
    "seller_last_name",
    "manager_id",
)


def star_enrich(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The enriched lines with the published column set."""
    return enrich(fact, dims).select(*STAR_ENRICH_COLUMNS)


def orphan_sales_report(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Conformed lines the star join drops, flagged by the dimension they miss.

    Each dimension is matched with a left join against its distinct keys
    (a key-only projection, so no attribute is carried), then lines matching
    all three are removed.
    """

    def flag(df: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
        marked = keys.select(key, F.lit(True).alias(name + "_hit"))
        return df.join(marked, key, "left").withColumn(name, F.col(name + "_hit").isNull()).drop(name + "_hit")

    lines = fact.select("path", "line_no", "customer_id", "store_id", "sales_person_id", "total_cost")
    lines = flag(lines, dims.stores, "store_id", "no_store")
    lines = flag(lines, dims.sellers, "sales_person_id", "no_seller")
    lines = flag(lines, dims.customers, "customer_id", "no_customer")
    return lines.where(F.col("no_customer") | F.col("no_store") | F.col("no_seller")).select(
        "path", "line_no", "no_customer", "no_store", "no_seller", "total_cost"
    )


# Reference SQL (DuckDB): enriched lines on top of the conformed fact.
ENRICHED_CTES = """
enriched AS (
  SELECT f.*, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
         c.address AS customer_address, c.pincode AS customer_pincode, c.phone_number,
         c.customer_joining_date,
         s.address AS store_address, s.store_pincode, s.store_manager_name, s.store_opening_date,
         t.first_name AS seller_first_name, t.last_name AS seller_last_name, t.address AS seller_address,
         t.pincode AS seller_pincode, t.manager_id, t.is_manager,
         strftime(f.sales_date, '%Y-%m') AS sales_month
  FROM conformed f
  JOIN shoppers c ON f.customer_id = c.customer_id
  JOIN shops s ON f.store_id = s.id
  JOIN sellers t ON f.sales_person_id = t.id
)
"""


def on_enriched(body: str) -> str:
    """Prefix a reference query with the conformed and enriched CTEs."""
    from martworks.operators.conform import CONFORMED_FACT_CTES

    body = body.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + CONFORMED_FACT_CTES + "," + ENRICHED_CTES + "," + body[15:]
    if body.upper().startswith("WITH "):
        return "WITH " + CONFORMED_FACT_CTES + "," + ENRICHED_CTES + "," + body[5:]
    return "WITH " + CONFORMED_FACT_CTES + "," + ENRICHED_CTES + body


STAR_ENRICH_SQL = on_enriched("SELECT " + ", ".join(STAR_ENRICH_COLUMNS) + " FROM enriched")

JOIN_CUSTOMER_SQL = on_enriched(
    """
SELECT f.path, f.line_no, f.customer_id, c.first_name, c.last_name, c.address, c.pincode, c.phone_number
FROM conformed f JOIN shoppers c ON f.customer_id = c.customer_id
"""
)

JOIN_STORE_SQL = on_enriched(
    """
SELECT f.path, f.line_no, f.store_id, s.address AS store_address, s.store_pincode, s.store_manager_name
FROM conformed f JOIN shops s ON f.store_id = s.id
"""
)

JOIN_SALES_TEAM_SQL = on_enriched(
    """
SELECT f.path, f.line_no, f.sales_person_id, t.first_name AS sales_person_first_name,
       t.last_name AS sales_person_last_name, t.address AS sales_person_address,
       t.pincode AS sales_person_pincode, t.manager_id, t.is_manager
FROM conformed f JOIN sellers t ON f.sales_person_id = t.id
"""
)

ORPHAN_SALES_REPORT_SQL = on_enriched(
    """
SELECT path, line_no,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS no_customer,
       store_id IS NULL OR store_id NOT IN (SELECT id FROM shops WHERE id IS NOT NULL) AS no_store,
       sales_person_id IS NULL OR sales_person_id NOT IN (SELECT id FROM sellers WHERE id IS NOT NULL) AS no_seller,
       total_cost
FROM conformed f
WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.path = f.path AND e.line_no = f.line_no)
"""
)
