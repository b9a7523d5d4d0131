"""Sales reports over the enriched lines of a batch.

Every report aggregates first (partial, map-side aggregation) and joins
dimension attributes to the aggregated rows afterwards. Windows only run on
aggregated rows whose partitions are bounded by calendar days or months, by
the sellers of a store, or by the payment modes of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.contract import MONEY, WIDE_MONEY
from martworks.functions.cells import full_name, month_key, product_key
from martworks.operators.enrich import Dimensions, of_known_customers
from martworks.operators.marts import money_sum
from martworks.operators.ranking import count_strictly_below
from martworks.operators.sizing import broadcast_if_bounded

# Reporting months of the store calendar (first and last, inclusive).
CALENDAR_FIRST_MONTH = "2023-01"
CALENDAR_LAST_MONTH = "2024-12"

# Quarters reported as columns by the store pivot (year, quarter).
PIVOT_QUARTERS = [(2023, 1), (2023, 2), (2023, 3), (2023, 4), (2024, 1), (2024, 2), (2024, 3), (2024, 4)]

# Reference day from which customer recency is counted.
RECENCY_REFERENCE_DATE = "2025-01-01"


def month_index(month_col) -> F.Column:
    """Months since year 0 of a yyyy-MM key (consecutive months differ by 1)."""
    m = F.col(month_col) if isinstance(month_col, str) else month_col
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def previous_month(month_col) -> F.Column:
    m = F.col(month_col) if isinstance(month_col, str) else month_col
    return F.date_format(F.add_months(F.to_date(F.concat(m, F.lit("-01"))), -1), "yyyy-MM")


def dated(known: DataFrame) -> DataFrame:
    return known.where(F.col("sales_date").isNotNull())


# Customer reports ---------------------------------------------------------------


def top_customers_per_month(customer_months: DataFrame, k: int = 10) -> DataFrame:
    """Customers whose monthly spend ranks in the top ``k`` of the month, ties kept.

    The ``rank() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so each month's window only sees each task's top rows.
    """
    w = Window.partitionBy("sales_date_month").orderBy(F.col("total_sales").desc())
    return (
        customer_months.where(F.col("sales_date_month").isNotNull() & F.col("total_sales").isNotNull())
        .withColumn("spend_rank", F.rank().over(w))
        .where(F.col("spend_rank") <= k)
        .select(
            "sales_date_month", "customer_id", "full_name", "total_sales", F.col("spend_rank").cast("int").alias("spend_rank")
        )
    )


def customer_lifetime_summary(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """First and last purchase, lines, active months, stores and spend per buying customer."""
    per_customer = placed.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_sale"),
        F.max("sales_date").alias("last_sale"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sales_month").alias("active_months"),
        F.countDistinct("store_id").alias("stores"),
        money_sum().alias("total_sales"),
    )
    joined = per_customer.join(dims.customers.select("customer_id", "customer_joining_date"), "customer_id")
    return joined.select(
        "customer_id",
        "first_sale",
        "last_sale",
        "lines",
        "active_months",
        "stores",
        "total_sales",
        F.coalesce(F.col("customer_joining_date") > F.col("first_sale"), F.lit(False)).alias("joined_after_first_sale"),
    )


def customer_rfm_segments(placed: DataFrame, dims: Dimensions, reference_date: str = RECENCY_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and spend scores (fifths of the customer base, 5 best)."""
    totals = (
        dated(placed)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(reference_date).cast("date"), F.max("sales_date")).cast("int").alias("recency_days"),
            F.countDistinct("sales_date").alias("frequency"),
            F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("monetary"),
        )
    )
    per_customer = of_known_customers(totals, dims).cache()
    n = per_customer.count()
    if n == 0:
        per_customer.unpersist()
        return per_customer.select(
            "customer_id", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("segment"),
        )

    def score(below: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / F.lit(n))).cast("int")

    r = count_strictly_below(per_customer, "recency_days", descending=True).withColumnRenamed("below", "r_below")
    f = count_strictly_below(per_customer, "frequency").withColumnRenamed("below", "f_below")
    m = count_strictly_below(per_customer, "monetary").withColumnRenamed("below", "m_below")
    scored = per_customer.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("r_below").alias("r_score"),
        score("f_below").alias("f_score"),
        score("m_below").alias("m_score"),
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def customer_running_spend(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Daily spend per customer and its running total within the calendar year."""
    days = dated(placed).groupBy("customer_id", "sales_date").agg(
        F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("day_total")
    )
    daily = of_known_customers(days, dims)
    w = (
        Window.partitionBy("customer_id", F.year("sales_date"))
        .orderBy("sales_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("year_to_date", F.sum("day_total").over(w).cast(WIDE_MONEY))


def new_vs_returning_customers(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Per month: buyers, first-time buyers, returning buyers and first-timers' spend."""
    spend = dated(placed).groupBy("customer_id", "sales_month").agg(money_sum().alias("spend"))
    customer_months = of_known_customers(spend, dims)
    first = customer_months.groupBy("customer_id").agg(F.min("sales_month").alias("first_month"))
    is_new = F.col("sales_month") == F.col("first_month")
    per_month = (
        customer_months.join(first, "customer_id")
        .groupBy("sales_month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(is_new, 1)).alias("new_customers"),
            F.coalesce(F.sum(F.when(is_new, F.col("spend"))), F.lit(0)).cast(WIDE_MONEY).alias("new_sales"),
        )
    )
    return per_month.select(
        "sales_month",
        "buyers",
        "new_customers",
        (F.col("buyers") - F.col("new_customers")).alias("returning_customers"),
        "new_sales",
    )


def cohort_retention(placed: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Share of each joining-month cohort that buys in each month."""
    cohorts = shoppers.select("customer_id", month_key("customer_joining_date").alias("cohort")).where(
        F.col("cohort").isNotNull()
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    buyers = (
        dated(placed)
        .select("customer_id", "sales_month")
        .distinct()
        .join(cohorts, "customer_id")
        .groupBy("cohort", "sales_month")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    return buyers.join(sizes, "cohort").select(
        "cohort",
        "sales_month",
        (month_index("sales_month") - month_index("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def inactive_customers(shoppers: DataFrame, placed: DataFrame) -> DataFrame:
    """Customers with no enriched line in the batch."""
    return shoppers.join(placed.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "customer_joining_date"
    )


# Store and seller reports ----------------------------------------------------------


def store_monthly_sales(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Lines, distinct buyers and revenue per store and month."""
    per_buyer = placed.groupBy("store_id", "sales_month", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("spend")
    )
    return of_known_customers(per_buyer, dims).groupBy("store_id", "sales_month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("customers"),
        money_sum("spend").alias("total_sales"),
    )


def store_daily_sales(known: DataFrame) -> DataFrame:
    """Lines and revenue per store and sale date, with lines that arrived late."""
    late = F.datediff(F.to_date("file_modified_at"), F.col("sales_date")) > 1
    return dated(known).groupBy("store_id", "sales_date").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum().alias("total_sales"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def store_month_over_month(store_months: DataFrame) -> DataFrame:
    """Each store's month next to the preceding calendar month, with the change."""
    current = store_months.where(F.col("sales_month").isNotNull()).select("store_id", "sales_month", "total_sales")
    prior = current.select(
        "store_id",
        F.col("sales_month").alias("prior_month"),
        F.col("total_sales").alias("previous_total"),
    )
    joined = current.withColumn("prior_month", previous_month("sales_month")).join(
        prior, ["store_id", "prior_month"], "left"
    )
    change = (F.col("total_sales") - F.col("previous_total")).cast("decimal(19,2)")
    growth = F.when(F.col("previous_total") != 0, change.cast("double") / F.col("previous_total").cast("double"))
    return joined.select("store_id", "sales_month", "total_sales", "previous_total", change.alias("change"), growth.alias("growth"))


def sales_rollup_store_month(known: DataFrame) -> DataFrame:
    """Revenue by store and month, by store, and overall (ROLLUP), with the level."""
    rolled = known.rollup("store_id", "sales_month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_cost").cast(WIDE_MONEY).alias("total_sales"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "store_id", "sales_month", "lines", "total_sales")


def store_month_pivot(known: DataFrame, quarters=PIVOT_QUARTERS) -> DataFrame:
    """One row per store with revenue per reporting quarter as columns, plus the total."""
    year = F.year("sales_date")
    quarter = F.quarter("sales_date")
    cols = [
        F.sum(F.when((year == y) & (quarter == q), F.col("total_cost"))).cast(MONEY).alias(f"q{y}_{q}")
        for y, q in quarters
    ]
    return known.groupBy("store_id").agg(*cols, F.sum("total_cost").cast(WIDE_MONEY).alias("total"))


def returns_report(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Returned goods (negative quantity) per store and month."""
    per_buyer = (
        placed.where(F.col("quantity") < 0)
        .groupBy("store_id", "sales_month", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_cost").alias("cost"))
    )
    return of_known_customers(per_buyer, dims).groupBy("store_id", "sales_month").agg(
        F.sum("lines").alias("return_lines"),
        (-F.sum("units")).cast("bigint").alias("units_returned"),
        (-F.sum("cost")).cast(MONEY).alias("refunded"),
        F.count(F.lit(1)).alias("customers"),
    )


def stores_without_sales(shops: DataFrame, known: DataFrame) -> DataFrame:
    """Store and calendar months (from the store's opening month) with no enriched line."""
    months = F.transform(
        F.sequence(F.lit(0), F.lit(month_diff(CALENDAR_FIRST_MONTH, CALENDAR_LAST_MONTH))),
        lambda i: F.date_format(F.add_months(F.to_date(F.lit(CALENDAR_FIRST_MONTH + "-01")), i), "yyyy-MM"),
    )
    opening = month_key("store_opening_date")
    calendar = shops.select(
        F.col("id").alias("store_id"),
        "store_manager_name",
        F.explode(F.filter(months, lambda m: opening.isNull() | (m >= opening))).alias("month"),
    )
    active = known.select("store_id", F.col("sales_month").alias("month")).where(F.col("month").isNotNull()).distinct()
    return calendar.join(active, ["store_id", "month"], "left_anti").select("store_id", "month", "store_manager_name")


def month_diff(first: str, last: str) -> int:
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    return (ly * 12 + lm) - (fy * 12 + fm)


def seller_store_conflicts(known: DataFrame) -> DataFrame:
    """Salespeople with lines in more than one store, with their main store."""
    per_store = known.groupBy("sales_person_id", "store_id").agg(F.count(F.lit(1)).alias("lines"))
    per_seller = per_store.groupBy("sales_person_id").agg(
        F.array_sort(F.collect_list("store_id")).alias("store_ids"),
        F.sum("lines").alias("_all"),
        F.max(F.struct(F.col("lines"), (-F.col("store_id")).alias("neg_store"))).alias("_best"),
    )
    return per_seller.where(F.size("store_ids") >= 2).select(
        "sales_person_id",
        "store_ids",
        (-F.col("_best.neg_store")).alias("main_store_id"),
        (F.col("_all") - F.col("_best.lines")).alias("other_lines"),
    )


def seller_win_streaks(salesperson_totals: DataFrame) -> DataFrame:
    """Winning months per store and seller and the longest run of consecutive wins."""
    rank_window = Window.partitionBy("store_id", "sales_month").orderBy(F.col("total_sales").desc_nulls_last())
    wins = (
        salesperson_totals.withColumn("_rank", F.rank().over(rank_window))
        .where((F.col("_rank") == 1) & F.col("sales_month").isNotNull() & F.col("total_sales").isNotNull())
        .select("store_id", "sales_person_id", "sales_month", month_index("sales_month").alias("_idx"))
    )
    order = Window.partitionBy("store_id", "sales_person_id").orderBy("_idx")
    runs = (
        wins.withColumn("_island", F.col("_idx") - F.row_number().over(order))
        .groupBy("store_id", "sales_person_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("sales_month").alias("_start"))
    )
    return runs.groupBy("store_id", "sales_person_id").agg(
        F.sum("_len").alias("wins"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).getField("start").alias("streak_start"),
    )


def manager_team_sales(known: DataFrame, sellers: DataFrame) -> DataFrame:
    """Monthly sales of each manager's team: the manager and direct reports."""
    reports = sellers.where(F.col("manager_id").isNotNull()).select(
        F.col("manager_id").alias("team"), F.col("id").alias("member")
    )
    managers_as_members = (
        sellers.select("id")
        .join(reports.select(F.col("team").alias("id")).distinct(), "id", "left_semi")
        .select(F.col("id").alias("team"), F.col("id").alias("member"))
    )
    membership = broadcast_if_bounded(reports.unionByName(managers_as_members).distinct())
    team_lines = known.join(membership, known["sales_person_id"] == membership["member"])
    return team_lines.groupBy(F.col("team").alias("manager_id"), "sales_month").agg(
        F.countDistinct("member").alias("members_selling"),
        F.count(F.lit(1)).alias("lines"),
        money_sum().alias("total_sales"),
    )


# Product, payment and arrival reports --------------------------------------------


def product_monthly_sales(known: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per normalised product name and month, flagged if catalogued."""
    per_product = (
        known.where(F.col("product_name").isNotNull())
        .groupBy(product_key("product_name").alias("product_key"), "sales_month")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_sum().alias("total_sales"),
        )
    )
    catalog = broadcast_if_bounded(
        products.where(F.col("name").isNotNull()).select(product_key("name").alias("product_key")).distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    return per_product.join(catalog, "product_key", "left").select(
        "product_key", "sales_month", "units", "total_sales", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def payment_mode_mix(placed: DataFrame, dims: Dimensions) -> DataFrame:
    """Lines, revenue and line share per payment mode and month (files carrying a mode)."""
    mode = F.lower(F.trim(F.col("payment_mode")))
    per_buyer = (
        placed.where(F.array_contains(F.col("header"), "payment_mode"))
        .withColumn("mode", F.when(mode.isNull() | (mode == ""), F.lit("unknown")).otherwise(mode))
        .groupBy("mode", "sales_month", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("spend"))
    )
    per_mode = of_known_customers(per_buyer, dims).groupBy("mode", "sales_month").agg(
        F.sum("lines").alias("lines"), money_sum("spend").alias("total_sales")
    )
    month_lines = F.sum("lines").over(Window.partitionBy("sales_month"))
    return per_mode.withColumn("line_share", (F.col("lines") / month_lines).cast("double"))


def late_sales_report(known: DataFrame) -> DataFrame:
    """Lines whose sale month had passed when their file arrived, by sale and arrival month."""
    arrival = F.date_format("file_modified_at", "yyyy-MM")
    return (
        dated(known)
        .withColumn("arrival_month", arrival)
        .where(F.col("sales_month") < F.col("arrival_month"))
        .groupBy("sales_month", "arrival_month")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum().alias("total_sales"), F.countDistinct("path").alias("files"))
    )


def file_arrival_lag(fact: DataFrame) -> DataFrame:
    """How many days after its newest sale each accepted object landed."""
    per_file = (
        fact.where(F.col("sales_date").isNotNull())
        .groupBy("path")
        .agg(
            F.to_date(F.max("file_modified_at")).alias("arrival_date"),
            F.max("sales_date").alias("newest_sale"),
            F.min("sales_date").alias("oldest_sale"),
            F.countDistinct(month_key("sales_date")).alias("months_touched"),
        )
    )
    return per_file.select(
        "path",
        "arrival_date",
        "newest_sale",
        "oldest_sale",
        F.datediff("arrival_date", "newest_sale").cast("int").alias("lag_days"),
        F.datediff("newest_sale", "oldest_sale").cast("int").alias("spread_days"),
        "months_touched",
    )


def price_vs_catalog(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose unit price matches neither current nor old catalogue price of the named product."""
    candidates = broadcast_if_bounded(
        products.where(F.col("name").isNotNull())
        .groupBy(product_key("name").alias("_pkey"))
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.collect_set(F.col("current_price").cast(MONEY)).alias("_current"),
            F.collect_set(F.col("old_price").cast(MONEY)).alias("_old"),
        )
    )
    lines = fact.where(F.col("price").isNotNull() & F.col("product_name").isNotNull()).select(
        "path", "line_no", "product_name", "price", product_key("product_name").alias("_pkey")
    )
    joined = lines.join(candidates, "_pkey", "left")
    status = (
        F.when(F.col("candidates").isNull(), F.lit("unknown_product"))
        .when(F.array_contains("_current", F.col("price")), F.lit(None))
        .when(F.array_contains("_old", F.col("price")), F.lit("old_price"))
        .otherwise(F.lit("mismatch"))
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("path", "line_no", "product_name", "price", "status", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))
    )


# Dimension checks -------------------------------------------------------------------


def dimension_load(named_dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count, NULL keys and duplicated key values of each dimension, read whole.

    One grouped count per dimension (NULL keys form their own group) feeds a
    second, global aggregate; no row of the dimension is filtered or sampled.
    """
    out = None
    for name, (df, key) in named_dimensions.items():
        per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), 1)).alias("duplicate_keys"),
        ).select(F.lit(name).alias("dimension"), "rows", "null_keys", "duplicate_keys")
        out = stats if out is None else out.unionByName(stats)
    return out


# Reference SQL (DuckDB) of the reports. Queries over ``enriched`` are meant to
# be prefixed with the conformed and enriched CTEs (see enrich.on_enriched).

TOP_CUSTOMERS_PER_MONTH_SQL = """
WITH cms AS (
  SELECT customer_id, customer_first_name || ' ' || customer_last_name AS full_name,
         sales_month AS sales_date_month, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales
  FROM enriched GROUP BY customer_id, customer_first_name, customer_last_name, sales_month
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY sales_date_month ORDER BY total_sales DESC) AS spend_rank
  FROM cms WHERE sales_date_month IS NOT NULL AND total_sales IS NOT NULL
)
SELECT sales_date_month, customer_id, full_name, total_sales, CAST(spend_rank AS INTEGER) AS spend_rank
FROM ranked WHERE spend_rank <= 10
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_id, min(sales_date) AS first_sale, max(sales_date) AS last_sale, count(*) AS lines,
       count(DISTINCT sales_month) AS active_months, count(DISTINCT store_id) AS stores,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales,
       coalesce(any_value(customer_joining_date) > min(sales_date), false) AS joined_after_first_sale
FROM enriched GROUP BY customer_id
"""

CUSTOMER_RFM_SEGMENTS_SQL = """
WITH per AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - max(sales_date) AS INTEGER) AS recency_days,
         count(DISTINCT sales_date) AS frequency,
         CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18,2)) AS monetary
  FROM enriched WHERE sales_date IS NOT NULL GROUP BY customer_id
), n AS (SELECT count(*) AS n FROM per),
ranked AS (
  SELECT per.*,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
  FROM per, n
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM ranked
"""

CUSTOMER_RUNNING_SPEND_SQL = """
WITH d AS (
  SELECT customer_id, sales_date, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18,2)) AS day_total
  FROM enriched WHERE sales_date IS NOT NULL GROUP BY customer_id, sales_date
)
SELECT customer_id, sales_date, day_total,
       CAST(sum(day_total) OVER (PARTITION BY customer_id, year(sales_date) ORDER BY sales_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS year_to_date
FROM d
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH cm AS (
  SELECT customer_id, sales_month, sum(total_cost) AS spend
  FROM enriched WHERE sales_date IS NOT NULL GROUP BY customer_id, sales_month
), f AS (SELECT customer_id, min(sales_month) AS first_month FROM cm GROUP BY customer_id)
SELECT sales_month, count(*) AS buyers,
       count(*) FILTER (WHERE sales_month = first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE sales_month = first_month) AS returning_customers,
       CAST(coalesce(sum(spend) FILTER (WHERE sales_month = first_month), 0) AS DECIMAL(28,2)) AS new_sales
FROM cm JOIN f USING (customer_id) GROUP BY sales_month
"""

COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT customer_id, strftime(customer_joining_date, '%Y-%m') AS cohort FROM shoppers
  WHERE customer_joining_date IS NOT NULL
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
b AS (
  SELECT c.cohort, e.sales_month, count(DISTINCT e.customer_id) AS buyers
  FROM enriched e JOIN c ON e.customer_id = c.customer_id
  WHERE e.sales_date IS NOT NULL GROUP BY c.cohort, e.sales_month
)
SELECT b.cohort, b.sales_month,
       CAST((CAST(substr(b.sales_month, 1, 4) AS INTEGER) * 12 + CAST(substr(b.sales_month, 6, 2) AS INTEGER))
          - (CAST(substr(b.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(b.cohort, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
       s.cohort_size, b.buyers, CAST(b.buyers AS DOUBLE) / s.cohort_size AS retention
FROM b JOIN sizes s USING (cohort)
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name, customer_joining_date
FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM enriched)
"""

STORE_MONTHLY_SALES_SQL = """
SELECT store_id, sales_month, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales
FROM enriched GROUP BY store_id, sales_month
"""

STORE_DAILY_SALES_SQL = """
SELECT store_id, sales_date, count(*) AS lines, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales,
       count(*) FILTER (WHERE CAST(file_modified_at AT TIME ZONE 'UTC' AS DATE) - sales_date > 1) AS late_lines
FROM enriched WHERE sales_date IS NOT NULL GROUP BY store_id, sales_date
"""

STORE_MONTH_OVER_MONTH_SQL = """
WITH s AS (
  SELECT store_id, sales_month, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales
  FROM enriched WHERE sales_month IS NOT NULL GROUP BY store_id, sales_month
)
SELECT a.store_id, a.sales_month, a.total_sales, p.total_sales AS previous_total,
       CAST(a.total_sales - p.total_sales AS DECIMAL(19,2)) AS change,
       CASE WHEN p.total_sales <> 0 THEN CAST(a.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM s a LEFT JOIN s p ON p.store_id = a.store_id
  AND p.sales_month = strftime(CAST(a.sales_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

SALES_ROLLUP_STORE_MONTH_SQL = """
SELECT CAST(2 - grouping(store_id) - grouping(sales_month) AS INTEGER) AS level, store_id, sales_month,
       count(*) AS lines, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_sales
FROM enriched GROUP BY ROLLUP (store_id, sales_month)
"""

STORE_MONTH_PIVOT_SQL = """
SELECT store_id,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2023 AND quarter(sales_date) = 1) AS DECIMAL(18,2)) AS q2023_1,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2023 AND quarter(sales_date) = 2) AS DECIMAL(18,2)) AS q2023_2,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2023 AND quarter(sales_date) = 3) AS DECIMAL(18,2)) AS q2023_3,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2023 AND quarter(sales_date) = 4) AS DECIMAL(18,2)) AS q2023_4,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2024 AND quarter(sales_date) = 1) AS DECIMAL(18,2)) AS q2024_1,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2024 AND quarter(sales_date) = 2) AS DECIMAL(18,2)) AS q2024_2,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2024 AND quarter(sales_date) = 3) AS DECIMAL(18,2)) AS q2024_3,
  CAST(sum(total_cost) FILTER (WHERE year(sales_date) = 2024 AND quarter(sales_date) = 4) AS DECIMAL(18,2)) AS q2024_4,
  CAST(sum(total_cost) AS DECIMAL(28,2)) AS total
FROM enriched GROUP BY store_id
"""

RETURNS_REPORT_SQL = """
SELECT store_id, sales_month, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS units_returned,
       CAST(-sum(total_cost) AS DECIMAL(18,2)) AS refunded, count(DISTINCT customer_id) AS customers
FROM enriched WHERE quantity < 0 GROUP BY store_id, sales_month
"""

STORES_WITHOUT_SALES_SQL = """
WITH months AS (
  SELECT strftime(DATE '2023-01-01' + to_months(CAST(i AS INTEGER)), '%Y-%m') AS month FROM range(0, 24) t(i)
)
SELECT s.id AS store_id, m.month, s.store_manager_name
FROM shops s JOIN months m
  ON s.store_opening_date IS NULL OR m.month >= strftime(s.store_opening_date, '%Y-%m')
WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.store_id = s.id AND e.sales_month = m.month)
"""

SELLER_STORE_CONFLICTS_SQL = """
WITH ps AS (SELECT sales_person_id, store_id, count(*) AS lines FROM enriched GROUP BY sales_person_id, store_id),
agg AS (
  SELECT sales_person_id, list_sort(list(store_id)) AS store_ids, sum(lines) AS all_lines, count(*) AS n
  FROM ps GROUP BY sales_person_id
), best AS (
  SELECT sales_person_id, store_id AS main_store_id, lines AS main_lines
  FROM (SELECT *, row_number() OVER (PARTITION BY sales_person_id ORDER BY lines DESC, store_id) AS rn FROM ps)
  WHERE rn = 1
)
SELECT a.sales_person_id, a.store_ids, b.main_store_id, CAST(a.all_lines - b.main_lines AS BIGINT) AS other_lines
FROM agg a JOIN best b USING (sales_person_id) WHERE a.n >= 2
"""

SELLER_WIN_STREAKS_SQL = """
WITH sp AS (
  SELECT store_id, sales_person_id, sales_month, sum(total_cost) AS total_sales
  FROM enriched GROUP BY store_id, sales_person_id, sales_month
), w AS (
  SELECT store_id, sales_person_id, sales_month,
         CAST(substr(sales_month, 1, 4) AS INTEGER) * 12 + CAST(substr(sales_month, 6, 2) AS INTEGER) AS idx
  FROM (SELECT *, rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) AS rk FROM sp)
  WHERE rk = 1 AND sales_month IS NOT NULL AND total_sales IS NOT NULL
), isl AS (
  SELECT *, idx - row_number() OVER (PARTITION BY store_id, sales_person_id ORDER BY idx) AS island FROM w
), runs AS (
  SELECT store_id, sales_person_id, island, count(*) AS len, min(sales_month) AS start
  FROM isl GROUP BY store_id, sales_person_id, island
)
SELECT store_id, sales_person_id, sum(len) OVER (PARTITION BY store_id, sales_person_id) AS wins,
       CAST(len AS INTEGER) AS longest_streak, start AS streak_start
FROM runs
QUALIFY row_number() OVER (PARTITION BY store_id, sales_person_id ORDER BY len DESC, start) = 1
"""

MANAGER_TEAM_SALES_SQL = """
WITH mgr AS (SELECT DISTINCT manager_id AS team FROM sellers WHERE manager_id IS NOT NULL),
members AS (
  SELECT manager_id AS team, id AS member FROM sellers WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT s.id AS team, s.id AS member FROM sellers s JOIN mgr ON mgr.team = s.id
)
SELECT m.team AS manager_id, e.sales_month, count(DISTINCT m.member) AS members_selling, count(*) AS lines,
       CAST(sum(e.total_cost) AS DECIMAL(18,2)) AS total_sales
FROM enriched e JOIN members m ON e.sales_person_id = m.member
GROUP BY m.team, e.sales_month
"""

PRODUCT_MONTHLY_SALES_SQL = """
WITH cat AS (SELECT DISTINCT lower(trim(name)) AS product_key FROM products WHERE name IS NOT NULL)
SELECT lower(trim(e.product_name)) AS product_key, e.sales_month,
       CAST(coalesce(sum(e.quantity), 0) AS BIGINT) AS units, CAST(sum(e.total_cost) AS DECIMAL(18,2)) AS total_sales,
       lower(trim(e.product_name)) IN (SELECT product_key FROM cat) AS in_catalog
FROM enriched e WHERE e.product_name IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_MODE_MIX_SQL = """
WITH m AS (
  SELECT CASE WHEN coalesce(lower(trim(payment_mode)), '') = '' THEN 'unknown' ELSE lower(trim(payment_mode)) END AS mode,
         sales_month, total_cost
  FROM enriched WHERE list_contains(header, 'payment_mode')
), g AS (
  SELECT mode, sales_month, count(*) AS lines, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales FROM m GROUP BY 1, 2
)
SELECT mode, sales_month, lines, total_sales,
       CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY sales_month) AS line_share
FROM g
"""

LATE_SALES_REPORT_SQL = """
SELECT sales_month, strftime(file_modified_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month, count(*) AS lines,
       CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(DISTINCT path) AS files
FROM enriched
WHERE sales_date IS NOT NULL AND sales_month < strftime(file_modified_at AT TIME ZONE 'UTC', '%Y-%m')
GROUP BY 1, 2
"""

FILE_ARRIVAL_LAG_SQL = """
SELECT path, CAST(max(file_modified_at) AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       max(sales_date) AS newest_sale, min(sales_date) AS oldest_sale,
       CAST(CAST(max(file_modified_at) AT TIME ZONE 'UTC' AS DATE) - max(sales_date) AS INTEGER) AS lag_days,
       CAST(max(sales_date) - min(sales_date) AS INTEGER) AS spread_days,
       count(DISTINCT strftime(sales_date, '%Y-%m')) AS months_touched
FROM conformed WHERE sales_date IS NOT NULL GROUP BY path
"""

PRICE_VS_CATALOG_SQL = """
WITH lines AS (
  SELECT path, line_no, product_name, price, lower(trim(product_name)) AS k
  FROM conformed WHERE price IS NOT NULL AND product_name IS NOT NULL
), c AS (
  SELECT l.path, l.line_no, count(p.id) AS candidates,
         count(p.id) FILTER (WHERE p.current_price = l.price) AS cur_hits,
         count(p.id) FILTER (WHERE p.old_price = l.price) AS old_hits
  FROM lines l LEFT JOIN products p ON lower(trim(p.name)) = l.k
  GROUP BY l.path, l.line_no
)
SELECT l.path, l.line_no, l.product_name, l.price,
       CASE WHEN c.candidates = 0 THEN 'unknown_product' WHEN c.old_hits > 0 THEN 'old_price' ELSE 'mismatch' END AS status,
       c.candidates
FROM lines l JOIN c ON l.path = c.path AND l.line_no = c.line_no
WHERE c.candidates = 0 OR c.cur_hits = 0
"""

DIMENSION_LOAD_SQL = """
SELECT 'shoppers' AS dimension, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
FROM shoppers
UNION ALL
SELECT 'shops', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM shops WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM shops
UNION ALL
SELECT 'sellers', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM sellers WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM sellers
UNION ALL
SELECT 'products', count(*), count(*) FILTER (WHERE id IS NULL),
       (SELECT count(*) FROM (SELECT id FROM products WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM products
"""
