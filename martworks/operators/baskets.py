"""Market-basket analysis: frequent product sets and product pairs with lift.

A basket is one customer's purchase in one store on one day; its items are
the distinct normalised product names. Frequent sets come from Spark ML's
FP-growth (the parallel FP-growth of Li et al., 2008), which splits the
baskets by item across tasks and mines each part independently, so no
basket pairs or item pairs are enumerated.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.cells import product_key

# Default minimum share of baskets for a frequent product set.
MIN_SUPPORT = 0.001
# Default minimum number of shared baskets for a product pair.
MIN_PAIR_BASKETS = 20


def baskets(known: DataFrame) -> DataFrame:
    """One row per basket (customer, store, day) with its distinct product keys."""
    return (
        known.where(F.col("sales_date").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("customer_id", "store_id", "sales_date")
        .agg(F.collect_set(product_key("product_name")).alias("items"))
    )


def _frequent(basket_items: DataFrame, min_support: float) -> DataFrame:
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_items)
    return model.freqItemsets


def frequent_product_sets(known: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Product sets held by at least ``min_support`` of all baskets, with their support."""
    b = baskets(known).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    total = b.count()
    if total == 0:
        b.unpersist()
        return b.select(
            F.col("items"), F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("baskets"), F.lit(0.0).alias("support")
        ).limit(0)
    sets = _frequent(b, min_support)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )


def item_cooccurrence(basket_items: DataFrame, min_baskets: int, totals: bool = False) -> DataFrame:
    """(item_a, item_b, together) for item pairs held together by at least ``min_baskets`` baskets.

    Each item of a sorted basket is paired with those after it, and tasks add
    up their own pairs before the shuffle. A NULL ends each basket, so the same
    pass counts single items and baskets: with ``totals``, the row (item, NULL)
    tells how many baskets hold the item, and (NULL, NULL) how many there are.
    """
    held = basket_items.select(F.concat(F.array_sort("items"), F.array(F.lit(None))).alias("items"))
    first = held.select("items", F.posexplode_outer("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = first.select("item_a", F.explode_outer(later).alias("item_b")).groupBy("item_a", "item_b")
    kept = F.col("item_b").isNotNull() & (F.col("together") >= min_baskets)
    if totals:
        kept = kept | F.col("item_b").isNull()
    return pairs.agg(F.count(F.lit(1)).alias("together")).where(kept)


def product_affinity_pairs(known: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Unordered product pairs sharing at least ``min_baskets`` baskets, with lift."""
    # Stored, so that no task builds baskets and counts pairs at the same time.
    b = baskets(known).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    counts = item_cooccurrence(b, min_baskets, totals=True).persist(StorageLevel.MEMORY_AND_DISK)
    total = sum(r["together"] for r in counts.where(F.col("item_a").isNull()).collect())
    b.unpersist()
    singles = counts.where(F.col("item_a").isNotNull() & F.col("item_b").isNull())
    a = singles.select("item_a", F.col("together").alias("baskets_a"))
    c = singles.select(F.col("item_a").alias("item_b"), F.col("together").alias("baskets_b"))
    return counts.where(F.col("item_b").isNotNull()).join(a, "item_a").join(c, "item_b").select(
        "item_a",
        "item_b",
        "together",
        "baskets_a",
        "baskets_b",
        (F.col("together") * F.lit(float(total)) / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"),
    )


# Reference SQL (DuckDB) for single items and pairs (larger sets are checked
# against an exhaustive count in the tests).
_BASKETS_SQL = """
baskets AS (
  SELECT customer_id, store_id, sales_date, list_distinct(list(lower(trim(product_name)))) AS items
  FROM enriched WHERE sales_date IS NOT NULL AND product_name IS NOT NULL
  GROUP BY customer_id, store_id, sales_date
), nb AS (SELECT count(*) AS b FROM baskets),
numbered AS (SELECT row_number() OVER () AS bid, items FROM baskets),
item_rows AS (SELECT bid, unnest(items) AS item FROM numbered),
singles AS (SELECT item, count(*) AS n FROM item_rows GROUP BY item)
"""

PRODUCT_AFFINITY_PAIRS_SQL = (
    "WITH "
    + _BASKETS_SQL
    + """,
pairs AS (
  SELECT x.item AS item_a, y.item AS item_b, count(*) AS together
  FROM item_rows x JOIN item_rows y ON x.bid = y.bid AND x.item < y.item
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.item_a, p.item_b, p.together, a.n AS baskets_a, c.n AS baskets_b,
       CAST(p.together AS DOUBLE) * nb.b / (a.n * c.n) AS lift
FROM pairs p JOIN singles a ON a.item = p.item_a JOIN singles c ON c.item = p.item_b, nb
"""
)


# Default minimum confidence of an association rule.
MIN_CONFIDENCE = 0.2


def product_association_rules(
    known: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules "baskets with these products also hold that product", from the frequent sets.

    antecedent -> consequent with confidence = baskets(antecedent + consequent)
    / baskets(antecedent), lift = confidence / share of baskets holding the
    consequent, and support = share of baskets holding both sides.
    """
    b = baskets(known).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    if b.isEmpty():
        b.unpersist()
        return known.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent array<string>, confidence double, lift double, support double"
        )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(b)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        "confidence",
        "lift",
        "support",
    )
