"""Approximate and sampled views of the enriched lines.

All estimates come from mergeable sketches that Spark computes per task and
combines (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
behind ``percentile_approx``, the Karp-Shenker-Papadimitriou frequent-items
counter behind ``DataFrame.stat.freqItems``), so no group is ever gathered
whole into one task and the results do not depend on how lines are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-buyer estimate (HLL++).
DISTINCT_RSD = 0.02
# Rank accuracy of percentile_approx: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(known: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per store and month (HyperLogLog++)."""
    return known.groupBy("store_id", "sales_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_cost_quantiles(known: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate median, p90 and p99 of line amounts per store."""
    q = F.percentile_approx("total_cost", list(QUANTILES), accuracy)
    per_store = (
        known.where(F.col("total_cost").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    )
    return per_store.select(
        "store_id",
        "lines",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_customers(fact: DataFrame, min_share: float = 0.01, candidate_share: float = 0.009) -> DataFrame:
    """Customers holding at least ``min_share`` of all lines, with their line counts.

    One pass of the frequent-items sketch yields at most 1 / candidate_share
    candidates (a proven bound, so they are passed as a literal list); a
    second pass counts just those candidates exactly.
    """
    lines = fact.where(F.col("customer_id").isNotNull()).select("customer_id")
    total = lines.count()
    if total == 0:
        return lines.select("customer_id", F.lit(0).cast("bigint").alias("approx_lines"), F.lit(0.0).alias("share")).limit(0)
    candidates = lines.stat.freqItems(["customer_id"], candidate_share).first()[0]
    counts = (
        lines.where(F.col("customer_id").isin(list(candidates)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return counts.where(F.col("approx_lines") >= F.lit(min_share * total)).select(
        "customer_id", "approx_lines", (F.col("approx_lines") / F.lit(float(total))).alias("share")
    )


def _unit_hash(seed: int, *cols: str):
    """A repeatable pseudo-random number in [0, 1) from a line's identity."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def stratified_sales_sample(known: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of lines per store, repeatable by seed, one line at least per store.

    Each line's draw is a hash of (seed, path, line_no), so the sample does
    not depend on partitioning or task retries. A store whose draws keep no
    line contributes its line with the smallest draw instead.
    """
    drawn = known.select("path", "line_no", "store_id", _unit_hash(seed, "path", "line_no").alias("_u"))
    kept = drawn.where(F.col("_u") < fraction).select("path", "line_no", "store_id")
    smallest = drawn.groupBy("store_id").agg(F.min(F.struct("_u", "path", "line_no")).alias("_m"))
    fallback = smallest.where(F.col("_m._u") >= fraction).select(
        F.col("_m.path").alias("path"), F.col("_m.line_no").alias("line_no"), "store_id"
    )
    return kept.unionByName(fallback)


# Reference SQL (DuckDB) for the exact part of the sketches: group sets and counts.
APPROX_COST_QUANTILES_EXACT_SQL = """
SELECT store_id, count(*) AS lines,
       quantile_disc(CAST(total_cost AS DOUBLE), 0.5) AS p50,
       quantile_disc(CAST(total_cost AS DOUBLE), 0.9) AS p90,
       quantile_disc(CAST(total_cost AS DOUBLE), 0.99) AS p99
FROM enriched WHERE total_cost IS NOT NULL GROUP BY store_id
"""
