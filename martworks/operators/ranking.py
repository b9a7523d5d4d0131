"""Global ranks without a single-partition window.

A rank over a whole table (``rank() OVER (ORDER BY v)``) makes Spark move
every row into one task. ``count_strictly_below`` computes the same number,
``#rows with a strictly smaller value``, in a distributed way:

1. collapse equal values with a grouped count (map-side combined, so a value
   shared by a third of the rows is one row after the partial aggregate);
2. cut the distinct values into range buckets at approximate quantiles, so
   each bucket holds a bounded number of distinct values;
3. rank inside each bucket with a window partitioned by bucket, and add the
   row counts of all lower buckets (a table of one row per bucket).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values one window partition may hold.
DISTINCT_VALUES_PER_BUCKET = 200_000
MAX_BUCKETS = 4096


def count_strictly_below(df: DataFrame, value: str, descending: bool = False) -> DataFrame:
    """One row per distinct non-NULL ``value``: (value, below) with below = rows strictly before it.

    With ``descending`` the order is reversed, so ``below`` counts rows with a
    strictly greater value.
    """
    key = F.col(value) if not descending else -F.col(value)
    counts = df.where(F.col(value).isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    distinct = counts.select(F.approx_count_distinct("_k")).first()[0] or 0
    buckets = min(MAX_BUCKETS, max(1, math.ceil(distinct / DISTINCT_VALUES_PER_BUCKET)))
    if buckets == 1:
        bucketed = counts.withColumn("_b", F.lit(0))
    else:
        probabilities = [i / buckets for i in range(1, buckets)]
        cuts = counts.select(F.percentile_approx("_k", probabilities, 10 * buckets)).first()[0]
        cuts = sorted(set(cuts))
        edges = F.array(*[F.lit(c) for c in cuts])
        bucketed = counts.withColumn("_b", F.size(F.filter(edges, lambda e: e <= F.col("_k"))))
    before_in_bucket = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    ranked = bucketed.withColumn("_inner", before_in_bucket)
    bucket_sizes = bucketed.groupBy("_b").agg(F.sum("_n").alias("_size"))
    offsets = bucket_sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_b", "_offset")
    out = ranked.join(F.broadcast(offsets), "_b").select(
        (F.col("_k") if not descending else -F.col("_k")).alias(value),
        (F.col("_offset") + F.col("_inner")).alias("below"),
    )
    return out
