"""Running totals over ordered rows of any group size, and pseudorandom permutations, as plain expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000


def unit_hash(*cols: Column | str) -> Column:
    """A double in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def bucket_count(rows: int) -> int:
    """How many slices of the order keep each slice at about ``ROWS_PER_BUCKET`` rows."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def with_starts(
    df: DataFrame, group: list[str], at: str, ties: list[str], amounts: dict[str, str], buckets: int
) -> DataFrame:
    """Add to each row the sum of every amount over the rows that stand before it in its group.

    ``at`` orders the rows and lies in [0, 1), spread about evenly; ``ties``
    decide between equal values. ``amounts`` maps each new column to the
    column that it sums. The order is cut into ``buckets`` slices: only the
    sums of the slices meet in one window per group, so a group may hold any
    number of rows. Null group values form a group.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(at) * buckets))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*group, "_slice").agg(*(F.sum(c).alias(f"_sum_{new}") for new, c in amounts.items()))
    bases = sums.select(
        *(F.col(g).alias(f"_of_{g}") for g in group),
        F.col("_slice").alias("_of_slice"),
        *(F.coalesce(F.sum(f"_sum_{new}").over(before), F.lit(0)).alias(f"_base_{new}") for new in amounts),
    )
    same = F.col("_slice") == F.col("_of_slice")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    within = (
        Window.partitionBy(*group, "_slice").orderBy(at, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    started = {
        new: F.col(f"_base_{new}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for new, c in amounts.items()
    }
    return sliced.join(bases, same).select(*df.columns, *(c.alias(new) for new, c in started.items()))


def permuted(index: Column, size: Column, seed: Column, rounds: int = 16) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. size - 1.

    Swap-or-not shuffle: each round pairs x with (k - x) mod size and a hash of
    the pair decides whether the two trade places, which is a bijection for
    every size and needs no table.
    """

    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, step), size) - x, size)
        return F.when(F.xxhash64(seed, step, F.greatest(x, partner)) < 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)
