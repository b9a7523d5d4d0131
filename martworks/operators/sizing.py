"""Size-checked broadcast of small join sides.

A side is broadcast only after a bounded count proves it holds at most
``max_rows`` rows; otherwise it is returned unchanged and the planner keeps
its shuffle join (with AQE free to convert it at runtime from real sizes).
The count reads at most ``max_rows + 1`` rows, so the check stays cheap even
when the side turns out to be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a join side is broadcast. Dimension rows are a few
# hundred bytes once projected, so these keep a broadcast well under 100 MB.
DIMENSION_BROADCAST_ROWS = 200_000
MANIFEST_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    A streaming frame cannot be counted up front; it is returned unchanged.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def row_counts_at_most(frames: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """For several frames at once: True where a frame has at most ``max_rows`` rows.

    One job reads at most ``max_rows + 1`` rows of each frame.
    """
    if not frames:
        return {}
    probes = [df.limit(max_rows + 1).select(F.lit(name).alias("_name")) for name, df in frames.items()]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["_name"]: r["n"] for r in union.groupBy("_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) <= max_rows for name in frames}
