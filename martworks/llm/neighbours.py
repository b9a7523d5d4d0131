"""Nearest neighbours by inner product: stable projections in a kd-tree, searched until a chi-square test holds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.session import ensure_checkpoint_dir
from martworks.sources.tables import read_table

DIMENSIONS = 6
LEAF = 32
STEP_LEAVES = 8
QUERY_ROWS = 128


def chi_square(x: np.ndarray) -> np.ndarray:
    """The chance that a chi-square variable with ``DIMENSIONS`` (an even number) degrees of freedom is below x."""
    terms = sum((x / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))
    return 1 - np.exp(-x / 2) * terms


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree: halves by the median of the widest side, down to ``LEAF`` rows."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        side = own[:, int(np.argmax(own.max(0) - own.min(0)))]
        order = np.argpartition(side, len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, longest: float, surety: float
) -> list[tuple[int, int, float]]:
    """The ``k`` largest inner products found for each query: query id, vector id, product.

    One more coordinate gives all vectors the length ``longest``, so the
    largest product is the smallest distance d. A projected squared distance
    over d squared is chi-square distributed: once the nearest leaf not yet
    seen is so far that a neighbour nearer than the k-th best would have been
    seen with the chance ``surety``, a query is done.
    """
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    plane = np.random.default_rng(17).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points = np.column_stack([vectors, extra]) @ plane
    leaves = kd_leaves(points)
    low = np.array([points[r].min(0) for r in leaves])
    high = np.array([points[r].max(0) for r in leaves])
    found = []
    for at in range(0, len(queries), QUERY_ROWS):
        q, own = queries[at : at + QUERY_ROWS], query_ids[at : at + QUERY_ROWS]
        place = (q @ plane[:-1])[:, None, :]
        away = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(2)
        order, best = np.argsort(away, 1), np.full((len(q), len(ids)), -np.inf)
        active, seen, step = np.arange(len(q)), 0, STEP_LEAVES
        while len(active) and seen < len(leaves):
            ahead = order[active, seen : seen + step]
            for leaf in np.unique(ahead):
                rows = active[(ahead == leaf).any(1)]
                best[np.ix_(rows, leaves[leaf])] = q[rows] @ vectors[leaves[leaf]].T
            seen, step = seen + step, step * 2
            best[own[:, None] == ids] = -np.inf
            if seen < len(leaves) and len(ids) > k:
                kth = np.partition(best[active], len(ids) - k, 1)[:, len(ids) - k]
                distance = (q[active] ** 2).sum(1) + longest**2 - 2 * kth
                following = away[active, order[active, seen]]
                sure = chi_square(np.where(np.isfinite(distance), following / np.maximum(distance, 1e-12), 0)) >= surety
                active = active[~sure]
        for i in range(len(q)):
            least = np.partition(best[i], len(ids) - k)[len(ids) - k] if len(ids) > k else -np.inf
            rows = np.flatnonzero((best[i] >= least - 1e-9) & np.isfinite(best[i]))
            exact = (vectors[rows] * q[i]).sum(1)  # the same sum for equal vectors, unlike a matrix product
            top = np.lexsort((ids[rows], -exact))[:k]
            found += zip([int(own[i])] * len(top), ids[rows[top]].tolist(), exact[top].tolist(), strict=True)
    return found


def nearest_by_product(
    queries: DataFrame, vectors: DataFrame, k: int = 20, block: int = 8192, query_block: int = 4096, surety: float = 0.97
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames have ``vec_id`` and ``embedding``. Vectors are dealt to blocks
    by a hash of their id; each block has a kd-tree of its own, meets each
    block of queries in a task of its own, and gives its ``k`` best. Ties go to
    the smaller id; a vector is no neighbour of the query with its id. Vectors
    that are null, zero, or hold a null or a number that isn't finite take no
    part; vectors of different lengths never meet.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))

    def usable(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & finite).select("vec_id", F.col("embedding").cast("array<double>"))
        return kept.withColumn("norm", norm).where("norm > 0").withColumn("size", F.size("embedding"))

    known, asked = usable(vectors), usable(queries)
    rows, longest = known.agg(F.count("*"), F.max("norm")).first()
    blocks, query_blocks = max(1, -(-rows // block)), max(1, -(-asked.count() // query_block))
    longest = math.sqrt(longest or 1.0)

    def dealt(df: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(many)).alias(own)
        return df.select("size", "vec_id", "embedding", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), values.reshape(len(table), -1)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (query_ids, q), (ids, v) = matrix(left), matrix(right)
            found = search(q, query_ids, v, ids, k, longest, surety)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    keys = [F.col(c).cast("long") for c in ("size", "query_part", "part")]
    left = dealt(asked, "query_part", query_blocks, "part", blocks).groupBy(*keys)
    right = dealt(known, "part", blocks, "query_part", query_blocks).groupBy(*keys)
    best = left.cogroup(right).applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    ensure_checkpoint_dir(spark)
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_by_product(vectors.where("vec_id % 20 = 0"), vectors)
