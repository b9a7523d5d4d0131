"""Cut a corpus into shards that each hold the corpus's own mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.order import bucket_count, unit_hash, with_starts
from martworks.session import ensure_checkpoint_dir
from martworks.sources.tables import read_table


def stratified_shards(
    docs: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 7
) -> DataFrame:
    """Give every row a ``shard`` and its ``slot`` there by proportional stratified interleaving.

    The rows of each stratum are shuffled by a seeded hash and ranked; the rank
    as a fraction of the stratum's size places them on a common line from 0 to
    1. Cutting that line into equal counts gives shards that differ by at most
    one row, each with every stratum in proportion (within a row or so). A
    phase of its own keeps strata of one row from meeting at one place.

    Null strata form a stratum; null keys and repeated rows are rows like any
    other; with more shards than rows some shards stay empty. Columns named
    ``shard`` or ``slot`` are replaced, all others are returned unchanged.
    ``docs`` is read several times, so checkpoint it first where it is costly.
    """
    rows = docs.count()
    buckets = bucket_count(rows)
    held = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c.lower() not in ("shard", "slot"))).alias("row"),
        docs[stratum].alias("stratum"),
        unit_hash(F.lit(seed), docs[key]).alias("at"),
        F.lit(1).cast("long").alias("one"),
    ).withColumn("tie", F.xxhash64("row"))
    ranked = with_starts(held, ["stratum"], "at", ["tie"], {"rank": "one"}, buckets)
    sizes = held.groupBy(F.col("stratum").alias("of_stratum")).agg(F.count("*").alias("stratum_rows"))
    placed = ranked.join(sizes, F.col("stratum").eqNullSafe(F.col("of_stratum"))).select(
        "row",
        "stratum",
        "tie",
        "one",
        ((F.col("rank") + unit_hash(F.lit(seed + 1), "stratum")) / F.col("stratum_rows")).alias("at"),
    )
    lined = with_starts(placed, [], "at", ["stratum", "tie"], {"position": "one"}, buckets)
    shard = F.expr(f"position * {shards} div {max(rows, 1)}")
    return lined.select("row.*", shard.cast("int").alias("shard"), "position").select(
        *(c for c in docs.columns if c.lower() not in ("shard", "slot")),
        "shard",
        F.expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot"),
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal row counts, each with the corpus's mixture of sources."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, base_dir, "documents")
    measured = docs.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    ).checkpoint()
    return stratified_shards(measured, shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
