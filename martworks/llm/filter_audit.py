"""Audit a chain of text filters: what each one removes, in every order in which they can run."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.stored import stored
from martworks.session import ensure_checkpoint_dir
from martworks.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
# Bits of a document's state: one for each filter that it fails, then what its labels say, then that it exists.
BITS = {name: 1 << i for i, name in enumerate(FILTERS)}
ANY_FILTER, GOOD, TOXIC, PRESENT = 31, 32, 64, 128


def failed_by_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``bits``: which of the filters A to D the text fails by itself.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C:
    more than 2% of the characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    text = F.col("text")
    measured = docs.select(
        *(c for c in docs.columns if c != "text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.char_length(text).cast("long").alias("_chars"),
        F.char_length(F.regexp_replace(text, "[A-Z]+", "")).cast("long").alias("_others"),
        text.rlike(r"[#$%&*|]").alias("_marked"),
    )
    words = F.size("_words").cast("long")
    failures = {
        "A": words < 200,
        "B": 100 * F.size(F.array_distinct("_words")).cast("long") < 50 * words,
        "C": 100 * (F.col("_chars") - F.col("_others")) > 2 * F.col("_chars"),
        "D": F.col("_marked"),
    }
    bits = sum((F.when(failed, BITS[name]).otherwise(0) for name, failed in failures.items()), F.lit(0))
    return measured.select(*(c for c in docs.columns if c != "text"), bits.alias("bits"))


def later_copies(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of each document whose whole ``text`` also stands under a smaller id.

    Only texts whose hash occurs more than once are compared, and only with
    the first document of each text, so a text in any number of documents
    costs one comparison for each of them.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    repeated = stored(keyed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    copies = keyed.join(repeated, "hash", "left_semi")
    firsts = stored(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))).select(
        F.col("hash").alias("first_hash"), F.col("text").alias("first_text"), "first_id"
    )
    same = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text"))
    return copies.join(firsts, same & (F.col("first_id") < F.col("doc_id")), "left_semi").select("doc_id")


def document_states(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the source, empty if null) and ``bits`` of every document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. Filter E fails what
    ``later_copies`` finds. A null text is empty. Rows with one id, or without
    any, count as one document, which fails what any of them fails; labels of
    unknown documents count for nothing.
    """
    plain = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = failed_by_text(plain).withColumn("bits", F.col("bits").bitwiseOR(PRESENT))
    copies = later_copies(plain).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(BITS["E"]).alias("bits"))
    said = F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    known = labels.select("doc_id", F.lit(None).cast("string").alias("part"), said.alias("bits")).where("bits > 0")
    rows = own.union(copies).union(known)
    states = rows.groupBy("doc_id").agg(F.min("part").alias("part"), F.bit_or("bits").alias("bits"))
    return states.where(F.col("bits") >= PRESENT).select("part", "bits")


def chain_report(states: DataFrame) -> DataFrame:
    """What every filter does at each step of all 120 orders, for each ``part``.

    States are counted first, so at most 128 rows a part go on. What a filter
    removes depends only on which filters ran before it, not on their order:
    the counts are made for these 80 cases and then joined to the orders.
    """
    spark = states.sparkSession
    counts = states.groupBy("part", "bits").agg(F.count("*").alias("n"))
    cases = [(own, before) for own in BITS.values() for before in range(32) if not own & before]
    turns = [factorial(before.bit_count()) * factorial(len(FILTERS) - 1 - before.bit_count()) for _, before in cases]
    case = F.explode(F.array(*(F.struct(F.lit(o).alias("own"), F.lit(b).alias("before"), F.lit(t).alias("turns")) for (o, b), t in zip(cases, turns, strict=True))))
    bits, own, before = F.col("bits"), F.col("own"), F.col("before")
    fails, passed = bits.bitwiseAND(own) != 0, bits.bitwiseAND(before) == 0
    removed = fails & passed
    total = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    measures = {
        "kept": ~fails & passed,
        "removed": removed,
        "redundant": fails & ~passed,
        "unique_fails": bits.bitwiseAND(ANY_FILTER) == own,
        "good_lost": removed & (bits.bitwiseAND(GOOD) != 0),
        "toxic_lost": removed & (bits.bitwiseAND(TOXIC) != 0),
    }
    found = (
        counts.select("part", "bits", "n", case.alias("case"))
        .select("part", "bits", "n", "case.*")
        .groupBy("part", "own", "before", "turns")
        .agg(*(total(rows).alias(name) for name, rows in measures.items()))
    )
    shares = found.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("turns")).alias("shapley"))
    orders = spark.createDataFrame(
        [
            ("".join(order), i + 1, BITS[name], sum(BITS[x] for x in order[:i]))
            for order in permutations(FILTERS)
            for i, name in enumerate(order)
        ],
        "filter_order string, step int, own int, before int",
    )
    return (
        found.join(shares, ["part", "own"])
        .join(F.broadcast(orders), ["own", "before"])
        .select("part", "filter_order", "step", *measures, "shapley")
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over the documents table, with what each filter costs in good and in toxic documents."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, base_dir, "documents")
    return chain_report(document_states(docs, read_table(spark, base_dir, "labels")))
