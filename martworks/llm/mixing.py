"""Mix sources to target weights: blocks of words drawn through pseudorandom permutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.order import bucket_count, permuted, unit_hash, with_starts
from martworks.session import ensure_checkpoint_dir
from martworks.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_ROW = 4096


def word_count(text: Column | str) -> Column:
    """Runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt by weight, at most ``cap`` times the source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, get the weights in turn. What a capped source
    can't take goes to the others by weight until none is above its cap: all
    others then take the same number of words per weight, the largest level
    met when sources are filled in the order in which they reach their caps.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * cap)
    whole = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    spare = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = weighted.withColumn("level", spare / open_weight)
    return level.withColumn("level", F.max("level").over(whole)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def mixed_pieces(
    docs: DataFrame, targets: DataFrame, block_words: int = 128, shard_blocks: int = 4096, seed: int = 11
) -> DataFrame:
    """Deal the words of ``docs`` into output shards that follow ``targets``; one row per piece of a document.

    ``docs`` has ``source`` and ``words`` (a document's length). The words of
    each source, documents in seeded order, are packed end to end into blocks
    of ``block_words``. Each source gets as many slots as its target holds
    blocks; a permutation of all slots deals them to shards of
    ``shard_blocks``, so a shard's counts per source are a multinomial draw
    given those totals. A source's slots map to its blocks through a
    permutation for each pass over the source: no block is taken a second time
    before all were taken once.

    Returns ``row`` (the document), ``source``, ``document`` (its place in the
    source), ``first_word``, ``words`` and ``shard``, ``place``, which are
    null for a piece that the mix leaves out. A document without words has one
    piece of 0 words. Null sources are a source; repeated rows stay apart.
    """
    rows = docs.count()
    held = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        docs["source"].alias("source"),
        docs["words"].cast("long").alias("words"),
        F.lit(1).cast("long").alias("one"),
    ).withColumn("tie", F.xxhash64("row"))
    shuffled = held.withColumn("at", unit_hash(F.lit(seed), "tie"))
    laid = with_starts(
        shuffled, ["source"], "at", ["tie"], {"start": "words", "document": "one"}, bucket_count(rows)
    )
    last = F.greatest("start", F.col("start") + F.col("words") - 1)
    cut = laid.withColumn(
        "block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.floor(last / block_words)))
    )
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("words"), (F.col("block") + 1) * block_words)
    pieces = cut.select(
        "row", "source", "document", "block", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words")
    )

    slots_before = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .withColumn("slots_before", F.coalesce(F.sum("slots").over(slots_before), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .where("slots > 0")
    )
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {SLOTS_PER_ROW}"))))
    slot = F.explode(
        F.sequence(F.col("run") * SLOTS_PER_ROW, F.least("slots", (F.col("run") + 1) * SLOTS_PER_ROW) - 1)
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "source", "run").withColumn("slot", slot)
    passes = F.xxhash64(F.lit(seed), "source", F.expr("slot div blocks"))
    dealt = slots.select(
        F.col("source").alias("from_source"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), passes).alias("from_block"),
        permuted(F.col("slots_before") + F.col("slot"), F.col("all_slots"), F.lit(seed)).alias("deal"),
    )
    # The slots grow with the corpus though the plan they come from is small: never a broadcast.
    taken = pieces.hint("merge").join(
        dealt, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("from_block")), "left"
    )
    return taken.select(
        "row",
        "source",
        "document",
        "first_word",
        "words",
        F.expr(f"deal div {shard_blocks}").alias("shard"),
        (F.col("deal") % shard_blocks).alias("place"),
    )


def mixed_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a row for each time, with the text of the blocks taken then.

    ``docs`` has ``source`` and ``text``. Where all of a document's blocks are
    taken the text is whole. A document whose every block is left out goes; one
    without words stays as it is.
    """
    held = docs.withColumn("_id", F.xxhash64(*docs.columns)).withColumn("_words", word_count("text"))
    slim = held.where("_words > 0").select("_id", "source", F.col("_words").alias("words")).checkpoint()
    again = Window.partitionBy("source", "document", "first_word").orderBy("shard", "place")
    taken = mixed_pieces(slim, targets).where("shard is not null").withColumn("time", F.row_number().over(again))
    copies = taken.groupBy("source", "document", "time").agg(
        F.first("row._id").alias("_id"), F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("parts")
    )
    blank = r"[\x20\x09-\x0D]"
    words = F.regexp_extract_all("text", F.lit(f"{blank}*{WORD}(?:{blank}+$)?"), F.lit(0))
    picked = F.flatten(F.transform("parts", lambda p: F.slice("_split", p["first_word"] + 1, p["words"])))
    whole = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]) == F.col("_words")
    texts = held.where("_words > 0").dropDuplicates(["_id"])
    mixed = texts.join(copies.select("_id", "parts"), "_id").withColumn("_split", F.when(~whole, words))
    mixed = mixed.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(picked, "")))
    return mixed.select(*docs.columns).union(held.where("_words = 0").select(*docs.columns))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The mix holds one and a half times all words; sources weigh 5, 2 and 1 in
    turn and are repeated at most twice.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, base_dir, "documents")
    measured = docs.select("doc_id", "source", word_count("text").alias("words")).checkpoint()
    sizes = measured.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights=[5, 2, 1], share=1.5, cap=2).checkpoint()
    taken = (
        mixed_pieces(measured, targets)
        .groupBy("source", "document")
        .agg(
            F.first("row").alias("row"),
            F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), F.col("words"))), F.lit(0)).alias("taken"),
        )
    )
    of = targets.withColumnRenamed("source", "of_source")
    return taken.join(of, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row.doc_id", F.col("row.words").alias("size"), "source_size", "target", "taken", "source"
    )
