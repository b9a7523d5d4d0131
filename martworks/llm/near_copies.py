"""Find documents that say nearly the same: weighted MinHash over TF-IDF shingles, then a weighted Jaccard test."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from martworks.llm.classes import linked_classes
from martworks.llm.stored import stored
from martworks.llm.words import mixed, packed_lists, shingles, with_text_columns, words_of
from martworks.session import ensure_checkpoint_dir, new_work_dir
from martworks.sources.tables import read_table

SLOT_BITS = 18
BANDS, BAND_SAMPLES = 7, 3
STEP = 1 << 15
VARIATES = 4096
HUBS = 4
RARE = 1.05


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: bounds per text, hashes, and how often each stands there."""
    hashes, bounds = shingles(words_of(texts))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(first)
    return np.searchsorted(at, bounds), hashes[at], np.diff(np.append(at, len(hashes)))


def slot(hashes: np.ndarray) -> np.ndarray:
    """The counter of a shingle in the table of document frequencies."""
    return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def inverse_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of a shingle for every counter: from 1 if all documents have it to ``RARE`` if one has it.

    In between, it grows with ln(documents / documents with the shingle). The
    copies of a text count as documents too, so in a wide range many copies
    would make their common wording light and the few words that differ heavy.
    With this one, a pair with a plain Jaccard similarity of 0.81 always has a
    weighted one of 0.8.

    Document frequencies of all documents are summed in 2 ** 18 counters, so
    the table has one size for every corpus. Rare shingles share a counter and
    get about the same weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for b in batches:
            for i in range(0, len(b), 1024):
                seen += np.bincount(slot(terms(b.column(0).slice(i, 1024))[1]), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["slot", "n"])

    sums = docs.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.ones(1 << SLOT_BITS)
    found[sums["slot"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    total = max(docs.count(), 2)
    return (1 + (RARE - 1) * np.log(np.maximum(total / found, 1)) / np.log(total)).astype(np.float32)


def variates(seed: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each sample: r and ln c with Gamma(2, 1), uniform b, for each value of a 12-bit hash; and the hash's factor."""
    rng, shape = np.random.default_rng(seed), (BANDS * BAND_SAMPLES, VARIATES)
    r, c, b = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape), rng.random(shape)
    factors = rng.integers(1 << 30, 1 << 31, shape[0]).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    return r.astype(np.float32), np.log(c).astype(np.float32), b.astype(np.float32), factors


def band_keys(bounds: np.ndarray, hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Keys of each text with terms: two texts share a key where all samples of a band agree.

    Improved consistent weighted sampling: a shingle of weight w gets
    t = floor(ln w / r + b) and the value ln c - r (t - b) - r; the shingle with
    the smallest value is the sample, together with its t. Two texts get the
    same sample with a probability equal to their weighted Jaccard similarity.
    """
    r, log_c, b, factors = variates()
    bounds = bounds[np.append(True, np.diff(bounds) > 0)]
    keys = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    at = 0
    while at < len(keys):  # a few texts at a time, so that all arrays stay in the processor's cache
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + STEP, "right")) - 1)
        low, high = bounds[at], bounds[stop]
        h, starts, sizes = hashes[low:high], bounds[at:stop] - low, np.diff(bounds[at : stop + 1])
        code = (h >> np.uint64(32)).astype(np.uint32)
        log_weight = np.log(counts[low:high] * idf[slot(h)]).astype(np.float32)
        for k in range(len(factors)):
            i = (code * factors[k]) >> np.uint32(20)
            rk, bk = r[k].take(i), b[k].take(i)
            t = np.floor(log_weight / rk + bk)
            value = log_c[k].take(i) - rk * (t - bk + 1)
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
            pick = least[np.searchsorted(least, starts)]
            sample = h[pick] ^ mixed(t[pick].astype(np.int64).view(np.uint64))
            keys[at:stop, k // BAND_SAMPLES] = mixed(keys[at:stop, k // BAND_SAMPLES] + sample)
        at = stop
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def weighted_sets(bounds: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's shingles as 32-bit values; one that stands there n times gives n values.

    The low bits are the shingle's counter, so its weight can be looked up.
    """
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    every = np.repeat(hashes, counts)
    high = mixed(every + turn.astype(np.uint64)) >> np.uint64(32 + SLOT_BITS) << np.uint64(SLOT_BITS)
    values = (high | every & np.uint64((1 << SLOT_BITS) - 1)).astype(np.uint32)
    return packed_lists(np.append(0, np.cumsum(counts))[bounds], values)


def keys_and_sets(texts: pa.Array, idf: np.ndarray) -> list[pa.Array]:
    """The band keys (none without words), the weighted set and the mean weight of each text's shingles."""
    found = terms(texts)
    keys = np.zeros(0, np.int64) if not len(found[1]) else band_keys(*found, idf).ravel()
    offsets = np.append(0, np.cumsum((np.diff(found[0]) > 0) * BANDS))
    weights = np.append(0, np.cumsum(idf[slot(found[1])], dtype=np.float64))[found[0]]
    mean = np.diff(weights) / np.maximum(np.diff(found[0]), 1)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys)), weighted_sets(*found), pa.array(mean)]


def rare_values(sets: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The rarest values of each set, enough to find all similar sets: ``value``, ``node``, ``class``, ``size``, ``rest``, ``short``.

    Two sets with a weighted Jaccard similarity of ``least`` have so much in
    common that, with the values of both in one order, the first common one
    comes before the last ``least`` of the heavier set and before the last
    2 ``least`` / (1 + ``least``) of the lighter one. ``short`` marks the values
    before the latter, ``rest`` is the weight from the value on. In the order of
    rarity, few other sets have these values.
    """
    weight = sets.sparkSession.sparkContext.broadcast(idf)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint32((1 << SLOT_BITS) - 1)
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.slice(i, 1024)
                values, sizes, rests, short = [], [], [], []
                for x in part["set"]:
                    x = np.unique(np.frombuffer(x.as_buffer(), np.uint32))
                    w = weight.value[x & low].astype(np.float64)
                    order = np.lexsort((x, -w))
                    rest = w.sum() - np.append(0, np.cumsum(w[order])[:-1])  # the weight from each value on
                    taken = rest >= (least - 1e-6) * w.sum()
                    values.append(x[order][taken].astype(np.int64))
                    short.append(rest[taken] >= (2 * least / (1 + least) - 1e-6) * w.sum())
                    sizes.append(w.sum())
                    rests.append(rest[taken])
                counts = [len(v) for v in values]
                rows = part.select(["node", "class"]).take(pa.array(np.repeat(np.arange(len(part)), counts)))
                made = [np.concatenate(values), np.repeat(sizes, counts), np.concatenate(rests), np.concatenate(short)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, made)], names=["node", "class", "value", "size", "rest", "short"]
                )

    return sets.select("node", "class", "set").mapInArrow(pick, "node binary, class binary, value long, size double, rest double, short boolean")


def pairs_with_rare_values(sets: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """All pairs of sets of different classes that can have a similarity of ``least``, and some more."""
    values = stored(rare_values(sets, idf, least))
    shared = values.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    values = stored(values.join(shared.select("value"), "value"))
    lighter = values.where("short").select("value", *(F.col(c).alias(f"{c}_b") for c in ("node", "class", "size", "rest")))
    # At the first common value, both must have enough left for all that similar sets have in common.
    enough = (F.col("size") + F.col("size_b")) * (least / (1 + least) - 1e-6)
    fits = (F.col("size_b") <= F.col("size") * (1 + 1e-6)) & (F.least("rest", "rest_b") >= enough)
    return class_pairs(values.join(lighter, "value").where(fits), "node_b", "class_b")


def class_pairs(met: DataFrame, node: str, class_: str) -> DataFrame:
    """Each pair of texts of different classes once (``a``, ``b``), with their ``classes``."""
    return (
        met.where(F.col("class") != F.col(class_))
        .select(
            F.least("node", node).alias("a"),
            F.greatest("node", node).alias("b"),
            F.struct(F.least("class", class_).alias("a"), F.greatest("class", class_).alias("b")).alias("classes"),
        )
        .dropDuplicates(["a", "b"])
    )


def similar(pairs: DataFrame, sets: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets (``node``, ``set``) have a weighted Jaccard similarity of ``least``."""
    weight = pairs.sparkSession.sparkContext.broadcast(idf)
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, low = weight.value, np.uint32((1 << SLOT_BITS) - 1)
        for batch in batches:
            found = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                every = np.concatenate((x, y))
                every.sort()
                shared = w[every[1:][every[1:] == every[:-1]] & low].sum()
                found.append(float(shared / max(w[x & low].sum() + w[y & low].sum() - shared, 1e-9)))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    kind = f"a {pairs.schema['a'].dataType.simpleString()}, b {pairs.schema['b'].dataType.simpleString()}"
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(test, f"{kind}, similarity double").where(F.col("similarity") >= least)


def links_between(pairs: DataFrame, sets: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The classes (``a``, ``b``) that a pair of similar texts links."""
    return similar(pairs.select("a", "b"), sets, idf, least).join(pairs, ["a", "b"]).select("classes.*").distinct()


def near_copy_classes(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """Replace the text by ``class``: equal for documents whose texts are equal or nearly so, directly or in a chain.

    Equal texts are one item from the start. Items that share a band of
    weighted MinHash samples form a group; in each round a group's members are
    compared with a few of them, its hubs, unless they are in a hub's class
    already. Hubs are the texts with the fewest words of their own, as the
    original of many copies is. A hub then leaves the group, as it has met
    everyone there, and a group whose members are all in one class is done.
    Rounds join large groups of copies at a few comparisons a member, and go on
    while at least one comparison in ten joins two classes. Whatever is left in
    groups of several classes is then compared wherever two texts share rare
    shingles, which all pairs similar enough do, so no such pair is missed.

    Null counts as the empty text. Texts without words have no shingles, so
    only equal ones share a class; texts of fewer than five words are one
    shingle. Repeated rows share a class; all other columns stay as they are.
    """
    idf = inverse_frequencies(docs, text)
    weight = docs.sparkSession.sparkContext.broadcast(idf)
    node = F.unhex(F.md5(F.coalesce(docs[text], F.lit("")).cast("binary")))
    texts = docs.select(node.alias("node"), docs[text].alias("text"))
    made = {"keys": ArrayType(LongType()), "set": BinaryType(), "mean": DoubleType()}
    folder = new_work_dir(docs.sparkSession, "near-copies")
    with_text_columns(texts, "text", made, lambda t: keys_and_sets(t, weight.value)).write.option(
        "compression", "none"
    ).parquet(folder)
    keyed = docs.sparkSession.read.parquet(folder)
    members = keyed.select("node", "mean", F.explode("keys").alias("key")).dropDuplicates(["node", "key"])
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "key").select("key", "node", "mean", F.col("node").alias("class")))
    sets = stored(keyed.select("node", "set").join(members.select("node").distinct(), "node").dropDuplicates(["node"]))
    open_groups, every, turn = members, [], 0
    while True:
        # The first round joins most copies with one hub a group; later ones take several hubs.
        slot_of = F.pmod(F.xxhash64("node"), F.lit(HUBS if turn else 1))
        mixed_groups = open_groups.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
        hubs = (
            open_groups.groupBy("key", slot_of.alias("slot"))
            .agg(F.min(F.struct("mean", "node", "class")).alias("hub"))
            .join(mixed_groups.where("low != high"), "key")
            .groupBy("key")
            .agg(F.collect_list(F.struct("hub.node", "hub.class")).alias("hubs"))
        )
        met = stored(open_groups.join(hubs, "key"))
        pairs = stored(class_pairs(met.select("node", "class", F.explode("hubs").alias("hub")), "hub.node", "hub.class"))
        links = stored(links_between(pairs, sets, idf, least))
        every.append(links)
        merged = linked_classes(links).select(F.col("item").alias("class"), F.col("class").alias("merged"))
        rest = met.where(~F.array_contains(F.col("hubs.node"), F.col("node"))).select("key", "node", "mean", "class")
        open_groups = stored(rest.join(merged, "class", "left").select("key", "node", "mean", F.coalesce("merged", "class").alias("class")))
        turn += 1
        if links.count() * 10 < pairs.count() or links.isEmpty():
            break
    mixed_groups = open_groups.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    rest = open_groups.join(mixed_groups.select("key"), "key").select("node", "class").distinct()
    pairs = stored(pairs_with_rare_values(sets.join(rest, "node"), idf, least))
    every.append(stored(links_between(pairs, sets, idf, least)))
    # Classes are named by texts, so the links between classes link all texts.
    named = linked_classes(reduce(DataFrame.union, every)).select(F.col("item").alias("_item"), F.col("class").alias("_class"))
    rows = docs.select(*(c for c in docs.columns if c not in (text, "class")), node.alias("class"))
    return rows.join(named, F.col("class") == F.col("_item"), "left").select(
        *(c for c in rows.columns if c != "class"), F.coalesce("_class", "class").alias("class")
    )


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document: its class of near copies, named by the smallest id in it, and the class's size."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    classed = near_copy_classes(docs).checkpoint()
    sizes = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(sizes, "class").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )
