"""Fingerprint texts with SimHash and find fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martworks.llm.words import Words, mixed, per_text, with_text_columns, words_of

BITS = 64
# Four bits as four counters of 16 bits in one integer; a counter holds RUN terms of the greatest weight.
LANES = np.array([sum((x >> i & 1) << 16 * i for i in range(4)) for x in range(16)], np.uint64)
RUN = 2048


def simhash(words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each text: every pair of neighbouring words votes on the sign of each bit.

    A pair weighs as much as its words are long (up to 15 bytes each): long
    words say more about a text than short common ones. The last word pairs
    with the text's end. A text without words has the fingerprint 0.
    """
    h = words.hashes
    following = np.append(h[1:], np.uint64(0)) if len(h) else h
    following[words.bounds[1:][words.counts > 0] - 1] = 0
    terms = mixed(h * np.uint64(3) + following)
    size = np.minimum(words.end - words.begin, 15).astype(np.uint64)
    weight = size + np.where(following > 0, np.append(size[1:], np.uint64(0)) if len(h) else size, np.uint64(0))
    runs = -(-words.counts // RUN)
    run_bounds = np.append(0, np.cumsum(runs))
    starts = np.repeat(words.bounds[:-1], runs) + RUN * (np.arange(run_bounds[-1]) - np.repeat(run_bounds[:-1], runs))
    votes = np.zeros((len(starts), BITS), np.int64)
    for i in range(0, BITS, 4):
        if len(starts):
            lanes = LANES[(terms >> np.uint64(i)) & np.uint64(15)] * weight
            votes[:, i : i + 4] = np.add.reduceat(lanes, starts).view(np.uint16).reshape(-1, 4)
    most = per_text(words.bounds, weight.astype(np.int64), np.add, 0)
    wins = per_text(run_bounds, votes, np.add, 0) * 2 > most[:, None]
    return np.packbits(wins, axis=1, bitorder="little").view(np.uint64).ravel()


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints (long); ``texts`` maps each new column to its text column.

    Case and punctuation don't count. Null and empty texts have the
    fingerprint 0; equal texts have equal fingerprints. All other columns stay
    as they are.
    """

    def make(*columns: pa.Array) -> list[pa.Array]:
        return [pa.array(simhash(words_of(c)).view(np.int64)) for c in columns]

    return with_text_columns(docs, list(texts.values()), {c: LongType() for c in texts}, make)


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / float(BITS)


def within_radius(probes: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """For every probe, all known fingerprints that differ from it in at most ``radius`` bits.

    Both frames have a ``fingerprint``; equal ones are taken once, nulls not
    at all. The 64 bits are cut into ``blocks``; at most ``radius`` of them
    can differ, so the pair agrees on all others. For each choice of those a
    permuted table has these blocks as its key; a pair is found in the first
    table in which it agrees and is then checked bit by bit. Returns
    ``fingerprint``, ``near`` and ``distance``, itself with distance 0
    included.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be less than the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    choices = [sum(m) - ((sum(m) >> 63) << 64) for m in combinations(masks, blocks - radius)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.col(name).bitwiseAND(F.lit(m)) for m in choices))
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.posexplode(keys).alias("table", "key"))

    bits = F.col("fingerprint").bitwiseXOR(F.col("near"))
    earlier = [F.when(bits.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(choices)]
    return (
        tables(probes, "fingerprint")
        .join(tables(known, "near"), ["table", "key"])
        .where((F.bit_count(bits) <= radius) & (F.col("table") == F.coalesce(*earlier)))
        .select("fingerprint", "near", F.bit_count(bits).alias("distance"))
    )
