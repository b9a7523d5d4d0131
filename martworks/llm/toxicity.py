"""Score texts for toxicity with a sparse linear model over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from martworks.llm.words import BYTE_CODE, Words, mixed, packed_lists, text_bytes, with_text_columns, words_of
from martworks.sources.tables import read_table

SLOT_BITS = 20
STEM_BYTES = 4
TOXIC_FROM = 0.7


@dataclass
class Model:
    """The slots with a weight, in order, their weights, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def stems(texts: pa.Array, words: Words) -> np.ndarray:
    """A hash of each word's first ``STEM_BYTES`` bytes, which inflected forms and compounds share."""
    data, _ = text_bytes(texts)
    out = np.zeros(len(words.hashes), np.uint64)
    for i in range(STEM_BYTES):
        at = words.begin + i
        code = BYTE_CODE[data[np.minimum(at, len(data) - 1)]] if len(out) else out
        out = out * np.uint64(0x100000001B3) + np.where(at < words.end, code, np.uint64(0))
    return mixed(out)


def patterns(texts: pa.Array, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of stems, single words, neighbours, and words with one word between; and the word where each begins."""
    h = words.hashes
    yield (stems(texts, words) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32), np.arange(len(h))
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(h))
    for gap in range(3):
        at = np.flatnonzero(left > gap)
        code = h[at] if gap == 0 else h[at] * np.uint64(2 * gap + 1) + (h[at + gap] >> np.uint64(1))
        yield (mixed(code) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32), at


def text_slots(texts: pa.Array) -> list[pa.Array]:
    """The distinct slots of each text."""
    words = words_of(texts)
    pairs = [np.zeros(0, np.uint64)]
    for slots, at in patterns(texts, words):
        text = np.searchsorted(words.bounds, at, "right") - 1
        pairs.append(text.astype(np.uint64) << np.uint64(32) | slots)
    every = np.unique(np.concatenate(pairs))
    bounds = np.searchsorted(every, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return [packed_lists(bounds, every.astype(np.uint32))]


def learn(
    rows: list[tuple[np.ndarray, int]],
    passes: int = 4,
    rate: float = 2.0,
    smooth: float = 1.0,
    l1: float = 20.0,
    toxic_weight: float = 8.0,
) -> Model:
    """FTRL-proximal logistic regression: a rate for each coordinate, and L1 that keeps most weights at 0.

    Each row has its distinct slots and its label. A toxic row, the rarer kind,
    counts ``toxic_weight`` times. The bias has no L1.
    """
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias_z = bias_n = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate))

    for _ in range(passes):
        for slots, label in rows:
            w = weights(z[slots], n[slots])
            bias = -bias_z * rate / (smooth + bias_n**0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            g *= toxic_weight if label else 1.0
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / rate * w
            n[slots] += g * g
            bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / rate * bias
            bias_n += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return Model(used.astype(np.uint32), weights(z[used], n[used]), float(-bias_z * rate / (smooth + bias_n**0.5)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, seed: int = 5) -> Model:
    """Learn from labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    At most ``max_rows`` labelled rows are used, drawn by a seeded hash of
    their id, so one task can learn from them in order; their number bounds
    what it holds. Rows without a label teach nothing. Without any usable row
    the model gives every text the score 0.5.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), order.alias("turn"))
        .orderBy("turn", "toxic")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("turn", "toxic", "text")
    sparse = with_text_columns(rows, "text", {"slots": BinaryType()}, lambda texts: text_slots(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for b in batches:
            seen += zip(
                b["turn"].to_pylist(), b["slots"].to_pylist(), b["toxic"].to_pylist(), strict=True
            )
        seen.sort()
        model = learn([(np.frombuffer(s, np.uint32), label) for _, s, label in seen])
        yield pa.RecordBatch.from_pydict(
            {"slots": [model.slots.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]}
        )

    made = sparse.repartition(1).mapInArrow(run, "slots binary, weights binary, bias double").first()
    return Model(np.frombuffer(made["slots"], np.uint32), np.frombuffer(made["weights"]), made["bias"])


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by its ``score`` from 0 to 1: how likely it is toxic.

    A pattern counts once however often it stands in a text, so length alone
    moves no score. Null and empty texts get the score of the bias alone. All
    other columns stay as they are.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts: pa.Array) -> list[pa.Array]:
        known, words, hits = weights.value, words_of(texts), [np.zeros(0, np.uint64)]
        has = np.zeros(1 << SLOT_BITS, bool)
        has[known.slots] = True
        for slots, at in patterns(texts, words):
            kept = np.flatnonzero(has[slots])
            text = np.searchsorted(words.bounds, at[kept], "right") - 1
            hits.append(text.astype(np.uint64) << np.uint64(32) | slots[kept])
        once = np.unique(np.concatenate(hits))
        weight = known.weights[np.searchsorted(known.slots, once.astype(np.uint32))] if len(once) else np.zeros(0)
        total = np.bincount((once >> np.uint64(32)).astype(np.int64), weight, len(texts)) + known.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

    return with_text_columns(docs, text, {"score": DoubleType()}, make)


def is_held_out(doc_id: Column | str) -> Column:
    """A third of all documents, by id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; the model never sees the labels of the third that is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
