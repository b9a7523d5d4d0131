"""Score texts for quality with a factorisation machine over hashed words and the structure of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from martworks.llm.words import Words, mixed, packed_lists, per_text, text_bytes, with_text_columns, words_of
from martworks.sources.tables import read_table

WORD_SLOTS = 1 << 16
# Each measure of a text's structure falls into one of these many levels; every level has a slot after those of the words.
LEVELS = 16
RANK = 4
GOOD_FROM = 0.5


@dataclass
class Machine:
    """A weight and ``RANK`` factors for each slot, and the bias."""

    weights: np.ndarray
    factors: np.ndarray
    bias: float


def byte_kinds() -> np.ndarray:
    """For each byte value, which kinds of character it counts for: capitals, digits, line ends, blanks, marks, other signs."""
    byte = np.arange(256)
    blank = (byte == 32) | (byte >= 9) & (byte <= 13)
    letter = (byte >= 65) & (byte <= 90) | (byte >= 97) & (byte <= 122) | (byte >= 128)
    digit = (byte >= 48) & (byte <= 57)
    stop = np.isin(byte, list(b".,;:'\"-()"))
    kinds = [(byte >= 65) & (byte <= 90), digit, byte == 10, blank, stop, ~(blank | letter | digit | stop)]
    return np.array(kinds)


KINDS = byte_kinds()
MEASURES = len(KINDS) + 4


def structure(texts: pa.Array, words: Words, metadata: list[np.ndarray]) -> np.ndarray:
    """The level of each measure of each text: shares of kinds of characters, word lengths, repetition and size."""
    data, edges = text_bytes(texts)
    size = np.maximum(np.diff(edges), 1)
    shares = [per_text(edges, kind[data].astype(np.int64), np.add, 0) / size for kind in KINDS]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    n = np.maximum(words.counts, 1)

    def distinct(hashes: np.ndarray) -> np.ndarray:
        once = np.unique(text << np.uint64(40) | hashes >> np.uint64(24))
        return np.bincount((once >> np.uint64(40)).astype(np.int64), minlength=len(texts)) / n

    following = np.append(words.hashes[1:], np.uint64(0)) if len(words.hashes) else words.hashes
    letters = np.bincount(text.astype(np.int64), words.end - words.begin, len(texts)) / n
    # Shares of characters matter most near 0, so their levels are finer there.
    levels = [np.sqrt(s) * LEVELS for s in shares]
    levels += [distinct(words.hashes) * LEVELS, distinct(mixed(words.hashes * np.uint64(3) + following)) * LEVELS, letters, np.log2(n)]
    levels += [np.log2(1 + np.maximum(m, 0)) for m in metadata]
    return np.clip(np.stack(levels, 1), 0, LEVELS - 1).astype(np.int64)


def text_slots(texts: pa.Array, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text, and their bounds."""
    words = words_of(texts)
    at = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    levels = structure(texts, words, metadata)
    slots = (WORD_SLOTS + np.arange(levels.shape[1]) * LEVELS + levels).astype(np.uint64)
    own = np.arange(len(texts), dtype=np.uint64)[:, None] << np.uint64(32) | slots
    every = np.unique(np.append(at << np.uint64(32) | words.hashes & np.uint64(WORD_SLOTS - 1), own.ravel()))
    return every.astype(np.uint32), np.searchsorted(every, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def values(slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The value of each slot: 1 for a level; the words of a text together have the length 1."""
    word = slots < WORD_SLOTS
    many = np.maximum(per_text(bounds, word.astype(np.int64), np.add, 0), 1)
    return np.where(word, 1 / np.sqrt(np.repeat(many, np.diff(bounds))), 1.0)


def margins(machine: Machine, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log odds of each text, in time linear in its slots.

    The sum over all pairs of slots is half the difference between the square
    of the sum and the sum of the squares, for each factor.
    """
    x = values(slots, bounds)
    v = machine.factors[slots] * x[:, None]
    pairs = per_text(bounds, v, np.add, 0.0) ** 2 - per_text(bounds, v**2, np.add, 0.0)
    return machine.bias + per_text(bounds, machine.weights[slots] * x, np.add, 0.0) + pairs.sum(1) / 2


def learn(
    rows: list[tuple[np.ndarray, int]], slots: int, passes: int = 5, rate: float = 0.1, shrink: float = 1e-5, bad_weight: float = 3.0
) -> Machine:
    """Fit by stochastic gradients of the logistic loss, with a rate for each coordinate (AdaGrad).

    Each row has its distinct slots and its label. A row of label 0, the rarer
    kind, counts ``bad_weight`` times.
    """
    rng = np.random.default_rng(3)
    w, v = np.zeros(slots), rng.normal(0, 0.05, (slots, RANK))
    seen_w, seen_v, bias, seen_bias = np.full(slots, 1e-2), np.full((slots, RANK), 1e-2), 0.0, 1e-2
    for _ in range(passes):
        for own, label in rows:
            x = values(own, np.array([0, len(own)]))
            scaled = v[own] * x[:, None]
            total = scaled.sum(0)
            margin = bias + w[own] @ x + ((total**2).sum() - (scaled**2).sum()) / 2
            g = (1 / (1 + np.exp(-np.clip(margin, -35, 35))) - label) * (1.0 if label else bad_weight)
            step = g * x + shrink * w[own]
            seen_w[own] += step**2
            w[own] -= rate * step / np.sqrt(seen_w[own])
            steps = g * x[:, None] * (total - scaled) + shrink * v[own]
            seen_v[own] += steps**2
            v[own] -= rate * steps / np.sqrt(seen_v[own])
            seen_bias += g * g
            bias -= rate * g / seen_bias**0.5
    return Machine(w.astype(np.float32), v.astype(np.float32), float(bias))


def _numbers(column: pa.Array) -> np.ndarray:
    return np.nan_to_num(column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False))


def _with_metadata(docs: DataFrame, metadata: list[str]) -> tuple[DataFrame, list[str]]:
    """The documents with copies of the metadata columns, and the names of these: ones that no column has."""
    name = "_about"
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    copies = {f"{name}{i}": F.col(c).cast("double").cast("string") for i, c in enumerate(metadata)}
    return docs.withColumns(copies), list(copies)


def fit_quality(
    docs: DataFrame, labels: DataFrame, metadata: list[str] | None = None, max_rows: int = 12_000, seed: int = 6
) -> Machine:
    """Learn from labelled documents (``doc_id``, ``text``; ``doc_id``, ``quality``).

    ``metadata`` names numeric columns of the documents that count too, by
    their magnitude. At most ``max_rows`` labelled rows are used, drawn by a
    seeded hash of their id, so one task can learn from them in order. Rows
    without a label teach nothing. Without any usable row the score depends on
    nothing but chance starting factors and stays near 0.5.
    """
    metadata = metadata or []
    picked = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64(F.lit(seed), "doc_id").alias("turn"))
        .orderBy("turn", "quality")
        .limit(max_rows)
    )
    rows, about = _with_metadata(docs.select("doc_id", "text", *metadata), metadata)

    def make(texts: pa.Array, *numbers: pa.Array) -> list[pa.Array]:
        slots, bounds = text_slots(texts, [_numbers(c) for c in numbers])
        return [packed_lists(bounds, slots)]

    labelled = rows.join(F.broadcast(picked), "doc_id").select("turn", "quality", "text", *about)
    sparse = with_text_columns(labelled, ["text", *about], {"slots": BinaryType()}, make)
    slots = WORD_SLOTS + (MEASURES + len(metadata)) * LEVELS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for b in batches:
            seen += zip(b["turn"].to_pylist(), b["slots"].to_pylist(), b["quality"].to_pylist(), strict=True)
        seen.sort()
        made = learn([(np.frombuffer(s, np.uint32), label) for _, s, label in seen], slots)
        yield pa.RecordBatch.from_pydict(
            {"weights": [made.weights.tobytes()], "factors": [made.factors.tobytes()], "bias": [made.bias]}
        )

    made = sparse.repartition(1).mapInArrow(run, "weights binary, factors binary, bias double").first()
    factors = np.frombuffer(made["factors"], np.float32).reshape(-1, RANK)
    return Machine(np.frombuffer(made["weights"], np.float32), factors, made["bias"])


def score_quality(docs: DataFrame, machine: Machine, metadata: list[str] | None = None) -> DataFrame:
    """Replace ``text`` by its ``score`` from 0 to 1: how likely it is good.

    ``metadata`` must be the same as for ``fit_quality``; a null there counts
    as 0. Null and empty texts are scored by their structure alone. All other
    columns stay as they are.
    """
    metadata = metadata or []
    rows, about = _with_metadata(docs, metadata)
    known = docs.sparkSession.sparkContext.broadcast(machine)

    def make(texts: pa.Array, *numbers: pa.Array) -> list[pa.Array]:
        slots, bounds = text_slots(texts, [_numbers(c) for c in numbers])
        return [pa.array(1 / (1 + np.exp(-np.clip(margins(known.value, slots, bounds), -35, 35))))]

    return with_text_columns(rows, ["text", *about], {"score": DoubleType()}, make)


def is_held_out(doc_id: Column | str) -> Column:
    """A third of all documents, by id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; the machine never sees the labels of the third that is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out("doc_id"))
    scored = score_quality(docs, fit_quality(docs, labels, ["n_chars"]), ["n_chars"])
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
