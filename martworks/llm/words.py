"""Hash the words of whole Arrow columns of texts at once.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
Everything works on the UTF-8 bytes, in slices, so memory doesn't grow with a
text's length beyond the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 16
BATCH_BYTES = 1 << 20
SHINGLE = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    folded = np.where(upper, byte + 32, byte)
    inside = (byte >= 48) & (byte <= 57) | upper | (byte >= 97) & (byte <= 122) | (byte >= 128)
    codes = np.where(inside, mixed(folded.astype(np.uint64)), np.uint64(0))
    return inside, codes, mixed(np.arange(4096, dtype=np.uint64) + np.uint64(1000)) | np.uint64(1)


IS_WORD, BYTE_CODE, PLACE_CODE = _tables()


@dataclass
class Words:
    """Words of several texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (null: empty)."""
    plain = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = plain.buffers()
    bounds = np.frombuffer(offsets, np.int64)[plain.offset : plain.offset + len(plain) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array) -> Words:
    """Hash each word of each text."""
    data, edges = text_bytes(texts)
    hashes, begins, ends, at = [], [], [], 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        if stop < len(data):  # cut between words; a longer run of word bytes stays whole
            gaps = np.flatnonzero(~IS_WORD[data[at:stop]])
            while not len(gaps) and stop < len(data):
                ahead = min(stop + SLICE_BYTES, len(data))
                gaps = np.flatnonzero(~IS_WORD[data[stop:ahead]]) + (stop - at)
                stop = ahead
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
        part = data[at:stop]
        inside = IS_WORD[part]
        inner = edges[np.searchsorted(edges, at) : np.searchsorted(edges, stop)] - at
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[inner] = inside[inner]
        starts = np.flatnonzero(first)
        if len(starts):
            last = inside.copy()
            last[:-1] &= ~inside[1:] | first[1:]
            spans = np.diff(np.append(starts, len(part)))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, spans)
            codes = BYTE_CODE[part[starts[0] :]] * PLACE_CODE[place & 4095]
            hashes.append(mixed(np.add.reduceat(codes, starts - starts[0])))
            begins.append(starts + at)
            ends.append(np.flatnonzero(last) + at + 1)
        at = stop
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (begins, np.int64), (ends, np.int64))]
    return Words(joined[0], np.searchsorted(joined[1], edges), joined[1], joined[2])


def word_hash(words: list[str]) -> np.ndarray:
    """The hash of each given single word."""
    return words_of(pa.array([" ".join(words)])).hashes


def shingles(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` words in a row, and the bounds of each text's shingles.

    A shorter text that has words gives one shingle of all its words.
    """
    n = len(words.hashes)
    padded = np.append(words.hashes, np.zeros(width - 1, np.uint64))
    rolled = np.zeros(n, np.uint64)
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(n)
    for j in range(width):
        rolled = rolled * np.uint64(0x100000001B3) + np.where(left > j, padded[j : n + j], np.uint64(j))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    ahead = np.arange(n) - np.repeat(words.bounds[:-1], words.counts)
    return mixed(rolled[ahead < np.repeat(counts, words.counts)]), np.append(0, np.cumsum(counts))


def per_text(bounds: np.ndarray, values: np.ndarray, kind: np.ufunc, empty: float) -> np.ndarray:
    """Reduce the values of each text with ``kind``; texts without any give ``empty``."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = kind.reduceat(values, bounds[full])
    return out


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch, whose first column is no text, in parts of about ``BATCH_BYTES`` of text; a longer text is a part of its own."""
    size = sum(np.asarray(pc.binary_length(c).fill_null(0), np.int64) for c in batch.columns[1:])
    part = np.cumsum(size) // BATCH_BYTES
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)


def with_text_columns(
    docs: DataFrame, text: str | list[str], made: dict[str, DataType], make: Callable[..., list[pa.Array]]
) -> DataFrame:
    """Replace the text columns by what ``make`` derives from them, an Arrow batch at a time.

    ``make`` gets one array for each text column and returns one for each new
    column. The other columns stay; one with the name of a new column gives way.
    """
    texts = [text] if isinstance(text, str) else text
    others = [c for c in docs.columns if c not in texts and c.lower() not in {m.lower() for m in made}]
    held = docs.select(
        F.struct(F.lit(0).alias("_"), *(docs[c] for c in others)).alias("row"),
        *(docs[t].cast("string").alias(f"text{i}") for i, t in enumerate(texts)),
    )
    schema = StructType([held.schema["row"], *(StructField(c, t) for c, t in made.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                columns = [part.column(0), *make(*part.columns[1:])]
                yield pa.RecordBatch.from_arrays(columns, names=["row", *made])

    return held.mapInArrow(run, schema).select(*(F.col("row")[c].alias(c) for c in others), *made)


def packed_lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """One little-endian binary per text, holding its values."""
    wide = values.dtype.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64) * wide), pa.py_buffer(np.ascontiguousarray(values))],
    ).cast(pa.binary())
