"""Pack tokenised documents into fixed windows that all follow the target mixture of sources."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm.words import packed_lists
from martworks.session import new_work_dir
from martworks.sources.tables import read_table

END_ID = 1
# How byte-level BPE splits a text before merging.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BATCH_DOCS = 256
BROADCAST_ROWS = 100_000
PIECE = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, for tiktoken: the same ids in half the time.

    Such a file writes each byte as a printable character and numbers tokens
    in the order of their merges, which is the order tiktoken merges in.
    """
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    merges = [m if isinstance(m, str) else " ".join(m) for m in made["model"]["merges"]]
    vocab = made["model"]["vocab"]
    ranks = [vocab[m.replace(" ", "")] for m in merges]
    if made["pre_tokenizer"]["type"] != "ByteLevel" or ranks != sorted(ranks):
        raise ValueError(f"{path} is not a byte-level BPE with ids in merge order")
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"] for t in made["added_tokens"]}
    tokens = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})


@cache
def tokenizers_encoder(path: str) -> Tokenizer:
    """The file as ``tokenizers`` runs it, with the strings of special tokens as ordinary text."""
    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    return made


def token_ids(path: str, text: str, width: int) -> bytes:
    """The ids of a text, ``width`` bytes each, with the end id."""
    try:
        ids = encoding(path).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # about a million blanks in a row are too many for tiktoken's pattern
        ids = tokenizers_encoder(path).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype(f"<u{width}").tobytes()


def id_width(path: str) -> int:
    """Bytes that hold any id of the file."""
    return 2 if encoding(path).max_token_value < 1 << 16 else 4


@dataclass
class Queues:
    """Round-robin over the sources' token queues: what each queue has sent by a given round.

    A queue's credit grows by its quantum in each round and it sends whole
    cells while the credit lasts, so the rest of the credit is carried over.
    """

    totals: np.ndarray
    quanta: np.ndarray
    cell: int

    def credit(self, rounds: np.ndarray, quanta: np.ndarray) -> np.ndarray:
        return np.floor(rounds * quanta / self.cell + 1e-9).astype(np.int64)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens sent by the end of each round (rows) by each queue (columns)."""
        return np.minimum(self.credit(rounds[:, None], self.quanta) * self.cell, self.totals)

    def place(self, queue: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Where the given cells of the given queues begin in the served stream."""
        quanta = self.quanta[queue]
        rounds = np.maximum(np.ceil((cells + 1) * self.cell / quanta), 1).astype(np.int64)
        rounds += self.credit(rounds, quanta) <= cells
        rounds -= self.credit(rounds - 1, quanta) > cells
        before, after = self.sent(rounds - 1), self.sent(rounds)
        row = np.arange(len(queue))
        turn = after - before
        return before.sum(1) + (np.cumsum(turn, 1) - turn)[row, queue] + cells * self.cell - before[row, queue]


def pieces(queues: Queues, queue: np.ndarray, start: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """Cut documents, given by where they stand in their queue, into runs that stay together in a window.

    One row each: document, its tokens before the run, the run's length, its place in the stream.
    """
    cell = queues.cell
    first = start // cell
    many = (start + length - 1) // cell - first + 1
    doc = np.repeat(np.arange(len(start)), many)
    cells = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + first[doc]
    begin = np.maximum(cells * cell, start[doc])
    size = np.minimum((cells + 1) * cell, (start + length)[doc]) - begin
    at = queues.place(queue[doc], cells) + begin - cells * cell
    head = np.minimum(size, window - at % window)
    rest = np.flatnonzero(size > head)
    rows = np.stack([doc, begin - start[doc], head, at], 1)
    tail = np.stack([doc[rest], (begin - start[doc] + head)[rest], (size - head)[rest], (at + head)[rest]], 1)
    rows = np.concatenate([rows, tail])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    joined = np.zeros(len(rows), bool)
    joined[1:] = (
        (rows[1:, 0] == rows[:-1, 0]) & (rows[1:, 3] == rows[:-1, 3] + rows[:-1, 2]) & (rows[1:, 3] % window != 0)
    )
    heads = np.flatnonzero(~joined)
    out = rows[heads]
    out[:, 2] = np.add.reduceat(rows[:, 2], heads)
    return out


def pack_windows(
    docs: DataFrame,
    tokenizer: str,
    weights: dict[str | None, float] | None = None,
    window: int = 2048,
    cell: int = 256,
    text: str = "text",
) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens by deficit round-robin over source queues.

    Each source is a queue of its documents' tokens, end to end. In every
    round a queue's credit grows by its share of a window, and it sends whole
    cells of ``cell`` tokens while the credit lasts; what is left is carried
    to the next round. Windows are cut from the served stream, so only the last one is
    not full, and each follows the target proportions within a cell per
    source. ``weights`` are the target proportions by source; by default each
    source weighs as much as its tokens, and all queues end together.

    What a queue has sent by a given round follows from its total alone.
    So each task places its own documents, deficits carry over between windows
    and tasks, and no tokens are shuffled. The totals of the sources, one
    small row each, pass through the driver; documents are tokenised once and
    written to the shared folder.

    Returns a row per piece: the documents' columns, ``start`` and ``length`` in the
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the window and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text has the end
    id alone; null sources are a source; columns with those names are replaced.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "token-ids")
    width = id_width(tokenizer)
    kept = [c for c in docs.columns if c != text and c not in PIECE]
    held = docs.select(
        F.struct(F.lit(0).alias("_"), *(docs[c] for c in kept)).alias("row"),
        docs["source"].cast("string").alias("queue"),
        docs[text].alias("text"),
    )
    kinds = f"row {held.schema['row'].dataType.simpleString()}, queue string"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = defaultdict(int)
        for batch in batches:
            for i in range(0, len(batch), BATCH_DOCS):
                part = batch.slice(i, BATCH_DOCS)
                ids = [token_ids(tokenizer, text, width) for text in part["text"].fill_null("").to_pylist()]
                starts = []
                for name, x in zip(part["queue"].to_pylist(), ids, strict=True):
                    starts.append(sent[name])
                    sent[name] += len(x) // width
                columns = [part["row"], part["queue"], pa.array(ids, pa.binary()), pa.array(starts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "queue", "ids", "start"])

    made = held.mapInArrow(tokenize, kinds + ", ids binary, start long").withColumn("task", F.spark_partition_id())
    made.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    sums = stored.groupBy("task", "queue").agg(F.sum(F.expr(f"octet_length(ids) div {width}")).alias("tokens")).checkpoint()
    totals = {r[0]: r[1] for r in sums.groupBy("queue").agg(F.sum("tokens")).collect()}
    names = sorted(totals, key=lambda n: (n is None, n or ""))
    size = np.array([totals[n] for n in names], np.int64)
    share = size.astype(float) if weights is None else np.array([weights.get(n, 0.0) for n in names], float)
    if (share <= 0).any():
        raise ValueError("every source needs a weight above 0")
    queues = Queues(size, share / share.sum() * window, cell)
    numbers = {n: i for i, n in enumerate(names)}

    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        F.col("task").alias("of_task"),
        F.col("queue").alias("of_queue"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"),
    )
    if sums.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    placed = stored.join(bases, (F.col("task") == F.col("of_task")) & F.col("queue").eqNullSafe(F.col("of_queue")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BATCH_DOCS):
                part = batch.slice(i, BATCH_DOCS)
                ids = part["ids"].to_pylist()
                length = np.array([len(x) // width for x in ids], np.int64)
                queue = np.array([numbers[n] for n in part["queue"].to_pylist()])
                cut = pieces(queues, queue, part["start"].to_numpy(), length, window)
                doc, start, n, at = cut.T
                values = np.frombuffer(b"".join(ids), f"<u{width}").astype("<u4")
                columns = [part["row"].take(pa.array(doc))]
                columns += [pa.array(c) for c in (start, n, length[doc], at // window, at % window)]
                columns.append(packed_lists(np.append(0, np.cumsum(n)), values))
                yield pa.RecordBatch.from_arrays(columns, names=["row", *PIECE])

    types = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in PIECE)
    rows = placed.select("row", "queue", "ids", (F.col("start") + F.col("base")).alias("start"))
    packed = rows.mapInArrow(pack, f"{kinds.removesuffix(', queue string')}, {types}")
    return packed.select(*(F.col("row")[c].alias(c) for c in kept), *PIECE)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into windows of 2048 tokens that follow the corpus's own mixture; a row per piece.

    ``tokenizer`` is a ``tokenizers`` file, by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return pack_windows(docs, path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
