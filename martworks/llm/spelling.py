"""Group the spelling variants of a corpus's words: each rare form refers to the frequent word that it nearly equals."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.stored import stored
from martworks.llm.suffix_index import SuffixIndex
from martworks.llm.words import BYTE_CODE, PLACE_CODE, mixed, text_bytes, text_slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form must occur this many times as often as its variant.
RATIO = 5
# Distinct words that a task counts before it passes them on, and words that one index holds.
COUNTED_WORDS = 200_000
INDEXED_WORDS = 20_000


@dataclass
class Runs:
    """The bytes of several texts end to end with A-Z as a-z, where each text begins, and the runs of letters in them."""

    data: np.ndarray
    edges: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def letter_runs(texts: pa.Array) -> Runs:
    """Find all runs of A-Z, a-z and U+00C0 to U+00FF; these last are the byte C3 and one more in UTF-8."""
    data, edges = text_bytes(texts)
    capital = (data >= 65) & (data <= 90)
    lead = data == 0xC3
    inside = np.append(capital | (data >= 97) & (data <= 122) | lead, False)
    inside[1:] |= lead
    first, inner = inside.copy(), edges[1:-1]
    first[1:] &= ~inside[:-1]
    first[inner] = inside[inner]
    last = inside[:-1] & (~inside[1:] | first[1:])
    return Runs(data + 32 * capital.astype(np.uint8), edges, np.flatnonzero(first), np.flatnonzero(last) + 1)


def counted_runs(runs: Runs) -> Iterator[tuple[bytes, int]]:
    """Each distinct run of at least ``LEAST_LETTERS`` bytes, with its number."""
    size = runs.end - runs.begin
    long = size >= LEAST_LETTERS
    begin, size = runs.begin[long], size[long]
    if len(begin):
        starts = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(starts, size)
        codes = BYTE_CODE[runs.data[np.repeat(begin, size) + place]] * PLACE_CODE[place & 4095]
        _, at, n = np.unique(mixed(np.add.reduceat(codes, starts)), return_index=True, return_counts=True)
        whole = runs.data.tobytes()
        yield from zip((whole[a:b] for a, b in zip(begin[at].tolist(), (begin + size)[at].tolist(), strict=True)), n.tolist(), strict=True)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of six letters or more occurs, if at least five times.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z. Null
    texts have none. Each task adds up its texts first, so a word in every
    text is one row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def passed() -> pa.RecordBatch:
            words = {w: n for b, n in counts.items() if len(w := b.decode()) >= LEAST_LETTERS}
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in text_slices(batch):
                for word, n in counted_runs(letter_runs(part["text"])):
                    counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield passed()
                    counts.clear()
        yield passed()

    held = docs.select(F.lit(0).alias("row"), docs[text].cast("string").alias("text"))
    parts = held.mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter put in, left out or replaced: ``word``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` and ``n``. The shorter word of a pair, or
    either if both are equally long, has its first or its second half
    unchanged in the other one. Words are dealt by these halves, so a word
    meets only those that share one with it. Each task has an index of its
    words for both directions, finds the unchanged half exactly and reads on
    across the other one with one error. Of a half that more than
    ``INDEXED_WORDS`` words share, each slice of words is an index of its own.
    """
    length = F.char_length("word")
    half = lambda of: F.floor(of / 2).cast("int")
    keys = F.array(
        *(
            F.struct(of.alias("of"), F.lit(front).alias("front"), part.alias("half"))
            for of in (length, length - 1)
            for front, part in ((True, F.substring("word", F.lit(1), half(of))), (False, F.right("word", of - half(of))))
        )
    )
    dealt = stored(words.select("word", "n", F.explode(keys).alias("key")).select("word", "n", "key.*"))
    rows = dealt.count()
    crowded = dealt.groupBy("of", "front", "half").agg(F.count("*").alias("many")).where(F.col("many") > INDEXED_WORDS)
    slices = F.coalesce(F.ceil(F.col("many") / INDEXED_WORDS), F.lit(1)).cast("int")
    spread = (
        dealt.join(crowded, ["of", "front", "half"], "left")
        .withColumn("slices", slices)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("indexed", F.col("slice") == F.pmod(F.xxhash64("word"), F.col("slices")))
        .withColumn("asked", F.char_length("word") == F.col("of"))
        .where("indexed or asked")
        .withColumn("part", F.pmod(F.xxhash64("of", "front", "half", "slice"), F.lit(max(1, -(-rows // INDEXED_WORDS)))))
    )
    found = spread.select("part", "word", "n", "of", "front", "indexed", "asked").groupBy("part").applyInArrow(
        search_part, "word string, near string, near_n long"
    )
    return found.dropDuplicates(["word", "near"])


def search_part(table: pa.Table) -> pa.Table:
    """Search the indexed words of one part for those that the others nearly equal."""
    words, n, front = table["word"].to_pylist(), table["n"].to_numpy(), table["front"].to_numpy()
    asked, length = table["asked"].to_numpy(), table["of"].to_numpy()
    known = sorted(dict(zip(words, n, strict=True)).items())
    own = {w for w, i in zip(words, table["indexed"].to_pylist(), strict=True) if i}
    held = [w for w, _ in known if w in own]
    many, out = dict(known), []
    letters = {c: i + 1 for i, c in enumerate(sorted(set("".join(many))))}
    coded = lambda ws: np.array([letters[c] for w in ws for c in w], np.int64)
    for forward in (True, False) if held else ():
        turned = [w[::-1] for w in held] if forward else held
        index = SuffixIndex(coded(turned), np.append(0, np.cumsum([len(w) for w in turned])))
        for size in np.unique(length[asked & (front == forward)]):
            ask = [words[i] for i in np.flatnonzero(asked & (front == forward) & (length == size))]
            exact = int(size) // 2 if forward else int(size) - int(size) // 2
            patterns = coded([w[::-1] for w in ask] if forward else ask).reshape(len(ask), -1)
            for row, word in zip(*index.one_error(patterns, exact), strict=True):
                a, b = ask[row], held[word]
                out.append((a, b, many[b]))
                if len(b) > len(a):
                    out.append((b, a, many[a]))
    columns = list(zip(*out, strict=True)) or [[], [], []]
    kinds = (pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "near", "near_n"])


def spelling_variants(words: DataFrame) -> DataFrame:
    """Give each word (``word``, ``n``) the form that it is a variant of, and the last form that this leads to.

    The form is the near word that occurs most often, of equal ones the first
    in the order of code points, if it occurs at least five times as often.
    Returns ``word``, ``form`` (or null), ``root`` (the word itself if it has
    no form), ``n``, ``n_near`` (how many near words it has) and ``form_n``.
    Forms occur ever more often, so following them ends; each round doubles
    the steps that are followed.
    """
    words = stored(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= RATIO * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root").select("word", "root", "further"))
        roots = moved.select("word", F.col("further").alias("root"))
        if moved.where("root != further").isEmpty():
            return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
