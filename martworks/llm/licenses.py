"""Find licence wording in texts with templates that have optional and replaceable regions."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from martworks.llm.words import Words, with_text_columns, word_hash, words_of
from martworks.sources.tables import read_table

# Names of licences and the label each gives.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as their licences word them. <<optional>> ... <<end>> may be left
# out; <<any N>> stands for up to N words of any kind.
NOTICES = {
    "licensed under <<optional>>the terms of<<end>> the gnu general public license <<any 12>> version 3": "gpl-3.0",
    "licensed under the apache license version 2.0": "apache-2.0",
    "<<optional>>work is<<end>> licensed under <<optional>>a<<end>> cc by nc 4.0": "cc-by-nc-4.0",
    "released under the <<optional>>terms of the<<end>> mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions <<optional>>the above "
    "copyright notice and this permission notice <<optional>>including the next paragraph<<end>> shall be included "
    "in all copies or substantial portions of the software<<end>>": "mit-text",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met <<any 60>> redistributions in binary form must reproduce the above copyright notice":
    "bsd-text",
}

MATCH = StructType(
    [StructField("label", StringType()), StructField("first_word", LongType()), StructField("words", LongType())]
)


@dataclass
class Automaton:
    """States 0 .. n of one template. At state i a text may read word[i], skip to a later state, or read any word."""

    label: str
    word: list[int]
    skips: list[list[int]]
    heads: np.ndarray

    def closed(self, states: set[int]) -> set[int]:
        """The states and all that can be reached from them without reading."""
        todo, seen = list(states), set(states)
        while todo:
            for k in self.skips[todo.pop()]:
                if k not in seen:
                    seen.add(k)
                    todo.append(k)
        return seen

    def accepted(self, hashes: np.ndarray) -> int:
        """How many words the shortest accepted beginning of ``hashes`` has; -1 if none is accepted."""
        final, states = len(self.word), self.closed({0})
        for n, h in enumerate(map(int, hashes)):
            states = self.closed({i + 1 for i in states if self.word[i] in (h, 0)})
            if final in states:
                return n + 1
            if not states:
                return -1
        return -1


def compile_template(template: str, label: str) -> Automaton:
    """Turn a template into its automaton. A template must have a word that can't be left out."""
    word: list[int] = []
    skips: list[tuple[int, int]] = []
    begun: list[int] = []
    for part in re.findall(r"<<[^>]*>>|[^<]+", template):
        if part == "<<optional>>":
            begun.append(len(word))
        elif part == "<<end>>":
            skips.append((begun.pop(), len(word)))
        elif part.startswith("<<any "):
            many = int(part[6:-2])
            skips += [(len(word) + i, len(word) + many) for i in range(many)]
            word += [0] * many
        else:
            word += map(int, word_hash([part]))
    if begun:
        raise ValueError(f"<<optional>> without <<end>> in the template of {label}")
    ways = [[b for a, b in skips if a == i] for i in range(len(word) + 1)]
    made = Automaton(label, word, ways, np.zeros(0, np.uint64))
    heads = made.closed({0})
    if len(word) in heads or any(word[i] == 0 for i in heads):
        raise ValueError(f"the template of {label} must begin with words of its own")
    made.heads = np.array(sorted({word[i] for i in heads}), np.uint64)
    return made


def matches(words: Words, automata: list[Automaton]) -> list[tuple[int, str, int, int]]:
    """All places where a template is accepted: text, label, first word in the text, number of words."""
    found = []
    for a in automata:
        starts = np.flatnonzero(np.isin(words.hashes, a.heads))
        after = {w for i in a.closed({0}) for j in a.closed({i + 1}) for w in a.word[j : j + 1]} | (
            {0} if any(len(a.word) in a.closed({i + 1}) for i in a.closed({0})) else set()
        )
        if 0 not in after:  # most places fail at the second word
            following = np.append(words.hashes, np.uint64(0))[starts + 1]
            starts = starts[np.isin(following, np.array(sorted(after), np.uint64))]
        texts = np.searchsorted(words.bounds, starts, "right") - 1
        for at, k in zip(starts.tolist(), texts.tolist(), strict=True):
            stop = min(words.bounds[k + 1], at + len(a.word))
            if (n := a.accepted(words.hashes[at:stop])) > 0:
                found.append((k, a.label, at - int(words.bounds[k]), n))
    return sorted(found)


def scan_templates(docs: DataFrame, templates: dict[str, str], text: str = "text") -> DataFrame:
    """Replace the text by ``n_words`` and ``matches``: every place where a template's wording stands.

    A match has its label, its first word and its length in words. Optional
    regions may be missing and replaceable ones may hold other words; every
    other word must be the template's own, in order. Case and punctuation
    don't count. Null and empty texts have 0 words and no match; all other
    columns stay as they are.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        automata = [compile_template(t, label) for t, label in templates.items()]
        words = words_of(texts)
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for k, label, first, n in matches(words, automata):
            rows[k].append({"label": label, "first_word": first, "words": n})
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
        return [pa.array(words.counts, pa.int64()), pa.array(rows, kind)]

    return with_text_columns(docs, text, {"n_words": LongType(), "matches": ArrayType(MATCH)}, make)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document.

    ``score``: 1 where a notice stands in full, 0.5 where only a licence's
    name does, else 0.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_templates(docs, NAMES | NOTICES)
    named = F.filter("matches", lambda m: m["label"].isin(*NAMES.values()))
    starts = F.transform(named, lambda m: m["first_word"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > F.size(named), 1.0).when(F.size(named) > 0, 0.5).otherwise(0.0).alias("score"),
        "matches",
    )
