"""Spelling variants against brute force; all words are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from martworks.llm import spelling
from martworks.llm.suffix_index import SuffixIndex, suffix_order


def near(a, b):
    """True if one letter put in, left out or replaced makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def made_words():
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))): rng.choice([5, 6, 30, 200, 4000]) for _ in range(700)}
    return words | {"a" * 3000: 9, "a" * 3001: 50, "aaaaaa": 5, "aaaaaaa": 25}


@pytest.mark.parametrize("indexed", [spelling.INDEXED_WORDS, 40])
def test_variants_match_brute_force(spark, monkeypatch, indexed):
    """Also where so few words fit an index that common halves are cut into slices."""
    monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed)
    words = made_words()
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    forms, sizes = {}, {}
    for w, n in words.items():
        others = sorted((-words[x], x) for x in words if abs(len(x) - len(w)) < 2 and near(w, x))
        sizes[w] = len(others)
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    expected = {(w, forms[w], root(w), n, sizes[w], words.get(forms[w])) for w, n in words.items()}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_words_are_counted_as_runs_of_letters(spark):
    texts = ["Straßen, ÄRGERN÷x straßenĀstraßen 9straßen_", "Ärgern÷x", None, "", "short", "Cañones " * 5 + "y" * 70_000, "日本語日本語日本語 " * 9] * 3
    rows = spark.createDataFrame([(t, "other") for t in texts], "text string, n string")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.word_counts(rows).collect()} == {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_suffixes_are_in_order():
    text = np.random.default_rng(3).integers(0, 3, 400)
    assert suffix_order(text).tolist() == sorted(range(400), key=lambda i: text[i:].tolist())


def test_index_finds_words_with_one_error_before_the_exact_end():
    words = sorted(w for w in made_words() if len(w) < 20)
    codes = {"a": 1, "b": 2, "é": 3}
    coded = np.array([codes[c] for w in words for c in w])
    index = SuffixIndex(coded, np.append(0, np.cumsum([len(w) for w in words])))
    asked = [w for w in words if len(w) == 7]
    rows, found = index.one_error(np.array([[codes[c] for c in w] for w in asked]), 4)
    got = {(asked[r], words[f]) for r, f in zip(rows, found, strict=True)}
    assert len(got) == len(rows)
    assert got == {(a, b) for a in asked for b in words if len(b) >= 7 and b[-4:] == a[-4:] and near(a, b)}
    assert len(found) > 50
