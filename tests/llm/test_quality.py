"""The quality model on held-out rows and against the sum over all pairs; all texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from martworks.llm import quality


def text_of(i):
    """Every fourth text shouts and repeats itself."""
    rng = random.Random(i)
    words = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(60)]
    return " ".join(w.upper() + "!!" for w in words[:15] * 4) if i % 4 == 0 else " ".join(words)


def test_model_tells_held_out_texts_apart(spark):
    texts = [(i, text_of(i), "kept", float(i)) for i in range(1000)] + [(2000, None, "kept", None), (2001, "", "kept", None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, score string, _about0 double")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(700, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_quality(rows, quality.fit_quality(rows, labels, ["_about0"]), ["_about0"]).collect()
    assert len(scored) == 1002 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if 600 <= r.doc_id < 1000]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in held_out) >= 0.97 * len(held_out)
    assert [r._about0 for r in scored if r.doc_id == 7] == [7.0]


def test_no_labels_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    machine = quality.fit_quality(rows, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(rows, machine).first().score == pytest.approx(0.5, abs=0.1)
    assert quality.score_quality(rows.limit(0), machine).count() == 0


def test_linear_time_sum_equals_the_sum_over_all_pairs():
    slots, bounds = quality.text_slots(pa.array(["one two three one", None, "", "FOUR, five\n" * 9]), [])
    rng, size = np.random.default_rng(1), quality.WORD_SLOTS + quality.MEASURES * quality.LEVELS
    machine = quality.Machine(rng.normal(size=size), rng.normal(size=(size, quality.RANK)), 0.3)
    x, found = quality.values(slots, bounds), quality.margins(machine, slots, bounds)
    for a, b, margin in zip(bounds[:-1], bounds[1:], found, strict=True):
        own, v = slots[a:b], x[a:b]
        pairs = sum(machine.factors[own[i]] @ machine.factors[own[j]] * v[i] * v[j] for i in range(len(own)) for j in range(i))
        assert margin == pytest.approx(0.3 + machine.weights[own] @ v + pairs)
