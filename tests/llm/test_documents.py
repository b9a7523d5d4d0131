"""Corpus jobs against brute-force versions on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martworks.llm import fingerprints, licenses, mixing, near_copies, neighbours, packing, sharding, toxicity
from martworks.llm.classes import linked_classes
from martworks.llm.order import permuted
from martworks.llm.words import words_of

SCHEMA = "doc_id long, text string, source string, row string"
VOCABULARY = ["".join(p) for p in zip(*[iter("thequickbrownfoxjumpsoverlazydogandrunsawayfromcats" * 9)] * 5, strict=False)]


def prose(n, seed):
    """Invented words, numbered so that texts of different seeds share no run of words."""
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(VOCABULARY)}{rng.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a near copy, a shared passage, nulls, blanks and a column named like an internal one."""
    base, passage = prose(300, 1), prose(60, 2)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [base, base, near, prose(80, 3) + " " + passage, passage + " " + prose(90, 4), None, "", " \n\t ", "one"]
    texts += [prose(120, seed) for seed in range(10, 40)]
    rows = [(i, t, [None, "a", "b"][i % 3], "kept") for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_the_pattern():
    texts = ["Ab, cd é9", None, "", "x" * 70_000 + " y", "a\0b--C"]
    words = words_of(pa.array(texts))
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert words.counts.tolist() == [len(w) for w in expected]
    assert words_of(pa.array(["ab CD"])).hashes.tolist() == words_of(pa.array(["AB", "cd"])).hashes.tolist()


def test_permutation_is_a_bijection(spark):
    for n in (1, 2, 97, 1000):
        rows = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))


def test_shards_are_even_and_follow_the_mixture(docs, empty):
    rows = sharding.stratified_shards(docs, shards=4).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    per = Counter((r.source, r.shard) for r in rows)
    for source in (None, "a", "b"):
        found = [per[source, s] for s in counts]
        assert max(found) - min(found) <= 2
    assert sharding.stratified_shards(empty, shards=4).count() == 0


def test_mix_comes_near_its_targets(docs, empty):
    measured = docs.select("doc_id", "source", mixing.word_count("text").alias("words"))
    sizes = measured.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = mixing.source_targets(sizes, [5, 2, 1], share=1.5, cap=2)
    goal = {r.source: r for r in targets.collect()}
    assert sum(r.target for r in goal.values()) == pytest.approx(1.5 * sum(r.source_size for r in goal.values()))
    taken = mixing.mixed_pieces(measured, targets, block_words=16).where("shard is not null")
    got = {r.source: r.n for r in taken.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert all(abs(got[s] - r.target) <= 32 for s, r in goal.items())
    most = taken.groupBy("source", "document").agg((F.sum("words") <= 2 * F.first("row.words")).alias("ok"))
    assert most.where("not ok").count() == 0
    none = empty.select("source", F.lit(0).alias("words"))
    assert mixing.mixed_pieces(none, targets.limit(0)).count() == 0


def test_mixed_documents_keep_whole_texts(docs):
    sizes = docs.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("source_size"))
    once = mixing.mixed_documents(docs, sizes.withColumn("target", F.col("source_size").cast("double")))
    order = lambda df: sorted(map(str, df.collect()))
    assert order(once) == order(docs)


def test_license_wording(spark, empty):
    texts = ["The GNU General Public License; mit license", "Released under the terms of the MIT License.", None, "mit the license"]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_templates(rows, licenses.NAMES | licenses.NOTICES).collect()}
    assert [(m.label, m.first_word, m.words) for m in found[0].matches] == [("gpl", 1, 4), ("mit", 5, 2)]
    assert [m.label for m in found[1].matches] == ["mit", "mit-notice"]
    assert found[2].n_words == 0 and not found[2].matches and not found[3].matches
    assert licenses.scan_templates(empty, licenses.NAMES).count() == 0


def test_near_copies_share_a_class(docs, empty):
    found = {r.doc_id: r["class"] for r in near_copies.near_copy_classes(docs).collect()}
    assert found[0] == found[1] == found[2] and found[5] == found[6]
    assert len(set(found.values())) == len(found) - 3
    assert near_copies.near_copy_classes(empty).count() == 0


def test_near_copies_in_a_chain_share_a_class(spark):
    versions = [[f"word{i}" for i in range(400)]]
    for turn in range(12):  # each version changes another twentieth of the text, so the ends of the chain differ
        changed = range(turn * 20, turn * 20 + 20)
        versions.append([f"turn{turn}x{i}" if i in changed else w for i, w in enumerate(versions[-1])])
    rows = [(i, " ".join(v)) for i, v in enumerate(versions)] + [(99, " ".join(f"other{i}" for i in range(400)))]
    found = {r.doc_id: r["class"] for r in near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len({found[i] for i in range(13)}) == 1 and found[99] != found[0]


def test_many_near_copies_share_a_class(spark):
    words, texts = prose(100, 50).split(), [prose(100, seed) for seed in range(100, 300)]
    for i in range(100):  # a third of all texts, each with a word of its own
        texts.append(" ".join([*words[:i], f"own{i}", *words[i + 1 :]]))
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {r.doc_id: r["class"] for r in near_copies.near_copy_classes(rows).collect()}
    assert len({found[i] for i in range(200, 300)}) == 1 and len(set(found.values())) == 201


def test_near_copies_among_pages_of_one_template_share_a_class(spark):
    template, texts = prose(82, 60), [prose(18, seed) for seed in range(1000, 1300)]
    texts += [f"{' '.join(t.split()[:10])} {prose(8, 2000 + i)}" for i, t in enumerate(texts[:20])]
    rows = spark.createDataFrame(((i, f"{template} {t}") for i, t in enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r["class"] for r in near_copies.near_copy_classes(rows).collect()}
    assert all(found[i] == found[300 + i] for i in range(20)) and len(set(found.values())) == 300


def test_classes_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.item: r["class"] for r in linked_classes(links).collect()}
    assert {found[i] for i in range(41)} == {0} and found[101] == 100


def test_model_finds_held_out_insults(spark, empty):
    """The marked words are made up and stand for insults."""
    texts = [(i, prose(40, i) + (" vile grubber" if i % 4 == 0 else "")) for i in range(1200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(900, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, labels)).where("doc_id >= 800").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scored) >= 0.97 * len(scored)
    assert toxicity.fit_toxicity(rows, labels.limit(0)).bias == 0
    assert toxicity.score_toxicity(empty, toxicity.Model(np.zeros(0, np.uint32), np.zeros(0), 0.0)).count() == 0


def test_fingerprints_within_radius(spark, docs):
    made = fingerprints.with_fingerprints(docs, {"fingerprint": "text"})
    own = {r.doc_id: r.fingerprint for r in made.collect()}
    assert own[0] == own[1] and own[5] == own[6] == 0
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), n)) for v in values for n in (1, 3, 4)]
    signed = [v - (v >> 63 << 64) for v in values]
    known = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {(r.fingerprint, r.near) for r in fingerprints.within_radius(known, known, 3).collect()}
    assert found == {(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if (x ^ y).bit_count() <= 3}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((600, 16)).astype(np.float32)
    points[5] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_by_product(vectors.where("vec_id % 20 = 0"), vectors, k=10, block=200).collect()
    exact = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    got = {(r.query_id, r.vec_id) for r in found}
    best = {(i, int(j)) for i in range(0, 600, 20) for j in np.argsort(-exact[i], kind="stable")[:10]}
    assert len(found) == 300 and len(got & best) >= 0.9 * len(best)


def test_windows_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_windows(docs.dropDuplicates(["doc_id"]), path, window=64, cell=16).collect()
    for doc in docs.dropDuplicates(["doc_id"]).collect():
        parts = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == [*whole.encode(doc.text or "", add_special_tokens=False).ids, packing.END_ID]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sum(n < 64 for n in filled.values()) <= 1
    assert packing.pack_windows(empty, path).count() == 0


@pytest.mark.parametrize(
    "text",
    ["", "a  b", " x", "x \n y", "a\n\n\tb  ", "don't\nstop", "\0a b", "é\r\nü", "1 2\t3", "<|endoftext|>", "a" * 5000, " " * 1_500_000 + "a"],
    ids=lambda text: repr(text[:12]),
)
def test_ids_are_those_of_the_tokenizers_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    width = packing.id_width(path)
    ids = np.frombuffer(packing.token_ids(path, text, width), f"<u{width}").tolist()
    assert ids == [*packing.tokenizers_encoder(path).encode(text, add_special_tokens=False).ids, packing.END_ID]
