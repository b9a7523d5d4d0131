"""The filter report against a plain count over all orders, on rows made up for the test."""

import re
from collections import Counter
from itertools import permutations

from martworks.llm import filter_audit

DOCS = "doc_id long, text string, source string, bits string"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": text in earlier,
    }
    return "".join(name for name, failed in checks.items() if failed)


def test_report_matches_a_plain_count(spark):
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", "x " * 300, "SHOUT " * 300, None, "", "   ", long.upper(), "x " * 300, "\U0001f600A" * 20, long + " more"]
    rows = [(i, t, [None, "a", ""][i % 3], "other") for i, t in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, None), (3, 0, 1), (9, None, 1), (99, 1, 1), (None, 1, 1)]
    report = filter_audit.chain_report(
        filter_audit.document_states(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    ).collect()
    said, states, earlier = {i: (q == 1, t == 1) for i, q, t in labels}, [], set()
    for i, text, source, _ in rows:
        states.append((source or "", failures(text or "", earlier), *said.get(i, (False, False))))
        earlier.add(text or "")
    expected, shares = {}, Counter()
    for part in ("", "a"):
        for order in map("".join, permutations("ABCDE")):
            for i, own in enumerate(order):
                here = [s for s in states if s[0] == part]
                left = [s for s in here if not set(s[1]) & set(order[:i])]
                gone = [s for s in left if own in s[1]]
                shares[part, own] += len(gone)
                redundant = sum(own in s[1] for s in here) - len(gone)
                only = sum(s[1] == own for s in here)
                expected[part, order, i + 1] = (
                    len(left) - len(gone), len(gone), redundant, only, sum(s[2] for s in gone), sum(s[3] for s in gone)
                )
    assert len(report) == len(expected) == 2 * 600
    for r in report:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_many_copies_of_one_text_leave_the_smallest_id(spark):
    rows = [(i, "same" if i % 3 else f"own {i}", None, None) for i in range(3000)] + [(None, "same", None, None), (5, "same", None, None)]
    found = {r.doc_id for r in filter_audit.later_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i for i in range(2, 3000) if i % 3}


def test_no_documents_give_no_rows(spark):
    states = filter_audit.document_states(spark.createDataFrame([], DOCS), spark.createDataFrame([(1, 1, 1)], LABELS))
    assert filter_audit.chain_report(states).count() == 0
