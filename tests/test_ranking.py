"""Distributed 'rows strictly below' counts equal a sorted scan, with many buckets."""

import random

from martworks.operators import ranking


def test_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "DISTINCT_VALUES_PER_BUCKET", 25)
    rnd = random.Random(3)
    values = [rnd.choice([None, 0, 0, 0]) if rnd.random() < 0.3 else rnd.randint(-50, 300) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    present = [v for v in values if v is not None]
    for descending in (False, True):
        got = {r.v: r.below for r in ranking.count_strictly_below(df, "v", descending).collect()}
        for v in set(present):
            want = sum(1 for x in present if (x > v if descending else x < v))
            assert got[v] == want
