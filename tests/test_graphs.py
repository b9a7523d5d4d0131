"""Hierarchy walks and duplicate-customer components against plain Python walks."""

import datetime as dt
import os

from martworks.operators import graphs
from martworks.sources.tables import load_tables
from tests.builders import SELLERS_SCHEMA, SHOPPERS_SCHEMA


def _walk(managers, start):
    chain, seen, cur = [], {start}, start
    while True:
        nxt = managers.get(cur)
        if nxt is None or nxt not in managers:
            return cur, len(chain), chain
        if nxt in seen:
            return None, None, chain
        chain.append(nxt)
        seen.add(nxt)
        cur = nxt


def test_reporting_chain_with_cycle_and_unknown_manager(spark):
    d = dt.date(2020, 1, 1)
    rows = [
        (1, "A", "A", None, "Y", None, None, d),
        (2, "B", "B", 1, "Y", None, None, d),
        (3, "C", "C", 2, "N", None, None, d),
        (4, "D", "D", 99, "N", None, None, d),  # manager id that matches no row
        (5, "E", "E", 6, "N", None, None, d),  # 5 -> 6 -> 7 -> 6 is a cycle
        (6, "F", "F", 7, "N", None, None, d),
        (7, "G", "G", 6, "N", None, None, d),
    ]
    sellers = spark.createDataFrame(rows, SELLERS_SCHEMA)
    managers = {r[0]: r[3] for r in rows}
    got = {r.id: (r.top_id, r.depth, list(r.chain)) for r in graphs.reporting_chain(sellers).collect()}
    assert got == {i: _walk(managers, i) for i in managers}
    assert got[3] == (1, 2, [2, 1])
    assert got[4] == (4, 0, [])


def test_reporting_chain_on_sellers_table(spark, data_root):
    sellers = load_tables(spark, os.path.join(data_root, "sf0.1")).sellers
    managers = {r.id: r.manager_id for r in sellers.collect()}
    got = {r.id: (r.top_id, r.depth, list(r.chain)) for r in graphs.reporting_chain(sellers).collect()}
    assert got == {i: _walk(managers, i) for i in managers}


def _components(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, first, last, _addr, pin, phone, _d in rows:
        p = (phone or "").replace(" ", "")
        if phone is not None and p and p != "0000000000":
            by_key.setdefault(("p", p), []).append(cid)
        if first is not None and last is not None and pin is not None:
            by_key.setdefault(("n", first.strip().lower(), last.strip().lower(), pin), []).append(cid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_duplicate_groups_chain_transitively(spark):
    d = dt.date(2020, 1, 1)
    # Made-up people: 1-2 share a phone, 2-3 share name and pincode, 4 only has the placeholder phone.
    rows = [
        (1, "Ana", "Ray", None, "111111", "900 000 0001", d),
        (2, " ANA ", "ray", None, "222222", "9000000001", d),
        (3, "ana", "RAY ", None, "222222", "9111111111", d),
        (4, "Bo", "Lu", None, "333333", "0000000000", d),
        (5, "Cy", "Po", None, "444444", "0000000000", d),
        (6, "Di", None, None, "555555", None, d),
        (7, "Di", None, None, "555555", "", d),
    ]
    got = {r.customer_id: (r.group_id, r.group_size) for r in graphs.customer_duplicate_groups(spark.createDataFrame(rows, SHOPPERS_SCHEMA)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_duplicate_groups_on_shoppers_table(spark, data_root):
    shoppers = load_tables(spark, os.path.join(data_root, "sf0.01")).shoppers
    rows = [tuple(r) for r in shoppers.collect()]
    got = {r.customer_id: (r.group_id, r.group_size) for r in graphs.customer_duplicate_groups(shoppers).collect()}
    assert got == _components(rows)
