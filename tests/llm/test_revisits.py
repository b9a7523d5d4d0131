"""Revisits of a crawl made up for the test."""

from martworks.llm.revisits import resolve_revisits


def test_revisits_take_the_latest_earlier_response(spark):
    kinds = "record_id long, url string, captured_at string, kind string, headers array<struct<name:string,value:string>>, payload_digest string"
    tag = lambda v, *more: [("ETag", v), *more]
    rows = [
        (1, "http://www.A.example/x/", "2024-01-01 00:00:00", "response", tag("1", ("Content-Length", "9"), ("Age", "1")), "p"),
        (2, "https://a.example/x#top", "2024-01-01 00:10:00", "response", tag("2"), "q"),
        (3, "https://a.example/x", "2024-01-01 00:05:00", "revisit", tag("1", ("Content-Length", "0"), ("age", "7")), None),
        (4, "https://a.example/x", "2024-03-01 00:00:00", "revisit", tag("W/2"), None),
        (5, "https://a.example/x", "2024-03-01 00:00:00", "revisit", tag("9"), None),
        (6, "https://b.example/", "2024-03-01 00:00:00", "revisit", tag("1"), None),
        (7, None, None, "revisit", None, None),
        (8, "https://a.example/x", "2024-01-01 00:00:00", "revisit", tag("1"), None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, kinds)).collect()}
    assert {k: (r.outcome, r.source_id) for k, r in found.items()} == {
        1: ("full", 1), 2: ("full", 2), 3: ("resolved", 1), 4: ("resolved", 2), 5: ("changed", None),
        6: ("no response", None), 7: ("no response", None), 8: ("no response", None),
    }
    assert sorted(map(tuple, found[3].merged_headers)) == [("Content-Length", "9"), ("ETag", "1"), ("age", "7")]
    assert resolve_revisits(spark.createDataFrame([], kinds)).count() == 0


def test_null_headers_repeated_records_and_clashing_names(spark):
    kinds = "record_id long, url string, captured_at string, kind string, headers array<struct<name:string,value:string>>, payload_digest string, _url string, page string, own int"
    page, stored = "https://a.example/x", [("ETag", "1"), ("Age", "2")]
    rows = [
        (1, page, "2024-01-01 00:00:00", "response", stored, "p", "u", "v", 1),
        (1, page, "2024-01-01 00:00:00", "response", stored, "p", "u", "v", 1),
        (2, page, "2024-01-02 00:00:00", "revisit", None, "p", "u", "v", 2),
        (2, page, "2024-01-02 00:00:00", "revisit", None, "p", "u", "v", 2),
        (3, page, "2024-01-03 00:00:00", "response", None, "q", None, None, None),
        (4, page, "2024-01-04 00:00:00", None, [("Age", "5")], "q", "u", "v", 4),
        (5, page, "2024-01-05 00:00:00", "revisit", None, None, "u", "v", 5),
    ]
    found = resolve_revisits(spark.createDataFrame(rows, kinds)).orderBy("record_id").collect()
    assert [(r.record_id, r.outcome, r.source_id, r.merged_headers and [tuple(h) for h in r.merged_headers]) for r in found] == [
        (1, "full", 1, stored), (1, "full", 1, stored), (2, "resolved", 1, stored), (2, "resolved", 1, stored),
        (3, "full", 3, None), (4, "resolved", 3, [("Age", "5")]), (5, "changed", None, None),
    ]
    assert [(r._url, r.page, r.own) for r in found] == [("u", "v", 1)] * 2 + [("u", "v", 2)] * 2 + [(None, None, None), ("u", "v", 4), ("u", "v", 5)]
