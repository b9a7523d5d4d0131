"""Dates of text extracts; the texts are made up for the test."""

import datetime as dt

from martworks.sources.extracts import typed_dimension
from martworks.sources.sinks import export


def test_only_real_dates_in_the_exact_form_count(spark):
    texts = ["2024-02-29", "2023-02-29", " 2024-02-29", "2024-2-9", "20240229", "", None, "2024-02-29T10:00", "0000-00-00"]
    rows = typed_dimension("products", spark.createDataFrame([(t, t, t) for t in texts], "expiry_date string, created_date string, updated_date string"))
    assert dict(rows.dtypes) == {"expiry_date": "date", "created_date": "timestamp", "updated_date": "timestamp"}
    found = [(str(r[0]), str(r[1])) for r in rows.selectExpr("expiry_date", "date_format(created_date, 'yyyy-MM-dd HH:mm')").collect()]
    assert found == [("2024-02-29", "2024-02-29 00:00")] + [("None", "None")] * 8


def test_exports_keep_every_value(spark, scratch):
    texts = [None, "", " ", " a ", 'say "hi", you', "Ärger", "NULL", "\\", '"', "#x", "a\\b", "null"]
    rows = spark.createDataFrame([(t, dt.date(2024, 1, i + 1)) for i, t in enumerate(texts)], "name string, day date")
    export(rows.limit(2), scratch)
    for name, back in export(rows, scratch).items():
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str), name
