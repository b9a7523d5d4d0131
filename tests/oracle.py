"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("landing_files", "landed_sales", "shoppers", "shops", "sellers", "products", "load_audit")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    if not only_spark and not only_duck:
        return ""
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\nonly spark: {only_spark}\nonly duck: {only_duck}"
