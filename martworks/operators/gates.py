"""File-level gates: manifest, format check, header check and quarantine.

The gates work on the listing of landed objects (one row per object), never
on fact lines, so they cost one pass over a small table. Verdicts follow the
file contract: a name must end with '.csv' (case-sensitive) and its header
must hold every mandatory column name (exact match, any order, extras
allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.contract import ACCEPTED, CSV_SUFFIX, MANDATORY_COLUMNS, MISSING_COLUMNS, WRONG_FORMAT
from martworks.functions.paths import file_name_of, folder_of, suffix_of


def mandatory_names() -> Column:
    """The mandatory column names as an array literal, in standard order."""
    return F.array(*[F.lit(c) for c in MANDATORY_COLUMNS])


def header_or_empty(header: str | Column = "header") -> Column:
    """The header array, with NULL (no header line) read as an empty array."""
    h = F.col(header) if isinstance(header, str) else header
    return F.coalesce(h, F.array().cast("array<string>"))


def missing_mandatory(header: str | Column = "header") -> Column:
    """Mandatory names absent from the header, distinct, sorted ascending."""
    return F.array_sort(F.array_except(mandatory_names(), header_or_empty(header)))


def extra_names(header: str | Column = "header") -> Column:
    """Header names that are not mandatory, distinct, sorted ascending."""
    return F.array_sort(F.array_except(header_or_empty(header), mandatory_names()))


def is_csv(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(CSV_SUFFIX)


def file_manifest(files: DataFrame) -> DataFrame:
    """The run's saved object list: every landed object once with its parts."""
    name = file_name_of("path")
    return files.select(
        "path",
        folder_of("path").alias("folder"),
        name.alias("file_name"),
        suffix_of(name).alias("suffix"),
        "size_bytes",
        "modified_at",
    )


def file_format_gate(files: DataFrame) -> DataFrame:
    """path, is_csv: true exactly when the path ends with '.csv'."""
    return files.select("path", is_csv().alias("is_csv"))


def csv_header_scan(files: DataFrame) -> DataFrame:
    """Column names of each CSV object, as written; empty without a header."""
    header = header_or_empty()
    return files.where(is_csv()).select(
        "path", header.alias("header"), F.size(header).cast("int").alias("column_count")
    )


def mandatory_column_gate(files: DataFrame) -> DataFrame:
    """path, accepted, missing_columns for every CSV object."""
    missing = missing_mandatory()
    return files.where(is_csv()).select(
        "path", (F.size(missing) == 0).alias("accepted"), missing.alias("missing_columns")
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Missing and extra names of each CSV header, and whether it is reordered."""
    header = header_or_empty()
    missing = missing_mandatory()
    mandatory_in_file_order = F.array_distinct(
        F.filter(header, lambda name: F.array_contains(mandatory_names(), name))
    )
    reordered = (F.size(missing) == 0) & (mandatory_in_file_order != mandatory_names())
    return files.where(is_csv()).select(
        "path", missing.alias("missing"), extra_names().alias("extra"), reordered.alias("reordered")
    )


def with_verdict(files: DataFrame) -> DataFrame:
    """Add verdict and missing_columns (empty unless the verdict is missing_columns)."""
    missing = missing_mandatory()
    verdict = (
        F.when(~is_csv(), F.lit(WRONG_FORMAT))
        .when(F.size(missing) > 0, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit(ACCEPTED))
    )
    return files.withColumn("verdict", verdict).withColumn(
        "missing_columns",
        F.when(F.col("verdict") == MISSING_COLUMNS, missing).otherwise(F.array().cast("array<string>")),
    )


def accepted_objects(files: DataFrame) -> DataFrame:
    """Landed objects that pass both gates, with their listing columns."""
    return files.where(is_csv() & (F.size(missing_mandatory()) == 0))


def quarantine_rejects(files: DataFrame) -> DataFrame:
    """path, reason, missing_columns of every rejected object."""
    return (
        with_verdict(files)
        .where(F.col("verdict") != ACCEPTED)
        .select("path", F.col("verdict").alias("reason"), "missing_columns")
    )


# Reference SQL (DuckDB) of the gates over the landing listing.
_MANDATORY_LIST = "['customer_id', 'store_id', 'product_name', 'sales_date', 'sales_person_id', 'price', 'quantity', 'total_cost']"

FILE_MANIFEST_SQL = """
SELECT path,
       substring(path, 1, length(path) - length(split_part(path, '/', -1)) - 1) AS folder,
       split_part(path, '/', -1) AS file_name,
       CASE WHEN contains(split_part(path, '/', -1), '.') THEN split_part(split_part(path, '/', -1), '.', -1) ELSE '' END AS suffix,
       size_bytes, modified_at
FROM landing_files
"""

FILE_FORMAT_GATE_SQL = "SELECT path, ends_with(path, '.csv') AS is_csv FROM landing_files"

CSV_HEADER_SCAN_SQL = """
SELECT path, coalesce(header, []::VARCHAR[]) AS header, CAST(len(coalesce(header, []::VARCHAR[])) AS INTEGER) AS column_count
FROM landing_files WHERE ends_with(path, '.csv')
"""

MANDATORY_COLUMN_GATE_SQL = f"""
WITH m AS (
  SELECT path, list_sort(list_filter({_MANDATORY_LIST}, lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) AS missing
  FROM landing_files WHERE ends_with(path, '.csv')
)
SELECT path, len(missing) = 0 AS accepted, missing AS missing_columns FROM m
"""

QUARANTINE_REJECTS_SQL = f"""
WITH m AS (
  SELECT path, ends_with(path, '.csv') AS csv,
         list_sort(list_filter({_MANDATORY_LIST}, lambda x: NOT list_contains(coalesce(header, []::VARCHAR[]), x))) AS missing
  FROM landing_files
)
SELECT path, CASE WHEN NOT csv THEN 'wrong_format' ELSE 'missing_columns' END AS reason,
       CASE WHEN NOT csv THEN []::VARCHAR[] ELSE missing END AS missing_columns
FROM m WHERE NOT csv OR len(missing) > 0
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH h AS (SELECT path, coalesce(header, []::VARCHAR[]) AS header FROM landing_files WHERE ends_with(path, '.csv')),
m AS (
  SELECT path, header,
         list_sort(list_filter({_MANDATORY_LIST}, lambda x: NOT list_contains(header, x))) AS missing,
         list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_MANDATORY_LIST}, x)))) AS extra,
         list_filter(header, lambda x: list_contains({_MANDATORY_LIST}, x)) AS named
  FROM h
)
SELECT path, missing, extra,
       len(missing) = 0 AND list_filter(named, lambda x, i: list_position(named, x) = i) <> {_MANDATORY_LIST} AS reordered
FROM m
"""
