"""Conform raw landed lines into the typed sales fact.

Lines of accepted objects are kept (an inner join with the accepted part of
the listing, broadcast when the listing is proven small), cells are parsed
with JVM-side expressions and the unexpected columns of each file are folded
into ``additional_columns``. Nothing here runs Python per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.contract import FACT_COLUMNS, LINE_KEY, MANDATORY_COLUMNS
from martworks.functions.cells import (
    clean_cell,
    parse_date_cell,
    parse_money_cell,
    parse_whole_cell,
)
from martworks.operators.gates import accepted_objects, extra_names
from martworks.operators.sizing import MANIFEST_BROADCAST_ROWS, broadcast_if_bounded

# Raw cells checked by type and the parser each one goes through.
TYPED_CELL_PARSERS = {
    "customer_id": lambda c: parse_whole_cell(c, "bigint"),
    "store_id": lambda c: parse_whole_cell(c, "bigint"),
    "sales_date": parse_date_cell,
    "sales_person_id": lambda c: parse_whole_cell(c, "bigint"),
    "price": parse_money_cell,
    "quantity": lambda c: parse_whole_cell(c, "int"),
    "total_cost": parse_money_cell,
}


def extra_cell_columns(lines: DataFrame) -> list[str]:
    """Raw columns of the lines table beyond the line key and mandatory cells, by name."""
    fixed = set(LINE_KEY) | set(MANDATORY_COLUMNS)
    return sorted(c for c in lines.columns if c not in fixed)


def accepted_lines(lines: DataFrame, files: DataFrame, broadcast_listing: bool | None = None) -> DataFrame:
    """Raw lines of accepted objects with the object's header and arrival time.

    ``broadcast_listing`` is the caller's proven size verdict for the accepted
    listing; when None, a bounded count decides.
    """
    accepted = accepted_objects(files).select(
        "path",
        "header",
        F.size(extra_names()).alias("extra_count"),
        F.col("modified_at").alias("file_modified_at"),
    )
    if broadcast_listing is None:
        accepted = broadcast_if_bounded(accepted, MANIFEST_BROADCAST_ROWS)
    elif broadcast_listing:
        accepted = F.broadcast(accepted)
    return lines.join(accepted, "path")


def folded_extras(lines: DataFrame):
    """additional_columns: extra cells in name order joined by ',', NULL cells skipped.

    NULL when the file has no extra column; '' when its only extras are empty.
    """
    extras = extra_cell_columns(lines)
    joined = F.concat_ws(",", *[F.col(c) for c in extras]) if extras else F.lit("")
    return F.when(F.col("extra_count") > 0, joined)


def conform_lines(lines: DataFrame, files: DataFrame, broadcast_listing: bool | None = None) -> DataFrame:
    """Typed fact of accepted objects, plus the file arrival time and raw extras.

    Columns: the nine fact columns with path and line_no, then
    ``file_modified_at``, ``header`` and every raw extra cell (for reports
    that read a payment mode or coupon). Unused columns are pruned by Catalyst.
    """
    raw = accepted_lines(lines, files, broadcast_listing)
    extras = extra_cell_columns(lines)
    return raw.select(
        "path",
        "line_no",
        parse_whole_cell("customer_id", "bigint").alias("customer_id"),
        parse_whole_cell("store_id", "bigint").alias("store_id"),
        clean_cell("product_name").alias("product_name"),
        parse_date_cell("sales_date").alias("sales_date"),
        parse_whole_cell("sales_person_id", "bigint").alias("sales_person_id"),
        parse_money_cell("price").alias("price"),
        parse_whole_cell("quantity", "int").alias("quantity"),
        parse_money_cell("total_cost").alias("total_cost"),
        folded_extras(lines).alias("additional_columns"),
        "file_modified_at",
        "header",
        *extras,
    )


def conform_sales_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The nine-column typed sales fact (with path and line_no) of accepted objects."""
    return conform_lines(lines, files).select(*FACT_COLUMNS)


def fold_extra_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """path, line_no, additional_columns for every line of an accepted object."""
    return accepted_lines(lines, files).select("path", "line_no", folded_extras(lines).alias("additional_columns"))


def bad_value_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per accepted object and typed column: cells holding text that does not parse.

    Bad cells are unpivoted with one ``explode`` of an array that only holds
    the bad cells of the line, then counted with a partial (map-side) aggregate.
    """
    raw = accepted_lines(lines, files)
    bad = F.array(
        *[
            F.when(clean_cell(name).isNotNull() & parse(F.col(name)).isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell")))
            for name, parse in TYPED_CELL_PARSERS.items()
        ]
    )
    return (
        raw.select("path", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
        .groupBy("path", F.col("b.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("bad_cells"), F.min("b.cell").alias("example"))
    )


def exact_duplicate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Raw mandatory-cell combinations that occur on more than one accepted line.

    Few lines repeat, so lines are first counted by a short digest of their
    cells, and only those whose digest repeats are grouped by the cells
    themselves. Unlike lines that share a digest are told apart there.
    """
    raw = accepted_lines(lines, files).select("path", *MANDATORY_COLUMNS, F.xxhash64(*MANDATORY_COLUMNS).alias("digest"))
    repeated = raw.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("digest")
    # A hash join builds on the few repeated digests; a merge join would sort all lines.
    return (
        raw.join(repeated.hint("shuffle_hash"), "digest", "left_semi")
        .groupBy(*MANDATORY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("path").alias("files"))
        .where(F.col("copies") > 1)
    )


def cost_mismatch_lines(fact: DataFrame) -> DataFrame:
    """Conformed lines whose total_cost differs from price x quantity (exact decimals)."""
    expected = (F.col("price") * F.col("quantity")).try_cast("decimal(28,2)")
    return (
        fact.where(F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_cost").isNotNull())
        .select("path", "line_no", "price", "quantity", "total_cost", expected.alias("expected"))
        .where(F.col("total_cost") != F.col("expected"))
        .withColumn("difference", (F.col("total_cost") - F.col("expected")).try_cast("decimal(28,2)"))
    )


# Reference SQL (DuckDB) for the accepted objects and the conformed fact; the
# query SQL of this package builds on these common table expressions.
CONFORMED_FACT_CTES = """
mandatory AS (
  SELECT ['customer_id', 'store_id', 'product_name', 'sales_date', 'sales_person_id', 'price', 'quantity', 'total_cost'] AS names
),
verdicts AS (
  SELECT f.*,
         list_sort(list_filter(m.names, lambda x: NOT list_contains(coalesce(f.header, []::VARCHAR[]), x))) AS missing,
         list_sort(list_distinct(list_filter(coalesce(f.header, []::VARCHAR[]), lambda x: NOT list_contains(m.names, x)))) AS extras
  FROM landing_files f, mandatory m
),
accepted AS (
  SELECT * FROM verdicts WHERE ends_with(path, '.csv') AND len(missing) = 0
),
conformed AS (
  SELECT l.path, l.line_no,
    CASE WHEN regexp_full_match(trim(l.customer_id), '-?[0-9]+') THEN TRY_CAST(trim(l.customer_id) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(trim(l.store_id), '-?[0-9]+') THEN TRY_CAST(trim(l.store_id) AS BIGINT) END AS store_id,
    nullif(trim(l.product_name), '') AS product_name,
    CASE WHEN regexp_full_match(trim(l.sales_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(l.sales_date) AS DATE) END AS sales_date,
    CASE WHEN regexp_full_match(trim(l.sales_person_id), '-?[0-9]+') THEN TRY_CAST(trim(l.sales_person_id) AS BIGINT) END AS sales_person_id,
    CASE WHEN regexp_full_match(trim(l.price), '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(trim(l.price) AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(trim(l.quantity), '-?[0-9]+') THEN TRY_CAST(trim(l.quantity) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(l.total_cost), '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(trim(l.total_cost) AS DECIMAL(18,2)) END AS total_cost,
    CASE WHEN len(a.extras) > 0 THEN concat_ws(',', l.coupon, l.payment_mode) END AS additional_columns,
    a.modified_at AS file_modified_at,
    a.header AS header,
    l.payment_mode AS payment_mode
  FROM landed_sales l JOIN accepted a ON l.path = a.path
)
"""

CONFORM_SALES_ROWS_SQL = (
    "WITH " + CONFORMED_FACT_CTES + """
SELECT path, line_no, customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, additional_columns
FROM conformed
"""
)

FOLD_EXTRA_COLUMNS_SQL = "WITH " + CONFORMED_FACT_CTES + "SELECT path, line_no, additional_columns FROM conformed"

COST_MISMATCH_LINES_SQL = (
    "WITH " + CONFORMED_FACT_CTES + """
SELECT path, line_no, price, quantity, total_cost,
       CAST(price * quantity AS DECIMAL(28,2)) AS expected,
       CAST(total_cost - price * quantity AS DECIMAL(28,2)) AS difference
FROM conformed
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_cost IS NOT NULL AND total_cost <> price * quantity
"""
)

EXACT_DUPLICATE_LINES_SQL = (
    "WITH " + CONFORMED_FACT_CTES + """
SELECT l.customer_id, l.store_id, l.product_name, l.sales_date, l.sales_person_id, l.price, l.quantity, l.total_cost,
       count(*) AS copies, count(DISTINCT l.path) AS files
FROM landed_sales l JOIN accepted a ON l.path = a.path
GROUP BY ALL
HAVING count(*) > 1
"""
)


def resent_file_detection(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Base names held by several landed objects, and whether the copies are identical.

    Every copy is compared with the group's first path (smallest): headers
    must be equal and each of its lines must equal the reference line with
    the same line_no (NULL equals NULL), with equal line counts on both sides.
    Only the lines of re-sent objects take part in the comparison join.
    """
    groups = (
        files.groupBy("file_name")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).cast("int").alias("copies"))
        .where(F.col("copies") >= 2)
    )
    members = (
        files.join(groups.select("file_name", F.col("paths")[0].alias("ref_path")), "file_name")
        .select("file_name", "path", "ref_path", "header")
    )
    members = broadcast_if_bounded(members, MANIFEST_BROADCAST_ROWS)
    cells = [c for c in lines.columns if c not in LINE_KEY]
    member_lines = lines.join(members.select("path", "file_name", "ref_path"), "path")
    ref = member_lines.where(F.col("path") == F.col("ref_path")).select(
        "file_name", "line_no", *[F.col(c).alias("ref_" + c) for c in cells]
    )
    others = member_lines.where(F.col("path") != F.col("ref_path"))
    same = F.lit(True)
    for c in cells:
        same = same & F.col(c).eqNullSafe(F.col("ref_" + c))
    matched = (
        others.join(ref, ["file_name", "line_no"], "left")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_lines"), F.count(F.when(same, 1)).alias("_matched"))
    )
    ref_counts = ref.groupBy("file_name").agg(F.count(F.lit(1)).alias("_ref_lines"))
    ref_headers = members.where(F.col("path") == F.col("ref_path")).select(
        "file_name", F.col("header").alias("_ref_header")
    )
    verdict = (
        members.where(F.col("path") != F.col("ref_path"))
        .join(ref_headers, "file_name")
        .join(ref_counts, "file_name", "left")
        .join(matched, "path", "left")
        .select(
            "file_name",
            (
                F.col("header").eqNullSafe(F.col("_ref_header"))
                & (F.coalesce("_lines", F.lit(0)) == F.coalesce("_ref_lines", F.lit(0)))
                & (F.coalesce("_matched", F.lit(0)) == F.coalesce("_lines", F.lit(0)))
            ).alias("_same"),
        )
        .groupBy("file_name")
        .agg(F.bool_and("_same").alias("identical"))
    )
    return groups.join(verdict, "file_name").select("file_name", "paths", "copies", "identical")

_BAD_CELL_CHECKS = {
    "customer_id": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN CAST(TRY_CAST(trim({c}) AS BIGINT) AS VARCHAR) END",
    "store_id": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN CAST(TRY_CAST(trim({c}) AS BIGINT) AS VARCHAR) END",
    "sales_date": "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_CAST(trim({c}) AS DATE) AS VARCHAR) END",
    "sales_person_id": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN CAST(TRY_CAST(trim({c}) AS BIGINT) AS VARCHAR) END",
    "price": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN CAST(TRY_CAST(trim({c}) AS DECIMAL(18,2)) AS VARCHAR) END",
    "quantity": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN CAST(TRY_CAST(trim({c}) AS INTEGER) AS VARCHAR) END",
    "total_cost": "CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN CAST(TRY_CAST(trim({c}) AS DECIMAL(18,2)) AS VARCHAR) END",
}

BAD_VALUE_COUNTS_SQL = (
    "WITH "
    + CONFORMED_FACT_CTES
    + ", raw AS (SELECT l.* FROM landed_sales l JOIN accepted a ON l.path = a.path), cells AS ("
    + " UNION ALL ".join(
        f"SELECT path, '{name}' AS column_name, {name} AS cell, {check.format(c=name)} AS parsed FROM raw"
        for name, check in _BAD_CELL_CHECKS.items()
    )
    + """)
SELECT path, column_name, count(*) AS bad_cells, min(cell) AS example
FROM cells WHERE cell IS NOT NULL AND trim(cell) <> '' AND parsed IS NULL
GROUP BY path, column_name
"""
)
