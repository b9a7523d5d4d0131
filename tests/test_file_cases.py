"""File-level cases: gates, folding of extra columns, conversion of bad cells."""

import datetime as dt
from decimal import Decimal

from martworks.operators import conform, gates
from tests.builders import MANDATORY, file_row, line, tables

REORDERED = list(reversed(MANDATORY))


def _files(spark):
    return [
        file_row("in/a/standard.csv"),
        file_row("in/a/reordered.csv", REORDERED),
        file_row("in/a/extras.csv", MANDATORY + ["payment_mode", "coupon"]),
        file_row("in/a/empty_extra.csv", MANDATORY + ["coupon"]),
        file_row("in/a/no_store.csv", [c for c in MANDATORY if c != "store_id"] + ["payment_mode"]),
        file_row("in/a/wrong_case.csv", [c if c != "store_id" else "Store_ID" for c in MANDATORY]),
        file_row("in/a/sales.json", MANDATORY),
        file_row("in/a/sales.CSV", MANDATORY),
        file_row("in/a/header_only.csv"),
        file_row("in/a/zero.csv", None, size=0),
        file_row("in/b/standard.csv"),
    ]


def _lines():
    return [
        line("in/a/standard.csv", 2, "1", "121", "2023-03-03", "1", "5.00"),
        line("in/a/reordered.csv", 2, "1", "121", "2023-03-03", "1", "5.00"),
        line("in/a/extras.csv", 2, "1", "121", "2023-03-03", "1", "5.00", payment_mode="cash", coupon="007"),
        line("in/a/empty_extra.csv", 2, "1", "121", "2023-03-03", "1", "5.00", coupon=""),
        line("in/a/no_store.csv", 2, "1", None, "2023-03-03", "[1, 2, 3]", "5.00", payment_mode="UPI"),
        line("in/a/standard.csv", 3, " 2 ", "121", "2023-02-30", "1", "12e3", quantity="abc"),
        line("in/a/standard.csv", 4, "abc", "", "05/03/2023", "1", "3.0", price="3.0", quantity="3.0"),
        line("in/b/standard.csv", 2, "1", "121", "2023-03-03", "1", "5.00"),
    ]


def test_verdicts(spark):
    t = tables(spark, _files(spark), _lines())
    got = {r.path: (r.verdict, r.missing_columns) for r in gates.with_verdict(t.landing_files).collect()}
    assert got["in/a/standard.csv"] == ("accepted", [])
    assert got["in/a/reordered.csv"] == ("accepted", [])
    assert got["in/a/extras.csv"] == ("accepted", [])
    assert got["in/a/no_store.csv"] == ("missing_columns", ["store_id"])
    assert got["in/a/wrong_case.csv"] == ("missing_columns", ["store_id"])
    assert got["in/a/sales.json"] == ("wrong_format", [])
    assert got["in/a/sales.CSV"] == ("wrong_format", [])
    assert got["in/a/header_only.csv"] == ("accepted", [])
    assert got["in/a/zero.csv"][0] == "missing_columns"
    assert got["in/b/standard.csv"] == ("accepted", [])


def test_quarantine_and_accepted_split_the_listing(spark):
    t = tables(spark, _files(spark), _lines())
    rejected = {r.path for r in gates.quarantine_rejects(t.landing_files).collect()}
    accepted = {r.path for r in gates.accepted_objects(t.landing_files).collect()}
    assert rejected.isdisjoint(accepted)
    assert rejected | accepted == {f[0] for f in _files(spark)}


def test_fold_extra_columns(spark):
    t = tables(spark, _files(spark), _lines())
    got = {(r.path, r.line_no): r.additional_columns for r in conform.fold_extra_columns(t.landed_sales, t.landing_files).collect()}
    assert got[("in/a/extras.csv", 2)] == "007,cash"
    assert got[("in/a/empty_extra.csv", 2)] == ""
    assert got[("in/a/standard.csv", 2)] is None
    assert ("in/a/no_store.csv", 2) not in got


def test_reordered_header_gives_same_row(spark):
    t = tables(spark, _files(spark), _lines())
    rows = {(r.path, r.line_no): r for r in conform.conform_sales_rows(t.landed_sales, t.landing_files).collect()}
    a, b = rows[("in/a/standard.csv", 2)], rows[("in/a/reordered.csv", 2)]
    assert a.asDict() | {"path": None} == b.asDict() | {"path": None}


def test_bad_cells_become_null_and_are_counted(spark):
    t = tables(spark, _files(spark), _lines())
    rows = {(r.path, r.line_no): r for r in conform.conform_sales_rows(t.landed_sales, t.landing_files).collect()}
    r3 = rows[("in/a/standard.csv", 3)]
    assert r3.customer_id == 2 and r3.sales_date is None and r3.quantity is None and r3.total_cost is None
    r4 = rows[("in/a/standard.csv", 4)]
    assert r4.customer_id is None and r4.store_id is None and r4.sales_date is None
    assert r4.price == Decimal("3.00") and r4.quantity is None
    assert rows[("in/a/standard.csv", 2)].sales_date == dt.date(2023, 3, 3)
    counts = {
        (r.path, r.column_name): (r.bad_cells, r.example)
        for r in conform.bad_value_counts(t.landed_sales, t.landing_files).collect()
    }
    assert counts[("in/a/standard.csv", "quantity")] == (2, "3.0")
    assert counts[("in/a/standard.csv", "sales_date")] == (2, "05/03/2023")
    assert ("in/a/standard.csv", "store_id") not in counts  # an empty cell is not a bad value


def test_same_base_name_in_two_folders_are_two_files(spark):
    t = tables(spark, _files(spark), _lines())
    rows = conform.conform_sales_rows(t.landed_sales, t.landing_files).where("line_no = 2").collect()
    assert {r.path for r in rows} >= {"in/a/standard.csv", "in/b/standard.csv"}


def test_header_only_file_has_no_rows(spark):
    t = tables(spark, _files(spark), _lines())
    rows = conform.conform_sales_rows(t.landed_sales, t.landing_files).where("path = 'in/a/header_only.csv'").count()
    assert rows == 0


def test_repeated_lines_are_equal_as_text_and_null_equals_null(spark):
    sale = lambda path, n, **cells: line(path, n, **({"customer_id": "1", "store_id": "121", "sales_date": "2023-05-01", "sales_person_id": "2", "total_cost": "5.00"} | cells))
    empty = dict.fromkeys(("customer_id", "store_id", "sales_date", "sales_person_id", "total_cost", "product", "price", "quantity"))
    rows = [
        sale("a/x.csv", 2), sale("a/x.csv", 3), sale("b/x.csv", 2),
        sale("a/x.csv", 4, customer_id=" 1"), sale("a/x.csv", 5, product="SOAP"),  # equal but for a blank or case
        sale("a/x.csv", 6, store_id=None), sale("b/x.csv", 3, store_id=None),
        sale("a/x.csv", 7, store_id=""), sale("a/x.csv", 8, customer_id="121", store_id=None),
        sale("a/x.csv", 9, **empty), sale("a/x.csv", 10, **empty),
        sale("c/x.txt", 2), sale("c/x.txt", 3, quantity="9"), sale("c/x.txt", 4, quantity="9"),  # not accepted
    ]
    t = tables(spark, [file_row("a/x.csv"), file_row("b/x.csv"), file_row("c/x.txt")], rows)
    found = conform.exact_duplicate_lines(t.landed_sales, t.landing_files).collect()
    assert {(r.customer_id, r.store_id, r.product_name): (r.copies, r.files) for r in found} == {
        ("1", "121", "Soap"): (3, 2),
        ("1", None, "Soap"): (2, 2),
        (None, None, None): (2, 1),
    }
