"""Published outputs: what is read back equals the mart it was written from, types included."""

import os

import pytest

from martworks.plans import catalog
from martworks.sources.tables import load_tables
from tests import oracle


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "published, mart",
    [
        ("detail_marts_publish", "sales_team_detail_mart"),
        ("archive_processed", "conform_sales_rows"),
        ("customer_mart_publish", "customer_monthly_sales"),
        ("sales_team_mart_publish", "sales_team_incentive"),
    ],
)
def test_published_rows_equal_the_mart(spark, base, published, mart):
    got = getattr(catalog, published)(spark, base).drop("run_id")
    want = getattr(catalog, mart)(spark, base)
    assert sorted(got.dtypes) == sorted(want.dtypes)
    assert oracle.diff(oracle.rows_of_spark(got.select(want.columns)), oracle.rows_of_spark(want)) == ""


def test_snapshots_and_database_hold_every_row_once(spark, base):
    marts = {"customer_monthly_sales": catalog.customer_monthly_sales(spark, base), "sales_team_incentive": catalog.sales_team_incentive(spark, base)}
    counts = {name: mart.count() for name, mart in marts.items()}
    got = {(r.run, r.mart): r.rows for r in catalog.snapshot_publish(spark, base).collect()}
    assert got == {(run, name): n for run in ("r1", "r2") for name, n in counts.items()}
    totals = {r.table_name: (r.rows, r.total) for r in catalog.mart_database_append(spark, base).collect()}
    for table, name in (("customers_data_mart", "customer_monthly_sales"), ("sales_team_data_mart", "sales_team_incentive")):
        assert totals[table] == (counts[name], marts[name].agg({"total_sales": "sum"}).first()[0])


def test_rejects_and_ledger_are_written(spark, base):
    rejected = {r.path for r in catalog.quarantine_rejects(spark, base).collect()}
    assert rejected == {r.path for r in catalog.batch_load_run(spark, base).collect() if r.verdict != "accepted"}
    opened, pending = catalog.audit_open_run(spark, base).collect(), catalog.pending_files(spark, base).count()
    assert len({r.id for r in opened}) == len(opened) == pending
    book = load_tables(spark, base).load_audit
    closed = catalog.audit_close_run(spark, base)
    assert closed.count() == book.count() + pending
    assert closed.subtract(book.select(closed.columns)).where("status = 'I'").count() == pending
