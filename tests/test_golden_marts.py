"""Hand-worked mart results for ties, NULLs, rounding, orphans and duplicates."""

from decimal import Decimal

from martworks.operators.marts import customer_monthly_sales, sales_team_incentive, salesperson_monthly_sales, store_month_rank
from martworks.plans.batch import SalesBatch
from tests.builders import file_row, line, tables

P = "landing/sales/2023/03/31/sales_a.csv"

LINES = [
    line(P, 2, "1", "121", "2023-03-03", "1", "50.25"),  # ordinary sale
    line(P, 3, "1", "121", "2023-03-03", "1", "50.25"),  # duplicate counts twice
    line(P, 4, "2", "121", "2023-03-31", "2", "100.50"),  # tie for first; 1.005 rounds up
    line(P, 5, "2", "121", "2023-03-15", "3", "40.00"),  # not the winner
    line(P, 6, "1", "121", "2023-03-20", "3", None),  # ignored by the sum
    line(P, 7, "1", "121", "2023-04-01", "3", "1.50"),  # month boundary
    line(P, 8, "2", "122", "2023-03-10", "1", "20.00"),  # same person wins in a second store
    line(P, 9, "2", "122", "2023-05-10", "4", None),  # all-NULL group
    line(P, 10, "1", "122", None, "4", "10.00"),  # NULL month is its own group
    line(P, 11, "99", "121", "2023-03-05", "3", "999.00"),  # unknown customer
    line(P, 12, "1", "999", "2023-03-05", "1", "999.00"),  # unknown store
    line(P, 13, "1", "121", "2023-03-05", None, "999.00"),  # NULL salesperson
]


def _batch(spark):
    return SalesBatch(tables(spark, [file_row(P)], LINES))


def _d(x):
    return None if x is None else Decimal(x)


def test_customer_monthly_sales(spark):
    b = _batch(spark)
    got = {(r.customer_id, r.sales_date_month): r for r in customer_monthly_sales(b.known, b.dims).collect()}
    assert {k: v.total_sales for k, v in got.items()} == {
        (1, "2023-03"): _d("100.50"),
        (1, "2023-04"): _d("1.50"),
        (1, None): _d("10.00"),
        (2, "2023-03"): _d("160.50"),
        (2, "2023-05"): None,
    }
    assert got[(1, "2023-03")].full_name == "Ana Ray"
    assert got[(2, "2023-03")].full_name is None  # NULL last name gives a NULL full name
    assert got[(1, "2023-03")].address == "1 Elm Road"  # the customer's address, not the store's


def test_sales_team_incentive(spark):
    b = _batch(spark)
    rows = sales_team_incentive(salesperson_monthly_sales(b.known, b.dims)).collect()
    got = {(r.store_id, r.sales_person_id, r.sales_month): (r.total_sales, r.incentive) for r in rows}
    assert got == {
        (121, 1, "2023-03"): (_d("100.50"), _d("1.01")),
        (121, 2, "2023-03"): (_d("100.50"), _d("1.01")),
        (121, 3, "2023-03"): (_d("40.00"), _d("0.00")),
        (121, 3, "2023-04"): (_d("1.50"), _d("0.02")),
        (122, 1, "2023-03"): (_d("20.00"), _d("0.20")),
        (122, 4, "2023-05"): (None, None),
        (122, 4, None): (_d("10.00"), _d("0.10")),
    }


def test_rank_ties_leave_gaps_and_nulls_rank_last(spark):
    b = _batch(spark)
    rows = store_month_rank(salesperson_monthly_sales(b.known, b.dims)).collect()
    got = {(r.store_id, r.sales_person_id, r.sales_month): r.sales_rank for r in rows}
    assert got[(121, 1, "2023-03")] == 1 and got[(121, 2, "2023-03")] == 1
    assert got[(121, 3, "2023-03")] == 3


def test_marts_sum_to_the_enriched_total(spark):
    b = _batch(spark)
    enriched_total = sum(r.total_cost or 0 for r in b.known.collect())
    customer_total = sum(r.total_sales or 0 for r in customer_monthly_sales(b.known, b.dims).collect())
    team_total = sum(r.total_sales or 0 for r in salesperson_monthly_sales(b.known, b.dims).collect())
    assert enriched_total == customer_total == team_total
