"""Jobs over several runs: against reference SQL, and when runs are repeated."""

import datetime as dt
import os

import pytest
from martworks.operators import graphs
from martworks.plans import catalog
from martworks.operators.enrich import on_enriched
from tests import oracle
from tests.builders import SHOPPERS_SCHEMA, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_persons_and_their_sums_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = catalog.customer_golden_records(spark, base).select("person_id", "customer_ids", "customer_joining_date", "lines", "total_sales")
    want = oracle.rows_of_duck(oracle.duck(base), graphs.CUSTOMER_GOLDEN_RECORDS_SQL)
    assert oracle.diff(oracle.rows_of_spark(found), want) == ""


def test_golden_record_takes_the_newest_details(spark):
    rows = [
        (3, "Ana", "Ray", "old road", "1", "900", dt.date(2020, 1, 1)),
        (5, "ANA", "Ray", None, "2", "9 00", dt.date(2022, 1, 1)),
        (9, None, None, "other road", "3", "900", None),
        (7, None, None, None, None, None, None),
    ]
    sums = spark.createDataFrame([(3, 2, None), (9, 1, 5)], "customer_id long, lines long, total_sales int")
    found = graphs.customer_golden_records(spark.createDataFrame(rows, SHOPPERS_SCHEMA), sums).orderBy("person_id").collect()
    assert [tuple(r) for r in found] == [
        (3, [3, 5, 9], "ANA", "Ray", "old road", "2", "9 00", dt.date(2020, 1, 1), 3, 5),
        (7, [7], None, None, None, None, None, None, 0, None),
    ]
