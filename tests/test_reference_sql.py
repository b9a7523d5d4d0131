"""Every job that SQL can state matches its DuckDB reference query."""

import inspect
import os

import pytest

from martworks.oracle_sql import REFERENCE_SQL
from martworks.plans import catalog
from tests import oracle

# Jobs checked on the dirty copy (NULLs, repeats) as well as the smallest scale.
CORE = [
    "conform_sales_rows",
    "star_enrich",
    "customer_monthly_sales",
    "sales_team_incentive",
    "orphan_sales_report",
    "bad_value_counts",
]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    got = oracle.rows_of_spark(getattr(catalog, name)(spark, base))
    want = oracle.rows_of_duck(oracle.duck(base), REFERENCE_SQL[name])
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("name", [n for n in CORE if n in REFERENCE_SQL])
def test_matches_reference_sql_on_dirty_copy(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    got = oracle.rows_of_spark(getattr(catalog, name)(spark, base))
    want = oracle.rows_of_duck(oracle.duck(base), REFERENCE_SQL[name])
    assert oracle.diff(got, want) == ""


def test_every_reference_has_a_job():
    for name in REFERENCE_SQL:
        fn = getattr(catalog, name)
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
