"""Run-scoped and partitioned outputs read back as written."""

from martworks.sources import sinks


def test_rewriting_a_run_without_rows_empties_it(spark, scratch):
    rows = spark.range(5)
    for run in ("a", "b"):
        sinks.write_run_partition(rows, f"{scratch}/out", run)
    sinks.write_run_partition(rows.limit(0), f"{scratch}/out", "a")
    assert sinks.read_run(spark, f"{scratch}/out", "a").count() == 0
    assert sinks.read_run(spark, f"{scratch}/out", "b").count() == 5


def test_only_an_empty_run_still_has_its_columns(spark, scratch):
    sinks.write_run_partition(spark.range(0), f"{scratch}/out", "a")
    assert sinks.read_run(spark, f"{scratch}/out", "a").columns == ["id", "run_id"]


def test_partitioned_output_keeps_every_row(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "if(id % 10 = 0, '2024-02', '2024-01') as sales_month", "121L as store_id")
    sinks.write_partitioned(rows, f"{scratch}/out", ["sales_month", "store_id"])
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 1000 and back.where("sales_month = '2024-02'").count() == 100
