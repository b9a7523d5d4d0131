"""Write intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table of their own.

    Loops use this: what is read has a plan of one scan, and an executor's
    loss costs no more than reading it again. Nothing reads the shuffles that
    made the table any more, so Spark deletes their files at once.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "tables")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
