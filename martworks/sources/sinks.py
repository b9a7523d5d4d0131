"""Writers and readers of the job outputs: Parquet marts, run snapshots, JDBC tables.

Every output of a run is written so that writing it again replaces exactly
that run's data:

* run-scoped outputs live under ``<root>/<name>/run_id=<id>`` and are written
  with dynamic partition overwrite, so a retry replaces its own partition and
  leaves other runs alone;
* JDBC appends first delete the run's rows (one statement on the driver),
  then append, so a retried append does not duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet dataset (no partitioning)."""
    df.write.mode(mode).parquet(path)


# What each export format needs so that a mart reads back as it was: blanks, quotes and nulls in text.
EXPORT_OPTIONS = {
    "csv": {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    "json": {},
    "orc": {},
}

# What an empty text is read as from CSV files before it is made empty again.
EMPTY_MARK = "\0"


def export(df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Replace the files of ``df`` under ``root`` in each export format; return what they hold, by format.

    In CSV files a null is an empty cell and an empty text a pair of quotes.
    """
    back = {}
    for name, options in EXPORT_OPTIONS.items():
        df.write.mode("overwrite").format(name).options(**options).save(f"{root}/{name}")
        # Spark's CSV reader takes a pair of quotes for a null too, unless it stands for some other text.
        reader = df.sparkSession.read.format(name).options(**options, **({"emptyValue": EMPTY_MARK} if name == "csv" else {}))
        rows = reader.schema(df.schema).load(f"{root}/{name}")
        texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)] if name == "csv" else []
        back[name] = rows.withColumns({c: F.when(F.col(c) != EMPTY_MARK, F.col(c)).when(F.col(c).isNotNull(), "") for c in texts})
    return back


def write_partitioned(df: DataFrame, path: str, keys: list[str] | tuple[str, ...], max_records_per_file: int = 5_000_000) -> None:
    """Replace the dataset at ``path`` with ``df`` partitioned by ``keys`` (in order).

    Rows are first clustered by the partition keys so each folder gets few
    files; a folder with much more than its share is split over several tasks.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*keys)
        .parquet(path)
    )


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly partitioned) dataset with the given schema.

    Passing the schema keeps partition columns at their mart types (a bigint
    key would otherwise be re-inferred as int from the folder names).
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_run_partition(df: DataFrame, root: str, run_id: str) -> None:
    """Write ``df`` as the ``run_id`` partition of ``root``, replacing only that partition.

    A run without rows leaves an empty partition, so what an earlier attempt
    wrote goes and readers still find the columns.
    """
    df.drop("run_id").write.mode("overwrite").parquet(f"{root}/run_id={run_id}")


def read_run(spark: SparkSession, root: str, run_id: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one run from a run-partitioned dataset (partition pruning on run_id)."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())]))
    return reader.parquet(root).where(F.col("run_id") == run_id)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# JDBC -----------------------------------------------------------------------------


def embedded_database_url(name: str) -> str:
    """URL of an in-process Derby database (no server, lives in the driver JVM)."""
    return f"jdbc:derby:memory:{name};create=true"


def _connection(spark: SparkSession, url: str, properties: dict | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, candidate, None)
        if rs.next():
            return True
    return False


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    run_id: str | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to a database table; a failed write raises.

    With ``run_id`` the rows carry a ``run_id`` column and any earlier rows of
    that run are deleted first, so retrying a run leaves one copy.
    """
    spark = df.sparkSession
    if run_id is not None:
        df = df.withColumn("run_id", F.lit(run_id))
        conn = _connection(spark, url, properties)
        try:
            if _table_exists(conn, table):
                dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
                column = dialect.quoteIdentifier("run_id")
                stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {column} = ?")
                stmt.setString(1, run_id)
                stmt.executeUpdate()
                if not conn.getAutoCommit():
                    conn.commit()
        finally:
            conn.close()
    writer_df = df if num_partitions is None else df.coalesce(num_partitions)
    options = {"batchsize": str(batch_size), **{k: str(v) for k, v in (properties or {}).items()}}
    if run_id is not None:
        # A bounded text type keeps the run id comparable in every database
        # (some map unbounded strings to CLOB, which cannot be compared).
        options.setdefault("createTableColumnTypes", "run_id VARCHAR(128)")
    writer_df.write.mode("append").options(**options).jdbc(url, table)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a whole database table (predicate pushdown off: Derby CLOB text cannot be compared)."""
    options = {"pushDownPredicate": "false", **{k: str(v) for k, v in (properties or {}).items()}}
    return spark.read.options(**options).jdbc(url, table)
