"""The tables one load reads: landing listing, landed lines, dimensions, ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "landing_files",
    "landed_sales",
    "shoppers",
    "shops",
    "sellers",
    "products",
    "load_audit",
)


class SalesTables:
    """DataFrames of one location, bound on first use.

    landing_files: one row per landed object (path, file_name, size_bytes,
        modified_at, header).
    landed_sales: one row per CSV data line with raw text cells.
    shoppers, shops, sellers, products: customer, store, sales-team and
        product dimensions.
    load_audit: the load ledger.

    Frames can be given directly, or produced by ``loader(name)`` the first
    time a job asks for them, so a job only binds the tables it reads.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = {k: v for k, v in frames.items() if v is not None}

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._frames:
            if self._loader is None:
                return None
            self._frames[name] = self._loader(name)
        return self._frames[name]

    landing_files = property(lambda self: self._get("landing_files"))
    landed_sales = property(lambda self: self._get("landed_sales"))
    shoppers = property(lambda self: self._get("shoppers"))
    shops = property(lambda self: self._get("shops"))
    sellers = property(lambda self: self._get("sellers"))
    products = property(lambda self: self._get("products"))
    load_audit = property(lambda self: self._get("load_audit"))

    def with_files(self, landing_files: DataFrame) -> "SalesTables":
        """The same tables restricted to another set of landed objects."""
        return SalesTables(self._loader, **{**self._frames, "landing_files": landing_files})


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, base_dir: str) -> SalesTables:
    """Bind the tables of a location; each is read when a job first uses it."""
    return SalesTables(lambda name: read_table(spark, base_dir, name))
