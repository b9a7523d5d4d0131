"""Dimension tables from text extracts, for when no database is at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.functions.cells import exact_date

# The columns of each dimension that hold dates, and those that hold times.
DATES = {
    "shoppers": ("customer_joining_date",),
    "shops": ("store_opening_date",),
    "sellers": ("joining_date",),
    "products": ("expiry_date",),
}
TIMES = {"products": ("created_date", "updated_date")}


def typed_dimension(name: str, extract: DataFrame) -> DataFrame:
    """The dimension ``name`` with its text dates as dates, and as timestamps at 00:00 where it holds times.

    Text that is no real date in the form yyyy-MM-dd becomes NULL.
    """
    dates = {c: exact_date(c) for c in DATES[name]}
    return extract.withColumns(dates | {c: exact_date(c).cast("timestamp") for c in TIMES.get(name, ())})


def load_extracts(extracts: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write all dimensions, typed, as Parquet under ``folder`` and return them by name."""
    loaded = {}
    for name, extract in extracts.items():
        typed = typed_dimension(name, extract)
        typed.write.mode("overwrite").parquet(f"{folder}/{name}")
        loaded[name] = extract.sparkSession.read.schema(typed.schema).parquet(f"{folder}/{name}")
    return loaded
