"""One batch of landed objects and the frames every job derives from it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from martworks.functions.cells import month_key
from martworks.operators.conform import conform_lines
from martworks.operators.enrich import Dimensions, dimensions, enrich, of_known_customers, placed_lines, seller_dimension, store_dimension
from martworks.operators.gates import accepted_objects
from martworks.operators.sizing import DIMENSION_BROADCAST_ROWS, row_counts_at_most
from martworks.sources.tables import SalesTables


class SalesBatch:
    """Lazy frames of one batch: conformed fact, dimensions, known and enriched lines.

    Each property is a DataFrame plan built once per batch object; nothing is
    computed until an action runs, and Catalyst prunes the columns a report
    does not use.
    """

    def __init__(self, tables: SalesTables):
        self.tables = tables

    @cached_property
    def small_sides(self) -> dict:
        """Proven-small verdicts for the accepted listing, stores and sellers (one bounded job)."""
        t = self.tables
        return row_counts_at_most(
            {
                "listing": accepted_objects(t.landing_files).select("path"),
                "stores": store_dimension(t.shops),
                "sellers": seller_dimension(t.sellers),
            },
            DIMENSION_BROADCAST_ROWS,
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Conformed lines of accepted objects (with file arrival time and raw extras)."""
        return conform_lines(self.tables.landed_sales, self.tables.landing_files, self.small_sides["listing"])

    @cached_property
    def dims(self) -> Dimensions:
        return dimensions(self.tables.shoppers, self.tables.shops, self.tables.sellers, self.small_sides)

    @cached_property
    def placed(self) -> DataFrame:
        """Fact lines whose store and seller are known, to be aggregated before customers are looked up."""
        return placed_lines(self.fact, self.dims).withColumn("sales_month", month_key("sales_date"))

    @cached_property
    def known(self) -> DataFrame:
        """Fact lines whose customer, store and seller are all known (fact columns only)."""
        return of_known_customers(self.placed, self.dims)

    @cached_property
    def enriched(self) -> DataFrame:
        """Known lines widened with every dimension attribute and the month key."""
        return enrich(self.fact, self.dims).withColumn("sales_month", month_key("sales_date"))

