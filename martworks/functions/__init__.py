"""Column expressions shared by the operators (all JVM-side built-ins)."""

from martworks.functions.cells import (
    clean_cell,
    full_name,
    month_key,
    parse_date_cell,
    parse_money_cell,
    parse_whole_cell,
    product_key,
)

__all__ = [
    "clean_cell",
    "full_name",
    "month_key",
    "parse_date_cell",
    "parse_money_cell",
    "parse_whole_cell",
    "product_key",
]
