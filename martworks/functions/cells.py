"""Parsing of raw CSV cells and the small derived keys the marts group by.

Every helper returns a Column built from Spark built-ins, so the whole
conform step stays inside whole-stage code generation. Regular expressions
decide the accepted text shapes first; ``try_cast`` / ``try_to_date`` then
turn out-of-range values into NULL instead of failing under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes of raw cells.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell(c) -> Column:
    """Trim leading and trailing blanks; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_whole_cell(c, type_name: str = "bigint") -> Column:
    """Optional '-' then digits, within the range of ``type_name``; else NULL."""
    t = clean_cell(c)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast(type_name))


def parse_money_cell(c, type_name: str = "decimal(18,2)") -> Column:
    """Optional '-', digits and at most two decimals; else NULL."""
    t = clean_cell(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(type_name))


def parse_date_cell(c) -> Column:
    """A real calendar date written yyyy-MM-dd; anything else is NULL."""
    t = clean_cell(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def exact_date(c) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, without any blank; anything else is NULL."""
    return F.when(_col(c).rlike(ISO_DATE_PATTERN), F.try_to_date(_col(c), "yyyy-MM-dd"))


def month_key(c) -> Column:
    """yyyy-MM text of a date; NULL for a NULL date."""
    return F.date_format(_col(c), "yyyy-MM")


def full_name(first, last) -> Column:
    """First and last name joined by one blank; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def product_key(c) -> Column:
    """Product name trimmed and lower-cased; inner blanks are kept."""
    return F.lower(F.trim(_col(c)))
