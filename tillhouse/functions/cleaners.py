"""Cleaning functions for individual source fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.functions.parsing import readable_date, without_currency
from tillhouse.functions.text import ColumnOrName, as_column, trim

UNKNOWN_LOCATION = "Unknown"
SINGLE_SPACE = " "


def fill_location(location: ColumnOrName) -> Column:
    return coalesce(location, lit(UNKNOWN_LOCATION))


def blank_to_null(text: ColumnOrName, blank_pattern: str | None = None) -> Column:
    """Replace blank values with null. Blank means a single space, or a match for `blank_pattern` instead if given."""
    text = as_column(text)
    is_blank = (
        text == SINGLE_SPACE if blank_pattern is None else text.rlike(blank_pattern)
    )
    return when(~is_blank, text)


def strip_currency(price: ColumnOrName) -> Column:
    """Remove every occurrence of the currency code and trim whitespace."""
    return trim(without_currency(price))


def normalize_date(text: ColumnOrName) -> Column:
    """Convert valid slash-separated dates to ISO format. Other values are left unchanged for validation."""
    text = as_column(text)
    return coalesce(when(text.contains("/"), readable_date(text).cast("string")), text)
