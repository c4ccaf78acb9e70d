"""The three validation rules for source rows. Rules never return null: a missing value fails validation."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from tillhouse.functions.parsing import (
    CURRENCY,
    readable_date,
    readable_price,
    readable_quantity,
)
from tillhouse.functions.text import ColumnOrName, as_column, trim


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def valid_date(text: ColumnOrName) -> Column:
    """Check that the value parses as a date, in any year."""
    return readable_date(text).isNotNull()


def valid_quantity(text: ColumnOrName) -> Column:
    """Check that the value is a positive integer without a sign."""
    text = as_column(text)
    return holds(~text.contains("+") & (readable_quantity(text) > 0))


def valid_price(text: ColumnOrName) -> Column:
    """Check that the price is at least one cent. A currency code is allowed only if the value ends with one."""
    text = as_column(text)
    is_currency_valid = ~text.contains(CURRENCY) | trim(text).endswith(CURRENCY)
    return holds(is_currency_valid & (readable_price(text) > 0))


class Rule(NamedTuple):
    name: str
    field: str
    passes: Callable[[ColumnOrName], Column]


RULES = (
    Rule("date", "saledate", valid_date),
    Rule("quantity", "quantity", valid_quantity),
    Rule("price", "price", valid_price),
)


def row_is_valid() -> Column:
    """Check that a source row passes every validation rule."""
    date_ok, quantity_ok, price_ok = (rule.passes(rule.field) for rule in RULES)
    return date_ok & quantity_ok & price_ok


def failed_rules() -> Column:
    """Return the comma-separated names of the rules a row fails, or an empty string for a valid row."""
    return concat_ws(
        ",", *(when(~rule.passes(rule.field), rule.name) for rule in RULES)
    )
