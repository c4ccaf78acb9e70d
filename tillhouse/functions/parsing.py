"""Parse source strings into ids, quantities, amounts and dates. Unparseable values become null.

Every cast is guarded by a regex, because Spark's casts accept more than the source format allows (`2024` as a
date, control characters around a number), and because a failing cast costs a Java exception per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

from tillhouse.functions.text import ColumnOrName, as_column
from tillhouse.schemas import MONEY

CURRENCY = "USD"

# Java regex syntax: \d is an ASCII digit, \s is ASCII whitespace and \z is the end of input.
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT = r"[eE][+-]?\d+"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
FIXED_POINT_PATTERN = rf"^\s*{_MANTISSA}\s*\z"
NUMBER_PATTERN = rf"^\s*{_MANTISSA}(?:{_EXPONENT})?\s*\z"
DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d?\1\d\d?\z"


def readable_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer with optional sign and padding: `007` and `+7` become 7, `7.0` becomes null."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def readable_quantity(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer in the same format as `readable_id`."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def readable_number(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional exponent, rounded to cents; null if it overflows the money type."""
    text = as_column(text)
    # A decimal cast would expand 1e-999999999 digit by digit, so check scientific notation as a double first.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return (
        when(text.rlike(FIXED_POINT_PATTERN), text)
        .when(text.rlike(NUMBER_PATTERN), when(is_near_zero, "0").otherwise(text))
        .try_cast(MONEY)
    )


def without_currency(text: ColumnOrName) -> Column:
    return replace(text, lit(CURRENCY))


def readable_price(text: ColumnOrName) -> Column:
    """Parse the line total, ignoring the currency code wherever it appears."""
    return readable_number(without_currency(text))


def readable_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in `yyyy-M-d` or `yyyy/M/d` format. Zero padding of month and day is optional."""
    text = as_column(text)
    return when(
        text.rlike(DATE_PATTERN), replace(text, lit("/"), lit("-")).try_cast("date")
    )


# The parser for each source field that is not free text.
FIELD_PARSERS = {
    "saleid": readable_id,
    "productid": readable_id,
    "retailerid": readable_id,
    "quantity": readable_quantity,
    "price": readable_price,
    "saledate": readable_date,
}
