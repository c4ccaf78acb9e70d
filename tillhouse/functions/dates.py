"""Date and calendar expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    quarter,
    trunc,
    unix_micros,
    weekday,
    year,
)

from tillhouse.functions.text import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_SATURDAY = 5


def truncating_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return call_function("div", dividend, lit(divisor))


def utc_date(timestamp: ColumnOrName) -> Column:
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, MICROS_PER_DAY)
    return date_from_unix_date(
        truncating_divide(midnight_micros, MICROS_PER_DAY).cast("int")
    )


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def is_weekend(date_col: ColumnOrName) -> Column:
    return weekday(date_col) >= _SATURDAY


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension columns. Weekdays start at 0 for Monday; names are in English."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "day_of_week": weekday(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "month_name": date_format(date_col, "MMMM"),
        "is_weekend": is_weekend(date_col),
    }
