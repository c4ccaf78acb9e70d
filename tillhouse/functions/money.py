"""Monetary measures. Amounts stay decimal throughout, so totals are exact regardless of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillhouse.functions.text import ColumnOrName
from tillhouse.schemas import EXACT_UNIT_PRICE, MONEY_TOTAL, UNIT_PRICE


def unit_price(line_total: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Compute the warehouse unit price, rounded to cents (half away from zero); null on overflow."""
    return try_divide(line_total, quantity).try_cast(UNIT_PRICE)


def exact_unit_price(line_total: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Compute the mart unit price to 13 decimal places; null if the quantity is null or zero."""
    return try_divide(line_total, quantity).cast(EXACT_UNIT_PRICE)


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Scale `amount` by a ratio of two positive integers, with exact rounding to cents (half away from zero)."""
    divisor = denominator.cast("decimal(19,0)") * 2
    dividend = F.abs(amount * 100).cast("decimal(24,0)") * numerator * 2 + denominator
    cents = ((dividend - dividend % divisor) / divisor).cast("decimal(24,0)")
    return (when(amount < 0, -cents).otherwise(cents) / 100).cast(MONEY_TOTAL)
