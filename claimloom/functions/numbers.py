"""Exact sums, means and percentages. Arguments are column names or SQL expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(22,2)"


def sum_money(amount: str) -> Column:
    """Sum a monetary column, returning null if there are no non-null values."""
    return F.expr(f"CAST(sum({amount}) AS {MONEY_SUM_TYPE})")


def sum_money_or_zero(amount: str) -> Column:
    """Sum a monetary column, returning zero if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_SUM_TYPE})")


def count_total(count: str) -> Column:
    """Sum a column of counts, returning zero if there are no non-null values."""
    return F.expr(f"coalesce(sum({count}), 0)")


def count_where(condition: str) -> Column:
    """Count the rows for which `condition` is true."""
    return F.expr(f"count_if({condition})")


def ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide and round half away from zero, returning null if the denominator is zero.

    Decimal division rounds to its own result type, and double rounding can change the last digit.
    Truncating the quotient to `scale` + 1 decimal places avoids this and keeps the digit needed
    for rounding. The numerator may have up to two decimal places.
    """
    factor = 10 ** (scale + 1)
    truncated = f"(CAST({numerator} AS decimal(30,2)) * {factor}) DIV ({denominator})"
    quotient = f"CAST(({truncated}) * {Decimal(1) / factor:f} AS decimal(18,{scale}))"
    return F.expr(f"CASE WHEN ({denominator}) <> 0 THEN {quotient} END")


def percent(part: str, total: str, scale: int) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return ratio(f"CAST({part} AS decimal(26,2)) * 100", total, scale)


def mean(value: str, scale: int) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return ratio(f"sum({value})", f"count({value})", scale)
