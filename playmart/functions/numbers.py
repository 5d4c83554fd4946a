"""Numeric conversions that return null for invalid input instead of failing or overflowing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, column

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def try_cast_int(number: ColumnOrName) -> Column:
    """Cast a 64-bit integer to 32 bits, returning null on overflow."""
    number = column(number)
    return F.when(number.between(INT_MIN, INT_MAX), number).cast("int")


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether text is ASCII digits with an optional sign and optional surrounding spaces."""
    return column(text).rlike(r"\A *[+-]?[0-9]+ *\z")


def parse_int(text: ColumnOrName) -> Column:
    """Parse text as a 32-bit integer: ' 7 ' and '007' give 7; '', '1.5' and overflows give null.

    The format is validated first because a failing ``try_cast`` costs an exception per row, and
    logged-out traffic makes empty ids common.
    """
    return F.when(is_integer_text(text), column(text)).try_cast("int")


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division without converting to floating point."""
    number = column(number)
    truncated = F.call_function("div", number, F.lit(divisor))
    return truncated - (number % divisor < 0).cast("long")


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_positive(number: ColumnOrName) -> Column:
    """Check whether a double is finite and positive, as a valid track length must be."""
    return (column(number) > 0) & is_finite(number)


def sum_positive(number: ColumnOrName) -> Column:
    """Sum a group's finite positive values, returning 0 if it has none."""
    return F.sum(F.when(is_positive(number), column(number)).otherwise(0.0))
