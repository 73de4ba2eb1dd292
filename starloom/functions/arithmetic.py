"""Arithmetic for monetary amounts stored as integers. Quotients and means truncate toward zero."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38, 0)"


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two integers, truncating toward zero. Return null if the divisor is zero."""
    divisor = F.col(divisor) if isinstance(divisor, str) else divisor
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def integer_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Return the truncated mean of the non-null values in a group, or over ``window`` if given."""
    total, count = F.sum(column), F.count(column)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return integer_divide(total, count)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def stable_round(value: Column, scale: int) -> Column:
    """Round a floating-point aggregate half away from zero, independent of summation order.

    The low-order bits of a floating-point sum depend on partitioning. Rounding them off first
    makes the result deterministic for values that lie exactly on a rounding midpoint.
    """
    return F.round(F.round(value, scale + 8), scale)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two integers as ``50%`` or ``33.33%``, or just ``%`` if it is undefined.

    The percentage is rounded half away from zero to two decimal places using exact arithmetic.
    """
    numerator = numerator.cast(WIDE_INTEGER)
    denominator = denominator.cast(WIDE_INTEGER)
    thousandths = integer_divide(numerator * 100_000, denominator).cast(
        "decimal(20, 0)"
    )
    percent_str = F.round(thousandths / 1000, 2).cast("string")
    return F.concat_ws("", F.regexp_replace(percent_str, r"\.00$|0$", ""), F.lit("%"))
