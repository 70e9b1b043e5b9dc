"""Count ratios computed with integer arithmetic, so floating-point error cannot affect alerts."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count / total`` as a percentage, or null if ``total`` is 0.

    The result is rounded to one decimal place, with ties rounded away from zero.
    """
    rounding_offset = when(count < 0, -total).otherwise(total)
    tenths = call_function("div", count * 2000 + rounding_offset, total * 2)
    return when(total > 0, tenths / 10)


def _cross_multiply(
    count: Column, total: Column, threshold: float
) -> tuple[Column, Column]:
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    return (
        count.cast("decimal(30)") * fraction.denominator,
        total.cast("decimal(30)") * fraction.numerator,
    )


def ratio_above(count: Column, total: Column, threshold: float) -> Column:
    """Return whether ``count / total`` is strictly greater than ``threshold``."""
    left, right = _cross_multiply(count, total, threshold)
    return left > right


def ratio_below(count: Column, total: Column, threshold: float) -> Column:
    """Return whether ``count / total`` is strictly less than ``threshold``."""
    left, right = _cross_multiply(count, total, threshold)
    return left < right
