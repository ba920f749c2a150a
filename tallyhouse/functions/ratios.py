"""Ratios that return null on division by zero, and threshold comparisons that are exact at the boundary."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column

WIDE_INTEGER = "decimal(38,0)"


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return F.try_divide(numerator, denominator)


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def to_wide_integer(value: ColumnLike) -> Column:
    """Cast an integer to decimal(38,0), for products that would overflow 64 bits."""
    return as_column(value).cast(WIDE_INTEGER)


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction: 0.8 becomes 4/5, not its floating-point approximation."""
    return Fraction(str(threshold))


def _cross_multiplied_difference(
    numerator: ColumnLike, denominator: ColumnLike, threshold: float
) -> Column:
    fraction = as_fraction(threshold)
    return (
        to_wide_integer(numerator) * fraction.denominator
        - to_wide_integer(denominator) * fraction.numerator
    )


def share_at_most(
    numerator: ColumnLike, denominator: ColumnLike, threshold: float
) -> Column:
    """Check numerator / denominator <= threshold in integer arithmetic. The denominator must be positive."""
    return _cross_multiplied_difference(numerator, denominator, threshold) <= 0


def share_at_least(
    numerator: ColumnLike, denominator: ColumnLike, threshold: float
) -> Column:
    """Check numerator / denominator >= threshold in integer arithmetic. The denominator must be positive."""
    return _cross_multiplied_difference(numerator, denominator, threshold) >= 0


def rounded_percent(
    numerator: ColumnLike, denominator: ColumnLike, digits: int
) -> Column:
    """Return the ratio of two positive integers as a percentage, rounded half up in integer arithmetic."""
    scale = 10**digits
    dividend = to_wide_integer(numerator) * (2 * 100 * scale) + to_wide_integer(
        denominator
    )
    return F.call_function(
        "div", dividend, F.nullifzero(to_wide_integer(denominator) * 2)
    ) / float(scale)
