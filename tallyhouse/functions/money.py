"""Monetary expressions. Amounts are held as integer cents so that totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column

CENTS_PER_UNIT = 100


def to_cents(amount: ColumnLike) -> Column:
    """Convert an amount to the nearest integer number of cents, or null if it is not finite."""
    return F.rint(as_column(amount) * CENTS_PER_UNIT).try_cast("bigint")


def from_cents(cents: ColumnLike) -> Column:
    return as_column(cents) / float(CENTS_PER_UNIT)


def amount_per(cents: ColumnLike, count: ColumnLike) -> Column:
    """Return the average amount per user, order or unit, or null if the count is 0."""
    return from_cents(F.try_divide(cents, count))
