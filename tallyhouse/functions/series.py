"""Coefficient of variation (CV) and correlation of integer series, such as monthly unit sales, from their sums.

Thresholds are compared in integer arithmetic: six months of equal sales and six of none have a CV of
exactly 1, and floating-point error could put such items on either side of the boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column, or_false
from tallyhouse.functions.ratios import as_fraction, to_wide_integer


def scaled_covariance(
    length: Column | int, sum_xy: ColumnLike, sum_x: ColumnLike, sum_y: ColumnLike
) -> Column:
    """Return the population covariance of two series times their length squared, which is an integer.

    Takes the sum of their products and the sum of each series. Zeros do not affect these sums, so months
    without sales need no rows.
    """
    return to_wide_integer(sum_xy) * length - to_wide_integer(sum_x) * as_column(sum_y)


def coefficient_of_variation(
    scaled_variance: ColumnLike, series_total: ColumnLike
) -> Column:
    """Return the population CV. `scaled_variance` is the `scaled_covariance` of the series with itself."""
    return F.try_divide(F.sqrt(scaled_variance), series_total)


def coefficient_of_variation_at_most(
    scaled_variance: ColumnLike, series_total: ColumnLike, threshold: float
) -> Column:
    threshold_squared = as_fraction(threshold) ** 2
    limit = (
        to_wide_integer(series_total)
        * as_column(series_total)
        * threshold_squared.numerator
    )
    return as_column(scaled_variance) * threshold_squared.denominator <= limit


def correlation(cov_xy: ColumnLike, var_x: ColumnLike, var_y: ColumnLike) -> Column:
    """Return Pearson's r from the scaled covariance and variances, or null if either series is constant."""
    stddev_product = F.sqrt(as_column(var_x).cast("double") * as_column(var_y))
    return F.try_divide(cov_xy, stddev_product)


def correlation_at_least(
    cov_xy: str, var_x: str, var_y: str, threshold: float
) -> Column:
    """Check r >= threshold for a positive threshold. Never null, and exact unless a product overflows 38 digits."""
    threshold_squared = as_fraction(threshold) ** 2
    left = F.try_multiply(
        F.try_multiply(cov_xy, cov_xy), F.lit(threshold_squared.denominator)
    )
    right = F.try_multiply(
        F.try_multiply(var_x, var_y), F.lit(threshold_squared.numerator)
    )
    meets_threshold = F.coalesce(
        left >= right, correlation(cov_xy, var_x, var_y) >= threshold
    )
    return or_false((F.col(cov_xy) > 0) & meets_threshold)


def array_coefficient_of_variation(values: ColumnLike) -> Column:
    """Return the population standard deviation divided by the mean, for a short array of real numbers."""
    count = F.size(values)
    mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), count)
    sum_squared_deviations = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2)
    )
    return F.try_divide(F.sqrt(F.try_divide(sum_squared_deviations, count)), mean)
