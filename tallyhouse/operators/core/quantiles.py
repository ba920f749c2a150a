"""Exact percentiles by distributed ranking.

Unlike Spark's `percentile`, this does not hold all distinct values of a group in one task's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.core.ranking import with_running_totals


def rank_distinct_values(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its count and cumulative count.

    Each value occupies the zero-based sorted positions [`copies_running` - `copies`, `copies_running`).
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*by, value_col).agg(F.count("*").alias("copies"))
    return with_running_totals(counts_df, [value_col], by, ["copies"]).drop(
        "position", "group_size"
    )


def percentile_of_ranked(value_col: str, fraction: float) -> Column:
    """Aggregate the output of `rank_distinct_values` to the interpolated value at position fraction * (n - 1)."""
    position = (F.col("copies_total") - 1) * fraction
    values = F.col(value_col)
    cumulative_count = F.col("copies_running")
    lower = F.min(F.when(cumulative_count > F.floor(position), values))
    upper = F.min(F.when(cumulative_count > F.ceil(position), values))
    return lower + (upper - lower) * F.max(position % 1)


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with an exact percentile column for each entry in `fractions`."""
    columns = [
        percentile_of_ranked(value_col, q).alias(name) for name, q in fractions.items()
    ]
    return rank_distinct_values(df, value_col, by).groupBy(*by).agg(*columns)
