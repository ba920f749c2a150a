"""Two-sample hypothesis tests implemented as aggregations.

Units are aggregated to a count, sum and sum of squares per arm, for any number of metrics in one pass.
The sums are exact integers (of cents or 0/1 flags), so they can be added and subtracted without
rounding error, and the tests only need a few aggregated rows. Differences are test minus control.
Undefined results are null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import distributions
from tallyhouse.functions.columns import ColumnLike, as_column, explode_records, or_zero
from tallyhouse.functions.money import CENTS_PER_UNIT
from tallyhouse.functions.ratios import ratio, to_wide_integer
from tallyhouse.operators.core.frames import create_literal_df, union_by_name

CONTROL, TEST = "control", "test"
ARMS = (CONTROL, TEST)
MOMENTS = ("n", "sum", "squares")
READOUT_COLUMNS = ("control_n", "test_n", "control_value", "test_value", "difference")


@dataclass(frozen=True)
class Metric:
    """A rate (boolean `value`) or mean (`value` in cents) over the units matching the `among` filter.

    If `per` is set, the denominator is the sum of that column instead of the number of units. The items
    it counts were not individually randomised, so such a metric is reported but not tested.
    """

    name: str
    value: ColumnLike
    is_rate: bool
    among: ColumnLike | None = None
    per: ColumnLike | None = None

    def label(self) -> dict:
        return {"metric": self.name, "is_rate": self.is_rate}

    def contribution(self) -> dict:
        """Return the expressions for one unit's contribution to its arm's moments."""
        value = as_column(self.value).cast("bigint")
        return self.label() | {
            "counted": True if self.among is None else as_column(self.among),
            "n": 1 if self.per is None else as_column(self.per),
            "sum": value,
            "squares": to_wide_integer(value) * value if self.per is None else None,
        }


def explode_metrics(
    units: DataFrame, metrics: Sequence[Metric], *keep_cols: str
) -> DataFrame:
    """Return one row per unit and applicable metric, ready to aggregate into moments."""
    metric_rows = units.select(
        *keep_cols, explode_records(metric.contribution() for metric in metrics)
    )
    return metric_rows.filter("counted").drop("counted")


def arm_moment_aggs(arm: str = "ab_group", arms: Sequence[str] = ARMS) -> list[Column]:
    """Return the `<arm>_n`, `<arm>_sum` and `<arm>_squares` aggregates for `explode_metrics` output."""
    aggs = []
    for arm_name in arms:
        n, total, squares = (
            F.sum(F.when(F.col(arm) == arm_name, F.col(moment))) for moment in MOMENTS
        )
        aggs += [
            or_zero(n).alias(f"{arm_name}_n"),
            total.alias(f"{arm_name}_sum"),
            squares.alias(f"{arm_name}_squares"),
        ]
    return aggs


def compute_metric_moments(
    units: DataFrame, metrics: Sequence[Metric], arm: str = "ab_group"
) -> DataFrame:
    """Return one row of moments per `metric` for `compare_arms`, including metrics with no units."""
    metric_labels = create_literal_df(
        units.sparkSession, [metric.label() for metric in metrics]
    )
    metric_rows = union_by_name([explode_metrics(units, metrics, arm), metric_labels])
    return metric_rows.groupBy("metric", "is_rate").agg(*arm_moment_aggs(arm))


def _variance_of_mean(arm: str) -> Column:
    """Return the variance of an arm's mean, using p(1 - p) for rates and the sample variance for means."""
    n, total, squares = (F.col(f"{arm}_{moment}") for moment in MOMENTS)
    variance_numerator = (squares * n - to_wide_integer(total) * total).cast("double")
    return ratio(
        variance_numerator, F.pow(n, 2) * F.when(F.col("is_rate"), n).otherwise(n - 1)
    )


def compare_arms(moments: DataFrame) -> DataFrame:
    """Run a pooled z-test (no continuity correction) for rates and Welch's t-test for means.

    Adds `control_value`, `test_value`, `difference`, `relative_lift`, the unpooled `standard_error`,
    `freedom` (degrees of freedom), `statistic` and the two-sided `p_value` to each row of moments.
    """
    is_rate = F.col("is_rate")
    scale = F.when(is_rate, 1).otherwise(CENTS_PER_UNIT)
    control_n = F.col("control_n")
    test_n = F.col("test_n")
    control_mean_var = F.col("control_error")
    test_mean_var = F.col("test_error")
    arm_stats = moments.withColumns(
        {f"{arm}_value": ratio(f"{arm}_sum", f"{arm}_n") / scale for arm in ARMS}
        | {f"{arm}_error": _variance_of_mean(arm) for arm in ARMS}
    )

    difference = F.col("test_value") - F.col("control_value")
    standard_error = F.sqrt(control_mean_var + test_mean_var) / scale
    pooled_rate = ratio(F.col("control_sum") + F.col("test_sum"), control_n + test_n)
    pooled_se = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * ratio(ratio(control_n + test_n, control_n), test_n)
    )
    degrees_of_freedom = ratio(
        (control_mean_var + test_mean_var) ** 2,
        ratio(control_mean_var**2, control_n - 1) + ratio(test_mean_var**2, test_n - 1),
    )
    results = arm_stats.withColumns(
        {
            "difference": difference,
            "relative_lift": ratio(difference, "control_value"),
            "standard_error": standard_error,
            "freedom": degrees_of_freedom,
            "statistic": ratio(
                difference, F.when(is_rate, pooled_se).otherwise(standard_error)
            ),
        }
    )

    statistic = F.col("statistic")
    p_value = F.when(
        is_rate, 2 * distributions.normal_upper_tail(F.abs(statistic))
    ).otherwise(distributions.student_two_sided_tail(statistic, F.col("freedom")))
    return results.withColumn("p_value", distributions.zero_negligible_p_value(p_value))


def with_confidence_interval(results: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add `ci_low` and `ci_high` for the difference: Wald for rates, Welch's t for means."""
    critical_value = F.when(
        F.col("is_rate"), distributions.normal_critical_value(confidence)
    ).otherwise(distributions.student_critical_value(confidence, F.col("freedom")))
    difference = F.col("difference")
    margin = F.col("margin")
    return results.withColumn(
        "margin", critical_value * F.nullifzero("standard_error")
    ).withColumns({"ci_low": difference - margin, "ci_high": difference + margin})
