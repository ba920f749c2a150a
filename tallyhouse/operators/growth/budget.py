"""Reallocation of a fixed ad budget across channels, with expected ROI.

Channels have diminishing returns, so revenue is modelled as proportional to spend ** elasticity, with
`elasticity` below 1. The optimal allocation then gives each channel a weight of
spend * (revenue / spend) ** (1 / (1 - elasticity)). Because this is an extrapolation, only the `movable`
share of the budget is reallocated, and no channel loses more than that share. Expected revenue is
concave in the allocation, so the total never falls below current revenue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.functions.columns import first_match, sum_or_zero
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.growth.attribution import build_daily_cohorts_with_spend
from tallyhouse.operators.growth.cohorts import CohortSettings, aggregate_cohort_revenue

# Relative spend changes within this tolerance are reported as "hold".
_HOLD_TOLERANCE = 0.05


def aggregate_paid_channels(
    users: DataFrame, orders: DataFrame, costs: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Aggregate `spend`, `users` and `revenue` over mature cohort months for each channel with spend.

    Includes spend on days and in channels that acquired no users.
    """
    cohorts = union_by_name(
        [
            build_daily_cohorts_with_spend(users, costs),
            aggregate_cohort_revenue(users, orders, settings),
        ]
    )
    channels = cohorts.filter(settings.is_mature()).groupBy(
        F.col("first_channel").alias("channel")
    )
    return channels.agg(
        sum_or_zero("users").alias("users"),
        from_cents(sum_or_zero("spend_cents")).alias("spend"),
        from_cents(sum_or_zero("revenue_cents")).alias("revenue"),
    ).filter(F.col("spend") > 0)


def reallocate_budget(
    channels: DataFrame, movable: float = 0.5, elasticity: float = 0.7
) -> DataFrame:
    """Return current and proposed spend and ROI per channel, with overall ROI repeated on every row."""
    if not (0 <= movable <= 1 and 0 < elasticity < 1):
        raise SettingsError("movable must lie in [0, 1] and elasticity in (0, 1)")

    def grand_total(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy())

    spend, revenue = F.col("spend"), F.col("revenue")
    proposed_spend = F.col("proposed_spend")
    expected_revenue = F.col("expected_revenue")
    weight = spend * F.greatest(revenue / spend, F.lit(0.0)) ** (1 / (1 - elasticity))
    optimal_spend = F.coalesce(
        grand_total(spend) * ratio(weight, grand_total(weight)), spend
    )
    change = proposed_spend / spend - 1
    action = first_match(
        [("grow", change > _HOLD_TOLERANCE), ("cut", change < -_HOLD_TOLERANCE)], "hold"
    )
    return (
        channels.withColumn(
            "proposed_spend", (1 - movable) * spend + movable * optimal_spend
        )
        .withColumn(
            "expected_revenue", revenue * (proposed_spend / spend) ** elasticity
        )
        .select(
            "channel",
            "users",
            "spend",
            ratio(spend, grand_total(spend)).alias("budget_share"),
            "revenue",
            (ratio(revenue, spend) - 1).alias("roi"),
            action.alias("action"),
            "proposed_spend",
            ratio(proposed_spend, grand_total(spend)).alias("proposed_share"),
            "expected_revenue",
            (ratio(expected_revenue, proposed_spend) - 1).alias("expected_roi"),
            (ratio(grand_total(revenue), grand_total(spend)) - 1).alias("overall_roi"),
            (ratio(grand_total(expected_revenue), grand_total(spend)) - 1).alias(
                "expected_overall_roi"
            ),
        )
    )
