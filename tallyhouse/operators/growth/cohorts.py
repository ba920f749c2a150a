"""Unit economics of acquisition cohorts and channels.

Inputs are pre-aggregated to additive totals per acquisition channel and date. That small result is
then rolled up by week, month or channel, and ratios are computed last.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_false, or_zero
from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.money import amount_per, from_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import (
    union_and_sum,
    union_by_name,
    with_overall_group,
)
from tallyhouse.operators.growth.activity import compute_channel_engagement
from tallyhouse.operators.growth.attribution import (
    DAILY_COHORT_KEY,
    get_orders_with_lifetime,
    build_daily_cohorts,
    build_daily_cohorts_with_spend,
    with_first_date,
    with_lifetime,
)


@dataclass(frozen=True)
class CohortSettings:
    """Cohort measurement windows and channel scorecard thresholds.

    Attributes:
        horizon_days: Exclusive upper bound on the user lifetime counted for revenue and conversion.
        first_month: Baseline cohort month for the change in customer acquisition cost (CAC).
        last_complete_month: Last cohort month whose users have all been observed for the full horizon.
        retention_days: Inclusive range of lifetime days in which a visit marks a user as retained.
        min_retention, min_conversion: Thresholds a channel must meet to pass, along with a positive ROI.
    """

    horizon_days: int = 28
    first_month: date = date(2024, 4, 1)
    last_complete_month: date = date(2024, 10, 1)
    retention_days: tuple[int, int] = (14, 27)
    min_retention: float = 0.05
    min_conversion: float = 0.07

    def last_mature_day(self) -> Column:
        return F.last_day(F.lit(self.last_complete_month))

    def is_mature(self) -> Column:
        return F.col("first_dt") <= self.last_mature_day()


def aggregate_cohort_revenue(
    users: DataFrame, orders: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Aggregate `revenue_cents` and `buyers` per daily cohort, including orders before the first visit."""
    horizon_orders = get_orders_with_lifetime(orders, users).filter(
        F.col("lifetime") < settings.horizon_days
    )
    return (
        with_first_date(horizon_orders)
        .groupBy(DAILY_COHORT_KEY)
        .agg(
            F.sum("cents").alias("revenue_cents"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def count_retained_users(
    users: DataFrame, visits: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Count `retained` users per daily cohort."""
    visits_with_lifetime = with_lifetime(
        visits.select("user_id", "session_start"), "session_start", users
    )
    return_visits = with_first_date(
        visits_with_lifetime.filter(F.col("lifetime").between(*settings.retention_days))
    )
    return return_visits.groupBy(DAILY_COHORT_KEY).agg(
        F.count_distinct("user_id").alias("retained")
    )


def roll_up_cohorts(daily_cohorts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum daily cohorts by any combination of `channel`, `cohort_week` and `cohort_month`.

    Groups without users are dropped, as are users with a null channel when grouping by channel.
    """
    key_exprs = {
        "channel": F.col("first_channel"),
        "cohort_week": week_start("first_dt"),
        "cohort_month": month_start("first_dt"),
    }
    keyed = daily_cohorts.withColumns(
        {name: key_exprs[name] for name in group_cols}
    ).drop(*DAILY_COHORT_KEY)
    return union_and_sum([keyed], group_cols).dropna(subset=[*group_cols, "users"])


def mean_cac() -> Column:
    """Return the mean CAC of a rolled-up cohort, over the users with a known acquisition cost."""
    return amount_per("priced_cents", "priced_users")


def with_roi_metrics(cohorts: DataFrame, cac: Column) -> DataFrame:
    """Add `cac`, `revenue`, `ltv` and `roi` to rolled-up cohorts."""
    revenue_cents = or_zero("revenue_cents")
    ltv = amount_per(revenue_cents, "users")
    return cohorts.withColumns(
        {
            "cac": cac,
            "revenue": from_cents(revenue_cents),
            "ltv": ltv,
            "roi": ratio(ltv - cac, cac),
        }
    )


def _with_rates(cohorts: DataFrame) -> DataFrame:
    return cohorts.fillna(0, ["retained", "buyers"]).withColumns(
        {
            "retention": ratio("retained", "users"),
            "conversion": ratio("buyers", "users"),
        }
    )


def acquisition_by_channel(users: DataFrame) -> DataFrame:
    """Return new users and user share per channel and week. Rows with a null week hold overall totals."""
    group_cols = ["channel", "cohort_week"]
    sizes = union_and_sum(
        [
            with_overall_group(
                roll_up_cohorts(build_daily_cohorts(users), group_cols), "cohort_week"
            )
        ],
        group_cols,
    )
    share = ratio("users", F.sum("users").over(Window.partitionBy("cohort_week")))
    return sizes.select(
        *group_cols, F.col("users").alias("new_users"), share.alias("user_share")
    )


def monthly_unit_economics(
    users: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    settings: CohortSettings,
    by_channel: bool = False,
) -> DataFrame:
    """Compute unit economics for mature monthly cohorts, using their users' mean acquisition cost as CAC."""
    group_cols = ["cohort_month", "channel"] if by_channel else ["cohort_month"]
    daily_cohorts = union_by_name(
        [
            build_daily_cohorts_with_spend(users, costs),
            aggregate_cohort_revenue(users, orders, settings),
        ]
    )
    monthly_cohorts = with_roi_metrics(
        roll_up_cohorts(daily_cohorts.filter(settings.is_mature()), group_cols),
        mean_cac(),
    )
    ltv_to_cac = ratio("ltv", "cac").alias("ltv_to_cac")
    return monthly_cohorts.select(
        *group_cols, "users", "cac", "revenue", "ltv", "roi", ltv_to_cac
    )


def weekly_channel_roi(
    users: DataFrame, orders: DataFrame, costs: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Compute ROI per mature weekly cohort and channel, deriving CAC from the full week's spend.

    The last week may be partial: its users are cut off at month end, but its spend is not.
    """
    mature_users = with_first_date(users).filter(settings.is_mature())
    daily_cohorts = union_by_name(
        [
            build_daily_cohorts_with_spend(mature_users, costs),
            aggregate_cohort_revenue(mature_users, orders, settings),
        ]
    )
    weekly_cohorts = roll_up_cohorts(daily_cohorts, ["cohort_week", "channel"])
    return with_roi_metrics(weekly_cohorts, amount_per("spend_cents", "users")).select(
        "cohort_week",
        "channel",
        "users",
        from_cents("spend_cents").alias("spend"),
        "cac",
        "revenue",
        "ltv",
        "roi",
        (F.date_add("cohort_week", 6) > settings.last_mature_day()).alias(
            "is_partial_week"
        ),
    )


def compute_retention_and_conversion(
    users: DataFrame, visits: DataFrame, orders: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Compute retention and conversion rates per mature weekly cohort and channel."""
    daily_cohorts = union_by_name(
        [
            build_daily_cohorts(users),
            count_retained_users(users, visits, settings),
            aggregate_cohort_revenue(users, orders, settings),
        ]
    )
    weekly_cohorts = roll_up_cohorts(
        daily_cohorts.filter(settings.is_mature()), ["cohort_week", "channel"]
    )
    return _with_rates(weekly_cohorts).drop("revenue_cents")


def _with_first_and_last_month_costs(
    cohort_costs: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Copy `priced_users` and `priced_cents` of the first and last month to `first_*` and `last_*` columns."""
    months = {"first": settings.first_month, "last": settings.last_complete_month}
    cost_cols = {}
    for name, month in months.items():
        in_month = month_start("first_dt") == month.replace(day=1)
        cost_cols[f"{name}_cents"] = F.when(in_month, F.col("priced_cents"))
        cost_cols[f"{name}_users"] = F.when(in_month, F.col("priced_users"))
    return cohort_costs.withColumns(cost_cols)


def _zero_immature_measures(
    daily_cohorts: DataFrame, settings: CohortSettings
) -> DataFrame:
    """Copy each cohort's size to `all_users`, then set every measure of immature cohorts to 0."""
    measures = [name for name in daily_cohorts.columns if name not in DAILY_COHORT_KEY]
    mature_measures = {
        name: F.when(settings.is_mature(), F.col(name)).otherwise(0)
        for name in measures
    }
    return daily_cohorts.withColumn("all_users", F.col("users")).withColumns(
        mature_measures
    )


def channel_scorecard(
    users: DataFrame,
    visits: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    settings: CohortSettings,
) -> DataFrame:
    """Return each channel's reach, engagement, unit economics for mature users and a pass/fail flag."""
    cohort_costs = _with_first_and_last_month_costs(
        build_daily_cohorts_with_spend(users, costs), settings
    )
    daily_cohorts = union_by_name(
        [
            cohort_costs,
            aggregate_cohort_revenue(users, orders, settings),
            count_retained_users(users, visits, settings),
        ]
    )
    daily_cohorts = _zero_immature_measures(daily_cohorts, settings)
    channel_metrics = _with_rates(
        with_roi_metrics(roll_up_cohorts(daily_cohorts, ["channel"]), mean_cac())
    )
    engagement = compute_channel_engagement(visits, users).groupBy("channel")
    engagement = engagement.agg(F.avg("stickiness").alias("stickiness"))

    cac_growth = ratio(
        amount_per("last_cents", "last_users"), amount_per("first_cents", "first_users")
    )
    meets_thresholds = (
        (F.col("roi") > 0)
        & (F.col("retention") >= settings.min_retention)
        & (F.col("conversion") >= settings.min_conversion)
    )
    return channel_metrics.join(engagement, "channel").select(
        "channel",
        F.col("all_users").alias("users"),
        ratio("all_users", F.sum("all_users").over(Window.partitionBy())).alias(
            "user_share"
        ),
        "stickiness",
        F.col("users").alias("mature_users"),
        "cac",
        (cac_growth - 1).alias("cac_change"),
        "ltv",
        "roi",
        "conversion",
        "retention",
        or_false(meets_thresholds).alias("passes"),
    )
