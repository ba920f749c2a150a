"""Cumulative revenue, ROI and acquisition cost payback for weekly cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_false
from tallyhouse.functions.dates import calendar_weeks_between, week_start
from tallyhouse.functions.money import amount_per, from_cents
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.growth.attribution import (
    get_orders_with_lifetime,
    build_daily_cohorts_with_spend,
)
from tallyhouse.operators.growth.cohorts import mean_cac, roll_up_cohorts

SHORT_HORIZON, LONG_HORIZON = 70, 364

_COHORT_KEY = ["channel", "cohort_week"]


def build_weekly_cohorts(users: DataFrame, costs: DataFrame) -> DataFrame:
    """Return `users` and mean `cac` per channel and week, including immature cohorts."""
    weekly_cohorts = roll_up_cohorts(
        build_daily_cohorts_with_spend(users, costs), _COHORT_KEY
    )
    return weekly_cohorts.select(*_COHORT_KEY, "users", mean_cac().alias("cac"))


def compute_cumulative_roi(
    users: DataFrame, orders: DataFrame, cohorts: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute cumulative revenue, LTV and ROI for each calendar `life_week` with orders, per horizon in days."""
    horizon_orders = (
        get_orders_with_lifetime(orders, users)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.col("lifetime") <= F.col("horizon_days"))
    )
    weekly_revenue = horizon_orders.groupBy(
        "horizon_days",
        F.col("first_channel").alias("channel"),
        week_start("first_ts").alias("cohort_week"),
        calendar_weeks_between("first_ts", "event_dt").alias("life_week"),
    ).agg(F.sum("cents").alias("cents"))
    cumulative_window = Window.partitionBy(*_COHORT_KEY, "horizon_days").orderBy(
        "life_week"
    )
    curve = weekly_revenue.join(cohorts, _COHORT_KEY).withColumn(
        "cum_cents", F.sum("cents").over(cumulative_window)
    )
    ltv = amount_per("cum_cents", "users")
    return curve.select(
        "horizon_days",
        *_COHORT_KEY,
        "life_week",
        "users",
        "cac",
        from_cents("cents").alias("revenue"),
        from_cents("cum_cents").alias("cum_revenue"),
        ltv.alias("ltv"),
        percent(ltv - F.col("cac"), "cac").alias("roi_percent"),
    )


def roi_matrix(roi_curve: DataFrame, last_week: int) -> DataFrame:
    """Pivot one horizon's ROI curve into a cohort by `life_week` matrix. Weeks without orders are null."""
    week = F.col("life_week")
    roi = F.col("roi_percent")
    filtered = roi_curve.filter(week.between(0, last_week) & roi.isNotNull())
    grouped = filtered.withColumn("week", F.concat(F.lit("week_"), week)).groupBy(
        _COHORT_KEY
    )
    return grouped.pivot(
        "week", [f"week_{number}" for number in range(last_week + 1)]
    ).agg(F.max(roi))


def payback_alerts(
    cohorts: DataFrame, roi_curve: DataFrame, visits: DataFrame, alert_week: int
) -> DataFrame:
    """Find each cohort's first break-even week, and flag cohorts that passed `alert_week` without payback."""
    break_even_weeks = roi_curve.filter(F.col("roi_percent") >= 0).groupBy(_COHORT_KEY)
    paybacks = break_even_weeks.agg(F.min("life_week").alias("payback_week"))
    observed_weeks = calendar_weeks_between(
        "cohort_week", visits.agg(F.max("session_start")).scalar()
    )
    is_on_time = or_false(F.col("payback_week") <= alert_week)
    is_overdue = (
        (F.col("cac") > 0) & (F.col("observed_weeks") > alert_week) & ~is_on_time
    )
    return (
        cohorts.join(paybacks, _COHORT_KEY, "left")
        .withColumn("observed_weeks", observed_weeks)
        .withColumn("alert", or_false(is_overdue))
    )
