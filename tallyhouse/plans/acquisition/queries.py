"""Queries on the subscription app's visits, payments and ad spend."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.growth import (
    activity,
    attribution,
    budget,
    cohorts,
    forecast,
    payback,
)
from tallyhouse.operators.growth.cohorts import CohortSettings
from tallyhouse.operators.growth.payback import LONG_HORIZON, SHORT_HORIZON
from tallyhouse.plans.quality import audit
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.tables import (
    InputPaths,
    read_table,
    read_tables,
    read_saved_result,
)
from tallyhouse.sources.workspace import store, materialize_if_large

VISITS = "app_visits"
ORDERS = "app_orders"
COSTS = "ad_costs"

DEFAULT_SETTINGS = CohortSettings()


def _load_first_touches(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Load first touches from a saved `user_profiles` result if `data` has one, or derive them from visits."""
    first_touches = read_saved_result(spark, data, "user_profiles")
    if first_touches is None:
        first_touches = attribution.aggregate_first_touches(
            read_table(spark, data, VISITS)
        )
    return first_touches.select("user_id", "first_ts", "first_channel")


def _users(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return first touches, materialized if large so that multiple plan branches can reuse them."""
    return materialize_if_large(_load_first_touches(spark, data), "users")


def _read_inputs(
    spark: SparkSession, data: InputPaths, *tables: str
) -> list[DataFrame]:
    return list(read_tables(spark, data, *tables).values())


def _write_input_reports(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None
) -> None:
    digests = audit.build_digests(tables)
    channels = audit.channel_overlap(
        digests[VISITS], digests[COSTS], weight="row_count"
    )
    unmatched = channels.filter(F.col("presence") != "both")
    write_reports(
        spark,
        output_dir,
        **audit.build_digest_reports(tables, digests),
        unmatched_channels=unmatched
    )


def _build_roi_curve(
    spark: SparkSession, data: InputPaths, *horizons: int
) -> DataFrame:
    users, (orders, costs) = _users(spark, data), _read_inputs(
        spark, data, ORDERS, COSTS
    )
    return payback.compute_cumulative_roi(
        users, orders, payback.build_weekly_cohorts(users, costs), horizons
    )


def user_profiles(
    spark: SparkSession, data: InputPaths, output_dir: str | None = None
) -> DataFrame:
    """Return each user's first visit, channel, cohort and allocated ad spend, and write an input audit.

    Users are attributed to their first session that has a channel. `cac` is null if that channel has no cost
    row on the date of the first visit.
    """
    tables = read_tables(spark, data, VISITS, COSTS)
    _write_input_reports(spark, tables, output_dir)
    return attribution.user_profiles(_users(spark, data), tables[COSTS])


def activity_lifetimes(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Enrich each visit and payment with the user's profile and lifetime in days.

    Lifetime counts full 24-hour periods to avoid overstating it for users acquired late in the day.
    """
    visits, orders, costs = _read_inputs(spark, data, VISITS, ORDERS, COSTS)
    profiles = attribution.user_profiles(_users(spark, data), costs)
    return attribution.activity_lifetimes(visits, orders, profiles)


def daily_active_users(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count the distinct users who start a session on each date."""
    active_days = activity.user_days(read_table(spark, data, VISITS), "session_start")
    return activity.daily_active_users(active_days)


def launch_dau_effect(
    spark: SparkSession,
    data: InputPaths,
    launch: date = date(2024, 6, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Compare daily active users before and after a launch, and write the daily series as a report.

    The launch date counts as post-launch. There is no control group, so growth from other causes is included.
    """
    dau = store(daily_active_users(spark, data), "dau")
    write_reports(spark, output_dir, daily_active_users=dau)
    return activity.compare_pre_post_launch(dau, launch)


def monthly_stickiness(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute MAU, mean DAU and stickiness (DAU/MAU), overall and by first-touch channel.

    Stickiness measures how often users return. Users keep their first-touch channel regardless of the
    channel of later visits.
    """
    return activity.monthly_stickiness(
        read_table(spark, data, VISITS), _load_first_touches(spark, data)
    )


def acquisition_by_channel(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count new users per acquisition channel, by week and overall."""
    return cohorts.acquisition_by_channel(_load_first_touches(spark, data))


def monthly_unit_economics(
    spark: SparkSession, data: InputPaths, settings: CohortSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute acquisition cost, lifetime value and ROI for each mature monthly cohort.

    Only cohorts observed for the full horizon are included, since the results of newer cohorts would be
    understated.
    """
    orders, costs = _read_inputs(spark, data, ORDERS, COSTS)
    return cohorts.monthly_unit_economics(_users(spark, data), orders, costs, settings)


def monthly_channel_economics(
    spark: SparkSession, data: InputPaths, settings: CohortSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute unit economics by monthly cohort and channel to show rising acquisition cost and declining ROI."""
    orders, costs = _read_inputs(spark, data, ORDERS, COSTS)
    return cohorts.monthly_unit_economics(
        _users(spark, data), orders, costs, settings, by_channel=True
    )


def weekly_channel_roi(
    spark: SparkSession, data: InputPaths, settings: CohortSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute spend, lifetime value and ROI for each mature weekly cohort and channel.

    Each cohort is allocated the full week's spend, including days with no new users.
    """
    orders, costs = _read_inputs(spark, data, ORDERS, COSTS)
    return cohorts.weekly_channel_roi(_users(spark, data), orders, costs, settings)


def cohort_retention_conversion(
    spark: SparkSession, data: InputPaths, settings: CohortSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute retention and paid conversion for each mature weekly cohort and channel.

    Together they show whether a channel is unprofitable due to low conversion or churn after the first payment.
    """
    visits, orders = _read_inputs(spark, data, VISITS, ORDERS)
    return cohorts.compute_retention_and_conversion(
        _users(spark, data), visits, orders, settings
    )


def channel_scorecard(
    spark: SparkSession,
    data: InputPaths,
    settings: CohortSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rate each acquisition channel with supporting metrics, and write an input audit.

    A channel passes if its mature users recover their acquisition cost and meet retention and conversion targets.
    """
    tables = read_tables(spark, data, VISITS, ORDERS, COSTS)
    _write_input_reports(spark, tables, output_dir)
    return cohorts.channel_scorecard(_users(spark, data), *tables.values(), settings)


def cumulative_roi_curve(
    spark: SparkSession,
    data: InputPaths,
    horizons: tuple[int, ...] = (SHORT_HORIZON, LONG_HORIZON),
) -> DataFrame:
    """Compute each weekly cohort's cumulative revenue relative to its acquisition cost.

    Returns one row per horizon, channel, cohort and calendar week with an order. Immature cohorts are included.
    """
    return _build_roi_curve(spark, data, *horizons)


def roi_matrix(
    spark: SparkSession,
    data: InputPaths,
    horizon_days: int = SHORT_HORIZON,
    last_week: int = 9,
) -> DataFrame:
    """Build the matrix of cumulative ROI by cohort and lifetime week for the payback heat map."""
    return payback.roi_matrix(_build_roi_curve(spark, data, horizon_days), last_week)


def roi_matrix_long(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Build the ROI matrix over 32 lifetime weeks, for channels with long payback periods."""
    return roi_matrix(spark, data, LONG_HORIZON, last_week=31)


def payback_alerts(
    spark: SparkSession, data: InputPaths, alert_week: int = 6
) -> DataFrame:
    """Find each cohort's payback week and flag overdue cohorts.

    A cohort is overdue if it has not broken even by the end of `alert_week`.
    """
    visits, orders, costs = _read_inputs(spark, data, VISITS, ORDERS, COSTS)
    users = _users(spark, data)
    weekly_cohorts = materialize_if_large(
        payback.build_weekly_cohorts(users, costs), "weekly-cohorts"
    )
    roi_curve = payback.compute_cumulative_roi(
        users, orders, weekly_cohorts, [LONG_HORIZON]
    )
    return payback.payback_alerts(weekly_cohorts, roi_curve, visits, alert_week)


def budget_reallocation(
    spark: SparkSession,
    data: InputPaths,
    settings: CohortSettings = DEFAULT_SETTINGS,
    movable: float = 0.5,
    elasticity: float = 0.7,
) -> DataFrame:
    """Reallocate the existing ad budget across paid channels and estimate the resulting ROI.

    Only the `movable` fraction of the budget is reallocated, favoring channels with higher ROI. Revenue is
    assumed to scale with spend raised to the power of `elasticity`.
    """
    orders, costs = _read_inputs(spark, data, ORDERS, COSTS)
    channels = budget.aggregate_paid_channels(
        _users(spark, data), orders, costs, settings
    )
    return budget.reallocate_budget(channels, movable, elasticity)


def user_ltv_forecast(
    spark: SparkSession,
    data: InputPaths,
    holdout_from: date = date(2024, 9, 1),
    young_from: date = date(2024, 11, 1),
    clip_multiple: float | None = 100.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each user's 28-day revenue from their first week, and write a holdout error report.

    This allows new cohorts to be evaluated three weeks earlier. The model is trained on users acquired before
    `holdout_from` and tested on the remaining users acquired before `young_from`. Training targets (revenue after
    the first week) are clipped at `clip_multiple` times that of a typical payer, and the clipped count is reported.
    """
    dataset = store(
        forecast.build_first_week_dataset(
            *_read_inputs(spark, data, VISITS, ORDERS), holdout_from, young_from
        ),
        "first-weeks",
    )
    training_data = forecast.build_training_targets(dataset, clip_multiple)
    predictions = forecast.forecast_revenue(dataset, training_data)
    holdout_mse = forecast.compute_holdout_mse(predictions)
    clipping_summary = forecast.clipped_targets(training_data)
    write_reports(
        spark, output_dir, holdout_errors=holdout_mse, clipped_targets=clipping_summary
    )
    return predictions
