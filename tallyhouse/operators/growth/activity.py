"""Daily and monthly active users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, month_start
from tallyhouse.functions.ratios import percent, ratio
from tallyhouse.operators.core.frames import union_and_sum, with_overall_group
from tallyhouse.sources.workspace import materialize_if_large


def user_days(activity: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the distinct (`activity_dt`, `user_id`) pairs."""
    return activity.select(
        as_date(timestamp_col).alias("activity_dt"), "user_id"
    ).distinct()


def daily_active_users(distinct_user_days: DataFrame) -> DataFrame:
    return distinct_user_days.groupBy("activity_dt").agg(
        F.count("user_id").alias("dau")
    )


def compare_pre_post_launch(daily: DataFrame, launch_date: date) -> DataFrame:
    """Compare mean and peak DAU before and after a launch. The launch date counts as after."""
    dau_by_period = {
        "before": F.when(F.col("activity_dt") < launch_date, F.col("dau")),
        "after": F.when(F.col("activity_dt") >= launch_date, F.col("dau")),
    }
    agg_funcs = {"days": F.count, "mean": F.avg, "max": F.max}
    summary = daily.agg(
        *[
            agg_func(dau).alias(f"{name}_{period}")
            for name, agg_func in agg_funcs.items()
            for period, dau in dau_by_period.items()
        ]
    )
    change = F.col("mean_after") - F.col("mean_before")
    return summary.withColumns(
        {"change": change, "change_percent": percent(change, "mean_before")}
    )


def build_monthly_activity_bitmaps(
    activity: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return one row per user and `activity_month`, with a bit set in `days` for each active day.

    Both monthly and daily distinct counts can be derived from this single shuffle.
    """
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(timestamp_col) - 1)
    month = month_start(timestamp_col).alias("activity_month")
    return activity.groupBy("user_id", month).agg(F.bit_or(day_bit).alias("days"))


def compute_engagement_metrics(
    bitmaps: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `mau`, `avg_dau` and `stickiness` (DAU/MAU) from `build_monthly_activity_bitmaps` output.

    `avg_dau` excludes days with no active users.
    """
    day_bitmap = F.when(F.col("user_id").isNotNull(), F.col("days"))
    user_counts = bitmaps.groupBy("activity_month", *group_cols).agg(
        F.count("user_id").alias("mau"),
        ratio(F.sum(F.bit_count(day_bitmap)), F.bit_count(F.bit_or(day_bitmap))).alias(
            "avg_dau"
        ),
    )
    return user_counts.withColumn("stickiness", ratio("avg_dau", "mau"))


def compute_channel_engagement(
    visits: DataFrame, first_touches: DataFrame
) -> DataFrame:
    """Compute engagement for each active month, by first-touch channel and overall (null `channel`)."""
    channels = first_touches.select("user_id", F.col("first_channel").alias("channel"))
    bitmaps = build_monthly_activity_bitmaps(visits, "session_start").join(
        channels, "user_id"
    )
    return compute_engagement_metrics(
        with_overall_group(bitmaps, "channel"), ["channel"]
    )


def monthly_stickiness(visits: DataFrame, first_touches: DataFrame) -> DataFrame:
    """Return `compute_channel_engagement` output, zero-filled for months when a channel had no activity."""
    engagement = materialize_if_large(
        compute_channel_engagement(visits, first_touches), "audience"
    )
    months = engagement.agg(F.collect_set("activity_month")).scalar()
    channels = engagement.select("channel").distinct().withColumn("months", months)
    month_spine = channels.select(
        F.explode("months").alias("activity_month"), "channel"
    )
    return union_and_sum(
        [engagement, month_spine], ["activity_month", "channel"]
    ).fillna(0)
