"""First-touch attribution: each user's acquisition channel, date and cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_zero, sum_or_zero
from tallyhouse.functions.dates import as_date, elapsed_days, month_start, week_start
from tallyhouse.functions.money import amount_per, to_cents
from tallyhouse.operators.core.frames import union_and_sum, union_with_labels
from tallyhouse.operators.core.joins import lookup_join

DAILY_COHORT_KEY = ["first_channel", "first_dt"]


def aggregate_first_touches(visits: DataFrame) -> DataFrame:
    """Return each user's `first_ts`, earliest non-null channel, `last_ts` and session count.

    All aggregates are mergeable, so this also works on streaming DataFrames.
    """
    touchpoint = F.when(
        F.col("channel").isNotNull(), F.struct("session_start", "channel")
    )
    return visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts"),
        F.min(touchpoint)["channel"].alias("first_channel"),
        F.max("session_start").alias("last_ts"),
        F.count("*").alias("sessions"),
    )


def with_first_date(users: DataFrame) -> DataFrame:
    return users.withColumn("first_dt", as_date("first_ts"))


def build_daily_cohorts(users: DataFrame) -> DataFrame:
    """Count users by acquisition channel and date."""
    return (
        with_first_date(users)
        .groupBy(DAILY_COHORT_KEY)
        .agg(F.count("*").alias("users"))
    )


def build_daily_cohorts_with_spend(users: DataFrame, costs: DataFrame) -> DataFrame:
    """Return `users` and `spend_cents` per channel and day. Each is null where its source has no rows.

    `priced_users` and `priced_cents` hold the same values, but only on days with both. Summed over any
    set of days, they give the mean customer acquisition cost (CAC) of users whose cost is known.
    """
    spend = costs.groupBy(
        F.col("channel").alias("first_channel"), F.col("dt").alias("first_dt")
    )
    spend = spend.agg(sum_or_zero(to_cents("costs")).alias("spend_cents"))
    cohort_size = F.col("users")
    spend_cents = F.col("spend_cents")
    return union_and_sum(
        [build_daily_cohorts(users), spend], DAILY_COHORT_KEY
    ).withColumns(
        {
            "priced_users": F.when(spend_cents.isNotNull(), cohort_size),
            "priced_cents": F.when(cohort_size.isNotNull(), spend_cents),
        }
    )


def user_profiles(users: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each user's first touch, cohorts and `cac` (an equal share of that day's channel spend)."""
    cohort_cac = build_daily_cohorts_with_spend(users, costs).select(
        *DAILY_COHORT_KEY, amount_per("priced_cents", "priced_users").alias("cac")
    )
    return lookup_join(
        with_first_date(users), cohort_cac, DAILY_COHORT_KEY, "left"
    ).select(
        "user_id",
        "first_ts",
        "first_channel",
        week_start("first_dt").alias("cohort_week"),
        month_start("first_dt").alias("cohort_month"),
        "cac",
    )


def with_lifetime(
    facts: DataFrame, timestamp_col: str, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to users and add `lifetime`, the number of whole 24-hour periods since the first visit."""
    joined = lookup_join(facts, users, ["user_id"], how)
    return joined.withColumn("lifetime", elapsed_days("first_ts", timestamp_col))


def get_orders_with_lifetime(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return orders from known users with `lifetime` and `cents`, treating null revenue as 0."""
    amounts = orders.select(
        "user_id", "event_dt", or_zero(to_cents("revenue")).alias("cents")
    )
    return with_lifetime(amounts, "event_dt", users)


def activity_lifetimes(
    visits: DataFrame, orders: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Union visits and orders, adding profile columns and `lifetime`. Orders from unknown users are kept."""
    activity_by_kind = {
        "visit": visits.select("user_id", F.col("session_start").alias("activity_ts")),
        "order": orders.select(
            "user_id", F.col("event_dt").alias("activity_ts"), "revenue"
        ),
    }
    activity = union_with_labels(activity_by_kind, "kind")
    profile_cols = ["first_ts", "first_channel", "cac"]
    enriched = with_lifetime(
        activity, "activity_ts", profiles.select("user_id", *profile_cols), "left"
    )
    return enriched.select(*activity.columns, *profile_cols, "lifetime")
