"""First-touch attribution and daily active users, updated incrementally as visit files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date
from tallyhouse.operators.core.frames import union_and_sum
from tallyhouse.operators.growth.activity import daily_active_users
from tallyhouse.operators.growth.attribution import aggregate_first_touches
from tallyhouse.sources.workspace import store
from tallyhouse.streaming import arrivals
from tallyhouse.streaming.tables import (
    BUCKET_COLUMN,
    StreamTable,
    collect_distinct_buckets,
)


def update_first_touches(spark: SparkSession, inbox: str, state_dir: str) -> DataFrame:
    """Upsert each user's first touch. A late-arriving session may change the first visit or channel."""
    first_touches_df = aggregate_first_touches(
        arrivals.read_file_stream(spark, inbox, "app_visits")
    )
    users_table = StreamTable.like(first_touches_df, f"{state_dir}/users", ["user_id"])
    arrivals.process_available_batches(first_touches_df, users_table.add, state_dir)
    return users_table.read()


def update_daily_active_users(
    spark: SparkSession, inbox: str, state_dir: str
) -> DataFrame:
    """Increment each date's exact active user count by the users not previously seen on that date.

    Seen users are bucketed by date, so a batch reads only the dates it affects. A streaming
    `dropDuplicates` would instead shuffle all of a bot's sessions to one task, causing skew.
    """
    visits_df = arrivals.read_file_stream(spark, inbox, "app_visits")
    activity_date = as_date("session_start")
    valid_visits_df = visits_df.filter(activity_date.isNotNull())
    user_days_df = valid_visits_df.select(
        activity_date.alias("activity_dt"),
        "user_id",
        F.unix_date(activity_date).alias(BUCKET_COLUMN),
    )
    seen_users_table = StreamTable.like(user_days_df, f"{state_dir}/seen")
    dau_table = StreamTable.like(
        daily_active_users(user_days_df), f"{state_dir}/dau", ["activity_dt"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = store(batch_df.distinct(), "user-days")
        existing_df = seen_users_table.read(
            before=batch_id, buckets=collect_distinct_buckets(incoming_df)
        )
        new_user_days_df = store(
            incoming_df.join(existing_df, ["activity_dt", "user_id"], "left_anti"),
            "new-user-days",
        )
        seen_users_table.add(new_user_days_df, batch_id)
        increments_df = daily_active_users(new_user_days_df).withColumn(
            "changed", F.lit(1)
        )
        totals_df = union_and_sum(
            [increments_df, dau_table.read(before=batch_id)], ["activity_dt"]
        )
        dau_table.add(totals_df.filter(F.col("changed").isNotNull()), batch_id)

    arrivals.process_available_batches(user_days_df, process_batch, state_dir)
    return dau_table.read()
