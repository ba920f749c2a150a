"""Event names, population filters and per-user aggregations for the onboarding event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.money import amount_per, from_cents, to_cents
from tallyhouse.operators.experiments.inference import ARMS

# Onboarding event names, in funnel order.
STAGES = (
    "install / open_web",
    "introduction",
    "registration",
    "main_page",
    "onboarding_complete",
    "first_deposit",
    "asset_purchase",
    "second_deposit",
)

# Maps each per-user conversion flag to the event that sets it.
CONVERSION_EVENTS = {
    "registered": "registration",
    "first_deposit": "first_deposit",
    "second_deposit": "second_deposit",
}

HISTORY, EXPERIMENT = "history", "experiment"


def is_event(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def is_deposit() -> Column:
    return is_event("first_deposit", "second_deposit")


def is_pre_experiment() -> Column:
    return F.col("ab_group").isNull()


def is_in_experiment() -> Column:
    return F.col("ab_group").isin(*ARMS)


def arm_flag_aggs() -> list[Column]:
    """Return aggregate expressions for the `in_control` and `in_test` flags."""
    return [F.bool_or(F.col("ab_group") == arm).alias(f"in_{arm}") for arm in ARMS]


def outcome_aggs(condition: Column) -> list[Column]:
    """Return aggregates over events matching `condition`: each conversion flag, and total deposits in `cents`."""
    flags = [
        F.bool_or(condition & is_event(name)).alias(flag)
        for flag, name in CONVERSION_EVENTS.items()
    ]
    return [
        *flags,
        sum_or_zero(to_cents("amount"), where=condition & is_deposit()).alias("cents"),
    ]


def aggregate_user_outcomes(events_df: DataFrame) -> DataFrame:
    """Return one row per user with arm flags, conversion flags and total deposits."""
    return events_df.groupBy("user_id").agg(
        *arm_flag_aggs(), *outcome_aggs(F.lit(True))
    )


def merge_outcomes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two `aggregate_user_outcomes` results into the outcomes of their combined events."""
    flags = [
        F.bool_or(name).alias(name)
        for name, dtype in left_df.dtypes
        if dtype == "boolean"
    ]
    return (
        left_df.unionByName(right_df)
        .groupBy("user_id")
        .agg(*flags, F.sum("cents").alias("cents"))
    )


def explode_arms(users_df: DataFrame) -> DataFrame:
    """Explode arm flags into `ab_group`. A user in both arms is counted in each, with all their events."""
    arms = F.array(*[F.when(F.col(f"in_{arm}"), arm) for arm in ARMS])
    return users_df.withColumn("ab_group", F.explode(arms)).filter(
        F.col("ab_group").isNotNull()
    )


def is_payer() -> Column:
    return F.col("first_deposit") | F.col("second_deposit")


def summarize_deposits(users_df: DataFrame) -> DataFrame:
    """Compute total deposits and the averages per user and per paying user from `aggregate_user_outcomes`."""
    return users_df.agg(
        F.count("*").alias("users"),
        F.count_if(is_payer()).alias("payers"),
        from_cents(sum_or_zero("cents")).alias("deposits"),
        amount_per(sum_or_zero("cents"), F.count("*")).alias("arpu"),
        amount_per(sum_or_zero("cents"), F.count_if(is_payer())).alias("arppu"),
    )
