"""Onboarding experiment readouts: overall, over fixed-length windows, by day and by risk level."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records, or_false, or_zero, sum_or_zero
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.distributions import (
    normal_upper_tail,
    zero_negligible_p_value,
)
from tallyhouse.functions.money import amount_per, from_cents, to_cents
from tallyhouse.functions.ratios import ratio, to_wide_integer
from tallyhouse.operators.core.frames import create_literal_df, union_by_name
from tallyhouse.operators.experiments.events import (
    HISTORY,
    CONVERSION_EVENTS,
    arm_flag_aggs,
    is_in_experiment,
    is_pre_experiment,
    is_deposit,
    is_event,
    is_payer,
    explode_arms,
    outcome_aggs,
)
from tallyhouse.operators.experiments.inference import (
    ARMS,
    MOMENTS,
    READOUT_COLUMNS,
    Metric,
    arm_moment_aggs,
    compare_arms,
    explode_metrics,
    compute_metric_moments,
    with_confidence_interval,
)
from tallyhouse.sources.workspace import materialize_if_large

RISK_LEVELS = ("low", "medium", "high")

_GROUPS = (HISTORY, *ARMS)
_ARPU = Metric("arpu", "cents", is_rate=False)
_CONVERSION_METRICS = [
    Metric("first_deposit_rate", "first_deposit", is_rate=True, among="registered"),
    Metric(
        "second_deposit_rate", "second_deposit", is_rate=True, among="first_deposit"
    ),
]


def _compare_overall(users: DataFrame) -> DataFrame:
    metrics = [
        _ARPU,
        Metric("arppu", "cents", is_rate=False, among=is_payer()),
        *_CONVERSION_METRICS,
    ]
    return compare_arms(compute_metric_moments(explode_arms(users), metrics))


def build_overall_readout(users: DataFrame) -> DataFrame:
    """Compare all-time ARPU, ARPPU and deposit conversion rates from `aggregate_user_outcomes` output."""
    return _compare_overall(users).select(
        "metric", *READOUT_COLUMNS, "relative_lift", "statistic", "p_value"
    )


def compute_overall_intervals(users: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return the differences from `build_overall_readout` with their confidence intervals."""
    intervals = with_confidence_interval(_compare_overall(users), confidence)
    return intervals.select("metric", "difference", "ci_low", "ci_high")


def aggregate_window_outcomes(events: DataFrame, days: int) -> DataFrame:
    """Aggregate outcomes over each user's first `days` days, so early and late enrolments are comparable.

    `is_complete` means the event log covers the whole window. `is_consistent` means the user has exactly
    one arm and one first-visit timestamp. Every event includes that timestamp, so no join is needed.
    """
    first_ts = F.col("first_ts")
    event_ts = F.col("event_ts")
    duration = F.lit(timedelta(days=days))
    users = events.groupBy("user_id").agg(
        *arm_flag_aggs(),
        F.min(first_ts).alias("first_ts"),
        F.max(first_ts).alias("latest_first_ts"),
        F.max(event_ts).alias("last_event_ts"),
        *outcome_aggs((event_ts >= first_ts) & (event_ts < first_ts + duration)),
    )
    users = materialize_if_large(users, "window-users")
    has_single_arm = F.col("in_control") != F.col("in_test")
    return users.withColumns(
        {
            "is_consistent": has_single_arm & (first_ts == F.col("latest_first_ts")),
            "is_complete": first_ts + duration
            <= users.agg(F.max("last_event_ts")).scalar(),
        }
    )


def filter_consistent_users(window_outcomes: DataFrame) -> DataFrame:
    """Return users with a single arm and first visit. Outcomes are null for incomplete windows."""
    outcome_cols = {name: F.col(name) for name in CONVERSION_EVENTS} | {
        "deposit_sum": from_cents("cents")
    }
    return explode_arms(window_outcomes.filter("is_consistent")).select(
        "user_id",
        "ab_group",
        "first_ts",
        "is_complete",
        *[
            F.when(F.col("is_complete"), value).alias(name)
            for name, value in outcome_cols.items()
        ],
    )


def users_set_aside(window_outcomes: DataFrame) -> DataFrame:
    """Return the inconsistent users from `aggregate_window_outcomes` with their exclusion reasons."""
    return window_outcomes.filter(~F.col("is_consistent")).select(
        "user_id",
        (F.col("in_control") & F.col("in_test")).alias("several_arms"),
        (F.col("first_ts") != F.col("latest_first_ts")).alias("several_first_visits"),
    )


def window_coverage(window_outcomes: DataFrame) -> DataFrame:
    """Count the consistent users with complete and incomplete windows in each arm."""
    return (
        filter_consistent_users(window_outcomes)
        .groupBy("ab_group")
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_complete").alias("complete_users"),
            F.count_if(~F.col("is_complete")).alias("incomplete_users"),
        )
    )


def build_window_scorecard(
    window_outcomes: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compare conversion percentages, ARPU and ARPPU over complete windows, with confidence intervals."""
    metrics = [
        Metric("second_deposit_all", "second_deposit", is_rate=True),
        *_CONVERSION_METRICS,
        _ARPU,
        Metric("arppu", "cents", is_rate=False, among="first_deposit"),
    ]
    users = explode_arms(
        window_outcomes.filter(F.col("is_consistent") & F.col("is_complete"))
    )
    results = with_confidence_interval(
        compare_arms(compute_metric_moments(users, metrics)), confidence
    )
    scale = F.when(F.col("is_rate"), 100).otherwise(1)
    scaled_cols = ("control_value", "test_value", "difference", "ci_low", "ci_high")
    return results.select(
        "metric",
        F.when(F.col("is_rate"), "percent").otherwise("amount").alias("unit"),
        "control_n",
        "test_n",
        *[(F.col(name) * scale).alias(name) for name in scaled_cols],
        "p_value",
    )


def compute_daily_trend(events: DataFrame, min_users: int = 10) -> DataFrame:
    """Compute cumulative ARPU and Welch's p-value as of each day of the enrolment period.

    Each enrolment and deposit day produces a delta to its arm's moments. Running sums of these deltas
    give the daily moments, which avoids a cross join of users and dates.
    """
    daily_totals = _compute_daily_running_totals(_compute_daily_deltas(events))
    has_min_users = F.least("control_n", "test_n") >= min_users
    return compare_arms(daily_totals.withColumn("is_rate", F.lit(False))).select(
        "report_dt",
        *[F.col(f"{arm}_n").alias(f"{arm}_users") for arm in ARMS],
        *[
            amount_per(f"{arm}_received", f"{arm}_n").alias(f"{arm}_arpu")
            for arm in ARMS
        ],
        F.when(has_min_users, F.col("p_value")).alias("p_value"),
    )


def _compute_daily_running_totals(deltas: DataFrame) -> DataFrame:
    """Compute both arms' running totals for every `report_dt` from the first enrolment to the last."""
    measures = (*MOMENTS, "received")
    daily_deltas = deltas.groupBy("day").pivot("ab_group", list(ARMS))
    daily_deltas = daily_deltas.agg(*[F.sum(name).alias(name) for name in measures])

    # Forward-fill each day's totals until the next delta or the end of enrolment.
    date_window = Window.orderBy("day")
    enrolment_day = F.when(F.coalesce("control_n", "test_n").isNotNull(), F.col("day"))
    valid_until = F.least(
        F.lead("day").over(date_window) - 1,
        F.max(enrolment_day).over(Window.partitionBy()),
    )
    total_cols = [f"{arm}_{name}" for arm in ARMS for name in measures]
    running_totals = daily_deltas.select(
        "day",
        valid_until.alias("valid_until"),
        *[or_zero(F.sum(name).over(date_window)).alias(name) for name in total_cols],
    )
    is_enrolling = (F.greatest("control_n", "test_n") > 0) & (
        F.col("day") <= F.col("valid_until")
    )
    return running_totals.filter(is_enrolling).withColumn(
        "report_dt", F.explode(F.sequence("day", "valid_until"))
    )


def _compute_daily_deltas(events: DataFrame) -> DataFrame:
    """Compute dated deltas to each arm's moments and to `received`, which includes pre-enrolment deposits."""
    deposit_day = F.when(is_deposit(), as_date("event_ts")).alias("deposit_day")
    user_days = events.groupBy("user_id", deposit_day).agg(
        *arm_flag_aggs(),
        F.min("first_dt").alias("enrolled"),
        sum_or_zero(to_cents("amount"), where=is_deposit()).alias("cents"),
    )
    user_window = Window.partitionBy("user_id")
    running_window = user_window.orderBy("deposit_day")
    user_balances = user_days.withColumns(
        {f"in_{arm}": F.max(f"in_{arm}").over(user_window) for arm in ARMS}
        | {
            "enrolled": F.min("enrolled").over(user_window),
            "balance": F.sum("cents").over(running_window),
            "is_first": F.row_number().over(running_window) == 1,
        }
    )
    cents = F.col("cents")
    enrolment_dt = F.col("enrolled")
    deposit_dt = F.col("deposit_day")
    # A deposit moves the balance from b - cents to b. It only affects the moments once the user is enrolled.
    squares_delta = to_wide_integer(cents) * (2 * F.col("balance") - cents)
    null_record = dict.fromkeys(("day", *MOMENTS, "received"))
    deltas = explode_records(
        [
            null_record | {"day": F.when(F.col("is_first"), enrolment_dt), "n": 1},
            null_record | {"day": deposit_dt, "received": cents},
            null_record
            | {
                "day": F.greatest(deposit_dt, enrolment_dt),
                "sum": cents,
                "squares": squares_delta,
            },
        ]
    )
    return (
        explode_arms(user_balances)
        .select("ab_group", deltas)
        .filter(F.col("day").isNotNull())
    )


def _get_first_asset_risk(events: DataFrame) -> DataFrame:
    """Return the first asset's `risk_level` and a `converted` flag per user and `ab_group`.

    Includes the pre-experiment group. For the experiment arms, a second deposit counts as a conversion
    regardless of which arm it was logged under.
    """
    group_filters = {HISTORY: is_pre_experiment()} | {
        arm: F.col("ab_group") == arm for arm in ARMS
    }
    outcome_filters = {HISTORY: is_pre_experiment()} | dict.fromkeys(
        ARMS, is_in_experiment()
    )
    purchase = F.when(
        is_event("asset_purchase"),
        F.struct("event_ts", F.isnull("risk_level"), "risk_level"),
    )
    first_purchases = explode_records(
        {
            "ab_group": group,
            "risk_level": F.min(F.when(group_filters[group], purchase))["risk_level"],
            "converted": F.bool_or(
                or_false(outcome_filters[group] & is_event("second_deposit"))
            ),
        }
        for group in _GROUPS
    )
    return (
        events.filter(is_event("asset_purchase", "second_deposit"))
        .groupBy("user_id")
        .agg(first_purchases)
    )


def compare_conversion_by_first_risk(
    events: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compare second-deposit rates by first asset's risk level, using a one-sided z-test (test > control)."""
    user_risks = _get_first_asset_risk(events).filter(
        F.col("risk_level").isin(*RISK_LEVELS)
    )
    conversion = Metric("second_deposit", "converted", is_rate=True)
    risk_levels = create_literal_df(
        events.sparkSession, [{"risk_level": level} for level in RISK_LEVELS]
    )
    moments = (
        union_by_name(
            [
                explode_metrics(user_risks, [conversion], "ab_group", "risk_level"),
                risk_levels,
            ]
        )
        .groupBy("risk_level")
        .agg(F.lit(True).alias("is_rate"), *arm_moment_aggs(arms=_GROUPS))
    )
    results = compare_arms(moments).select(
        "risk_level",
        *[F.col(f"{group}_n").alias(f"{group}_users") for group in _GROUPS],
        ratio("history_sum", "history_n").alias("history_rate"),
        *[F.col(f"{arm}_value").alias(f"{arm}_rate") for arm in ARMS],
        "difference",
        F.col("statistic").alias("z"),
        zero_negligible_p_value(normal_upper_tail(F.col("statistic"))).alias("p_value"),
    )
    return results.withColumn("significant", or_false(F.col("p_value") < alpha))
