"""Marketplace significance tests: segment comparisons and the bonus A/B experiment."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records, sum_or_zero
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import (
    explode_segments,
    create_literal_df,
    union_by_name,
)
from tallyhouse.operators.experiments.inference import (
    ARMS,
    CONTROL,
    MOMENTS,
    READOUT_COLUMNS,
    TEST,
    Metric,
    arm_moment_aggs,
    compare_arms,
    explode_metrics,
    compute_metric_moments,
    with_confidence_interval,
)
from tallyhouse.operators.marketplace.tables import (
    USER_FIELDS,
    order_aggs,
    prepare_users,
    with_order_totals,
)
from tallyhouse.sources.workspace import materialize_if_large


def run_segment_tests(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Test each segment's conversion and ARPU against the rest of its dimension.

    The control group is derived by subtracting the segment from the dimension totals, so users are read only once.
    """
    metrics = [
        Metric("conversion", F.col("orders") > 0, is_rate=True),
        Metric("arpu", "cents", is_rate=False),
    ]
    dimensions = {name: name for name in USER_FIELDS}
    segment_users = explode_segments(
        with_order_totals(prepare_users(users), orders), dimensions, "orders", "cents"
    )
    moments = (
        explode_metrics(segment_users, metrics, "dimension", "segment")
        .groupBy("dimension", "segment", "metric", "is_rate")
        .agg(*[F.sum(name).alias(f"{TEST}_{name}") for name in MOMENTS])
    )
    moments = materialize_if_large(moments, "segment-moments")
    # Only two rows per dimension, so the totals are safe to broadcast.
    totals = moments.groupBy("dimension", "metric").agg(
        *[F.sum(f"{TEST}_{name}").alias(name) for name in MOMENTS]
    )
    arm_moments = moments.join(
        F.broadcast(totals), ["dimension", "metric"]
    ).withColumns(
        {f"{CONTROL}_{name}": F.col(name) - F.col(f"{TEST}_{name}") for name in MOMENTS}
    )
    alias_templates = {
        "{}": "test_value",
        "rest_{}": "control_value",
        "{}_p": "p_value",
    }
    pivot_aggs = [
        F.max(F.when(F.col("metric") == metric.name, F.col(source_col))).alias(
            template.format(metric.name)
        )
        for metric in metrics
        for template, source_col in alias_templates.items()
    ]
    return (
        compare_arms(arm_moments)
        .groupBy("dimension", F.col("segment").alias("dimension_value"))
        .agg(
            F.max("test_n").alias("users"),
            F.max("control_n").alias("rest_users"),
            *pivot_aggs,
        )
    )


def _aggregate_bonus_user_outcomes(
    users: DataFrame, orders: DataFrame, channel: str, windows: Collection[int]
) -> DataFrame:
    """Aggregate `orders_N` and `cents_N` per N-day window for each experiment user observed for the longest window."""
    observed_until = as_date(orders.agg(F.max("order_ts")).scalar())
    enrolled_users = prepare_users(users).filter(
        F.col("bonus_group").isin(*ARMS)
        & (F.col("channel") == channel)
        & (F.date_add("registered", max(windows)) <= observed_until)
    )
    daily_orders = orders.groupBy("user_id", as_date("order_ts").alias("day")).agg(
        *order_aggs()
    )
    days_since_registration = F.datediff("day", "registered")
    window_aggs = [
        sum_or_zero(name, where=days_since_registration.between(0, days - 1)).alias(
            f"{name}_{days}"
        )
        for days in sorted(set(windows))
        for name in ("orders", "cents")
    ]
    return (
        enrolled_users.join(daily_orders, "user_id", "left")
        .groupBy("user_id", "bonus_group")
        .agg(*window_aggs)
    )


def evaluate_bonus_experiment(
    users: DataFrame, orders: DataFrame, channel: str, days: int
) -> DataFrame:
    """Compare conversion, ARPU, ARPPU and AOV between a channel's two arms over each user's first `days` days.

    AOV is not tested for significance because orders from the same user are not independent.
    """
    outcomes = _aggregate_bonus_user_outcomes(users, orders, channel, [days]).toDF(
        "user_id", "bonus_group", "orders", "cents"
    )
    is_buyer = F.col("orders") > 0
    metrics = [
        Metric("conversion", is_buyer, is_rate=True),
        Metric("arpu", "cents", is_rate=False),
        Metric("arppu", "cents", is_rate=False, among=is_buyer),
        Metric("aov", "cents", is_rate=False, per="orders"),
    ]
    comparison = compare_arms(
        compute_metric_moments(outcomes, metrics, arm="bonus_group")
    )
    return comparison.select("metric", *READOUT_COLUMNS, "relative_lift", "p_value")


def compute_bonus_break_even(
    users: DataFrame,
    orders: DataFrame,
    channel: str,
    bonus_days: int,
    horizons: Collection[int],
) -> DataFrame:
    """Compute the ARPU uplift, its confidence interval and the break-even bonus at each horizon."""
    outcomes = _aggregate_bonus_user_outcomes(
        users, orders, channel, [bonus_days, *horizons]
    )
    horizon_records = explode_records(
        {
            "horizon_days": days,
            "bought": F.col(f"orders_{days}") > 0,
            "cents": F.col(f"cents_{days}"),
        }
        for days in sorted(set(horizons))
    )
    is_rewarded = (F.col("bonus_group") == TEST) & (F.col(f"orders_{bonus_days}") > 0)
    horizon_outcomes = outcomes.select(
        "bonus_group", is_rewarded.alias("rewarded"), horizon_records
    )
    arpu = Metric("arpu", "cents", is_rate=False)
    horizon_spine = create_literal_df(
        users.sparkSession, [{"horizon_days": days} | arpu.label() for days in horizons]
    )
    metric_rows = union_by_name(
        [
            explode_metrics(horizon_outcomes, [arpu], *horizon_outcomes.columns),
            horizon_spine,
        ]
    )

    buyer_aggs = [
        F.count_if(F.col("bought") & (F.col("bonus_group") == arm)).alias(
            f"{arm}_buyers"
        )
        for arm in ARMS
    ]
    moments = metric_rows.groupBy("horizon_days", "is_rate").agg(
        *arm_moment_aggs("bonus_group"),
        *buyer_aggs,
        F.count_if("rewarded").alias("bonuses"),
    )
    return with_confidence_interval(compare_arms(moments)).select(
        "horizon_days",
        *[F.col(f"{arm}_n").alias(f"{arm}_users") for arm in ARMS],
        *[f"{arm}_buyers" for arm in ARMS],
        F.col("difference").alias("uplift"),
        "ci_low",
        "ci_high",
        "bonuses",
        ratio(F.col("difference") * F.col("test_n"), "bonuses").alias(
            "break_even_bonus"
        ),
    )
