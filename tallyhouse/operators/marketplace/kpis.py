"""Marketplace KPIs by month, segment, channel and cohort, computed from the raw tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_zero, sum_or_zero
from tallyhouse.functions.dates import calendar_months_between, month_start
from tallyhouse.functions.money import amount_per, from_cents, to_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import (
    union_and_sum,
    explode_segments,
    create_literal_df,
    union_by_name,
    with_overall_group,
)
from tallyhouse.operators.experiments.funnels import build_funnel, stage_position
from tallyhouse.operators.growth.activity import (
    compute_engagement_metrics,
    build_monthly_activity_bitmaps,
)
from tallyhouse.operators.marketplace.tables import (
    USER_FIELDS,
    order_aggs,
    prepare_users,
    product_events,
    with_order_totals,
    with_products,
    with_registration_date,
)

PURCHASE_STEPS = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_start",
    "checkout_complete",
)


def _buyer_aggs() -> list[Column]:
    """Return aggregate expressions for an input with one row of order totals per user."""
    return [
        F.count_if(F.col("user_id").isNotNull() & (F.col("orders") > 0)).alias(
            "buyers"
        ),
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
    ]


def _monetisation_metrics(user_count_col: str) -> list[Column]:
    return [
        from_cents("cents").alias("revenue"),
        ratio("buyers", user_count_col).alias("conversion"),
        amount_per("cents", "orders").alias("aov"),
        amount_per("cents", user_count_col).alias("arpu"),
        amount_per("cents", "buyers").alias("arppu"),
    ]


def _with_registration_cohort(users: DataFrame) -> DataFrame:
    registered_users = users.filter(F.col("registered").isNotNull())
    return registered_users.withColumn("cohort_month", month_start("registered"))


def _aggregate_monthly_spend(costs: DataFrame, *group_cols: str) -> DataFrame:
    grouped = costs.groupBy(
        month_start("cost_month").alias("cohort_month"), *group_cols
    )
    return grouped.agg(sum_or_zero(to_cents("spend")).alias("spend_cents"))


def compute_monthly_kpis(
    events: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute engagement, registration and monetisation KPIs for each month with an event or an order."""
    month_col = "activity_month"
    activity = events.select("user_id", "event_ts").union(
        orders.select("user_id", "order_ts")
    )
    per_buyer = orders.groupBy(month_start("order_ts").alias(month_col), "user_id")
    registrations = with_registration_date(users).groupBy(
        month_start("registered").alias(month_col)
    )
    metric_dfs = [
        compute_engagement_metrics(
            build_monthly_activity_bitmaps(activity, "event_ts")
        ),
        registrations.agg(F.count("*").alias("new_users")),
        per_buyer.agg(*order_aggs()).groupBy(month_col).agg(*_buyer_aggs()),
    ]
    monthly_metrics = union_and_sum(metric_dfs, [month_col]).filter(
        F.col("mau").isNotNull()
    )
    return monthly_metrics.fillna(0, ["new_users", "orders", "buyers", "cents"]).select(
        F.col(month_col).alias("report_month"),
        "mau",
        "avg_dau",
        "stickiness",
        "new_users",
        "orders",
        "buyers",
        *_monetisation_metrics("mau"),
    )


def compute_segment_kpis(
    users: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monetisation KPIs overall, per user segment and per category (relative to all users)."""
    dimensions = {"all": F.lit("all")} | {name: name for name in USER_FIELDS}
    user_totals = with_order_totals(prepare_users(users), orders)
    segment_totals = (
        explode_segments(user_totals, dimensions, "user_id", "orders", "cents")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("users"), *_buyer_aggs())
    )
    category_totals = (
        with_products(orders, products)
        .filter(F.col("category").isNotNull())
        .groupBy("user_id", "category")
        .agg(*order_aggs())
        .join(users, "user_id", "left_semi")
        .groupBy(
            F.lit("category").alias("dimension"), F.col("category").alias("segment")
        )
        .agg(*_buyer_aggs())
        .withColumn("users", users.agg(F.count("*")).scalar())
    )
    return union_by_name([segment_totals, category_totals]).select(
        "dimension",
        F.col("segment").alias("dimension_value"),
        "users",
        "buyers",
        "orders",
        *_monetisation_metrics("users"),
    )


def compute_channel_mix(
    users: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute each channel's share of monthly registrations and budget, and its return on ad spend."""
    group_cols = ["cohort_month", "channel"]
    acquisitions = with_order_totals(
        _with_registration_cohort(prepare_users(users)), orders
    ).groupBy(group_cols)
    acquisitions = acquisitions.agg(
        F.count("*").alias("new_users"), F.sum("cents").alias("cents")
    )
    channel_totals = (
        union_and_sum(
            [acquisitions, _aggregate_monthly_spend(costs, "channel")], group_cols
        )
        .dropna(subset=group_cols)
        .fillna(0)
    )
    month_window = Window.partitionBy("cohort_month")
    return channel_totals.select(
        *group_cols,
        "new_users",
        ratio("new_users", F.sum("new_users").over(month_window)).alias("user_share"),
        from_cents("spend_cents").alias("spend"),
        ratio("spend_cents", F.sum("spend_cents").over(month_window)).alias(
            "budget_share"
        ),
        from_cents("cents").alias("revenue"),
        ratio("cents", "spend_cents").alias("return_multiple"),
    )


def build_purchase_funnel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct users at each purchase step by channel. Rows with a null channel hold overall totals."""
    position = stage_position("event_type", PURCHASE_STEPS).alias("stage_position")
    user_steps = events.select("user_id", position).dropna().distinct()
    user_channels = prepare_users(users).select("user_id", "channel")
    channel_steps = with_overall_group(
        user_steps.join(user_channels, "user_id", "left"), "channel"
    )
    overall_placeholder = create_literal_df(events.sparkSession, [{"channel": None}])
    funnel = build_funnel(
        union_by_name([channel_steps, overall_placeholder]), PURCHASE_STEPS, ["channel"]
    )
    return funnel.withColumnsRenamed(
        {"stage_position": "step_position", "stage": "step"}
    )


def compute_checkout_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly user-level checkout conversion by category. Rows with a null category hold overall totals."""
    event_type = F.col("event_type")
    steps = {"started": "checkout_start", "completed": "checkout_complete"}
    checkouts = events.filter(
        F.col("user_id").isNotNull() & event_type.isin(*steps.values())
    )
    monthly_conversion = (
        with_overall_group(product_events(checkouts, products), "category")
        .groupBy(month_start("event_ts").alias("report_month"), "category", "user_id")
        .agg(
            *[F.bool_or(event_type == step).alias(name) for name, step in steps.items()]
        )
        .groupBy("report_month", "category")
        .agg(*[F.count_if(name).alias(name) for name in steps])
        .withColumn("conversion", ratio("completed", "started"))
    )
    category_window = Window.partitionBy("category").orderBy("report_month")
    is_consecutive_month = F.lag("report_month").over(category_window) == F.add_months(
        "report_month", -1
    )
    change = F.col("conversion") - F.lag("conversion").over(category_window)
    return monthly_conversion.withColumn("change", F.when(is_consecutive_month, change))


def compute_cohort_payback(
    users: DataFrame, orders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute cumulative revenue and ROI per monthly cohort, for every month since registration."""
    user_cohorts = _with_registration_cohort(with_registration_date(users)).select(
        "user_id", "cohort_month"
    )
    sizes = user_cohorts.groupBy("cohort_month").agg(F.count("*").alias("users"))
    cohorts = union_and_sum(
        [sizes, _aggregate_monthly_spend(costs)], ["cohort_month"]
    ).filter(F.col("users").isNotNull())

    def months_since_registration(date_col: Column | str) -> Column:
        return F.greatest(calendar_months_between("cohort_month", date_col), F.lit(0))

    month_spine = cohorts.withColumn(
        "latest", orders.agg(F.max("order_ts")).scalar()
    ).select(
        *cohorts.columns,
        F.explode(F.sequence(F.lit(0), months_since_registration("latest"))).alias(
            "life_month"
        ),
    )
    monthly_revenue = (
        orders.groupBy("user_id", month_start("order_ts").alias("order_month"))
        .agg(*order_aggs())
        .join(user_cohorts, "user_id")
        .select(
            "cohort_month",
            months_since_registration("order_month").alias("life_month"),
            "cents",
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    cum_cents = F.col("cum_cents")
    spend = or_zero("spend_cents")
    roi_curve = (
        union_and_sum([month_spine, monthly_revenue], ["cohort_month", "life_month"])
        .withColumn(
            "cum_cents",
            or_zero(F.sum("cents").over(cohort_window.orderBy("life_month"))),
        )
        .select(
            "cohort_month",
            "life_month",
            "users",
            amount_per(spend, "users").alias("cac"),
            from_cents(cum_cents).alias("cum_revenue"),
            amount_per(cum_cents, "users").alias("ltv"),
            ratio(cum_cents - spend, spend).alias("roi"),
        )
    )
    break_even_month = F.when(F.col("roi") >= 0, F.col("life_month"))
    return roi_curve.withColumn(
        "payback_month", F.min(break_even_month).over(cohort_window)
    )
