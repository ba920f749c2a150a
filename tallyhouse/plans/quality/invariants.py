"""Reconciliation checks for totals that must match between input and derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.checks import reconcile
from tallyhouse.operators.experiments.events import is_in_experiment
from tallyhouse.operators.growth.attribution import (
    aggregate_first_touches,
    with_lifetime,
)
from tallyhouse.operators.retail import demand
from tallyhouse.operators.retail.cleaning import is_in_periods
from tallyhouse.operators.retail.settings import MAIN
from tallyhouse.plans.assortment.study import AssortmentAnalysis


def check_assortment_invariants(analysis: AssortmentAnalysis) -> DataFrame:
    """Check that the item tables match clean sales on item count, units and revenue, with one name per item."""
    settings = analysis.settings
    mart_totals_df = analysis.item_mart().agg(F.count("*").alias("mart_rows"))
    grid_totals_df = demand.explode_monthly_series(
        demand.build_monthly_series(analysis.sales, settings), settings
    ).agg(F.count("*").alias("cells"), F.sum("units").alias("cell_units"))
    month_mart_totals_df = (
        analysis.item_month_mart()
        .groupBy("stock_code", "item_name")
        .agg(sum_or_zero(to_cents("revenue"), where=is_in_periods(MAIN)).alias("cents"))
        .agg(
            F.sum("cents").alias("month_cents"),
            F.count("*").alias("named_items"),
            F.count_distinct("stock_code").alias("month_items"),
        )
    )
    checks = {
        "item_rows": ("mart_rows", "sold_items"),
        "grid_cells": ("cells", F.col("sold_items") * len(settings.main)),
        "grid_units": ("cell_units", "sold_units"),
        "month_revenue": (from_cents("month_cents"), from_cents("sold_cents")),
        "one_name_per_item": ("named_items", "month_items"),
    }
    return reconcile(
        [analysis.sold_totals(), mart_totals_df, grid_totals_df, month_mart_totals_df],
        checks,
    )


def check_experiment_invariants(events_df: DataFrame) -> DataFrame:
    """Check that each experiment user has exactly one arm and one first-visit timestamp."""
    enrollments_df = (
        events_df.filter(is_in_experiment())
        .select("user_id", "ab_group", "first_ts")
        .distinct()
    )
    counts_df = enrollments_df.agg(
        F.count("*").alias("starts"), F.count_distinct("user_id").alias("users")
    )
    return reconcile([counts_df], {"one_start_per_user": ("starts", "users")})


def check_order_invariants(orders_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Check that every order belongs to a known visitor and does not predate their first visit."""
    first_visits_df = aggregate_first_touches(visits_df).select("user_id", "first_ts")
    counts_df = with_lifetime(orders_df, "event_dt", first_visits_df, "left").agg(
        F.count("*").alias("orders"),
        F.count("first_ts").alias("visited_orders"),
        F.count_if(F.col("lifetime") >= 0).alias("timely_orders"),
    )
    checks = {
        "orders_have_visits": ("visited_orders", "orders"),
        "orders_follow_first_visit": ("timely_orders", "visited_orders"),
    }
    return reconcile([counts_df], checks)
