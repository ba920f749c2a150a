"""Build the export tables for buyers and the assortment dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_zero
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import rounded_percent
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.operators.retail.cleaning import filter_periods, with_item_names
from tallyhouse.operators.retail.decision import (
    REMOVAL_RECOMMENDATIONS,
    has_recommendation,
)
from tallyhouse.operators.retail.demand import has_yoy_correlation
from tallyhouse.operators.retail.settings import MAIN, PREVIOUS, ShopSettings

NOT_IN_MAIN = "not_in_main"


def review_list(
    decisions: DataFrame, names: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Rank removal candidates by ascending revenue, with warning flags for the buyer to review."""
    ranked = with_running_totals(
        decisions.filter(has_recommendation(*REMOVAL_RECOMMENDATIONS)),
        ["cents", "stock_code"],
    )
    return with_item_names(ranked, names).select(
        "position",
        "stock_code",
        "item_name",
        "abc",
        "xyz",
        "item_group",
        "revenue",
        rounded_percent("cents", "period_cents", 4).alias("revenue_percent"),
        "units",
        "orders",
        "customers",
        "anonymous_orders",
        "active_months",
        "last_sale",
        "recommendation",
        (F.col("customers") == 0).alias("anonymous_only"),
        has_yoy_correlation(settings).alias("unproven_seasonality"),
    )


def item_mart(
    decisions: DataFrame, names: DataFrame, dependence: DataFrame
) -> DataFrame:
    """Build one denormalized row per item. `decisions` must include the previous class and holdout sales."""
    families = decisions.groupBy("family").agg((F.count("*") > 1).alias("in_family"))
    items = lookup_join(
        with_item_names(decisions, names), families, ["family"], "inner"
    )
    return items.join(
        dependence.select("stock_code", "is_dependent"), "stock_code"
    ).select(
        "stock_code",
        "item_name",
        "abc",
        "xyz",
        "item_group",
        "recommendation",
        has_recommendation("delist").alias("is_candidate"),
        "revenue",
        from_cents("previous_cents").alias("previous_revenue"),
        from_cents(or_zero("holdout_cents")).alias("holdout_revenue"),
        "units",
        "orders",
        "customers",
        "active_months",
        "cv",
        "avg_price",
        "revenue_rank",
        (F.col("cum_item_share") * 100).alias("cum_item_percent"),
        (F.col("cum_revenue_share") * 100).alias("cum_revenue_percent"),
        "is_new",
        "is_seasonal",
        "is_stopped",
        "is_dependent",
        "in_family",
        "previous_abc",
        "first_sale",
        "last_sale",
    )


def format_item_mart(mart: DataFrame) -> DataFrame:
    """Sort the item mart by revenue rank, rounding `cv` to three decimals and other doubles to two."""
    double_cols = [name for name, dtype in mart.dtypes if dtype == "double"]
    rounded_cols = {
        name: F.round(name, 3 if name == "cv" else 2) for name in double_cols
    }
    return mart.withColumns(rounded_cols).orderBy("revenue_rank")


def item_month_mart(
    sales: DataFrame, decisions: DataFrame, names: DataFrame
) -> DataFrame:
    """Aggregate monthly sales per item over both years and join each item's current classes."""
    monthly_sales = (
        filter_periods(sales, PREVIOUS, MAIN)
        .groupBy("period", "sale_month", "period_month", "stock_code")
        .agg(
            from_cents(F.sum("cents")).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    class_cols = ["abc", "xyz", "item_group", "recommendation"]
    current_classes = decisions.select("stock_code", *class_cols)
    item_dim = current_classes.join(names, "stock_code", "full")
    enriched = lookup_join(monthly_sales, item_dim, ["stock_code"], "left", probe=sales)
    fiscal_month = F.col("period_month") + 1
    label = F.format_string("%02d %s", fiscal_month, F.lower(F.monthname("sale_month")))
    return enriched.fillna(NOT_IN_MAIN, class_cols).select(
        "period",
        "sale_month",
        fiscal_month.alias("fiscal_month"),
        label.alias("month_label"),
        "stock_code",
        "item_name",
        *class_cols,
        "revenue",
        "units",
    )
