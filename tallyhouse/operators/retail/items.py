"""Build the item feature table, with one row per item sold in the main period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import amount_per
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.retail import demand
from tallyhouse.operators.retail.classes import classify_abc
from tallyhouse.operators.retail.cleaning import filter_periods, is_in_periods
from tallyhouse.operators.retail.settings import HOLDOUT, MAIN, PREVIOUS, ShopSettings


def compute_item_reach(sales: DataFrame) -> DataFrame:
    """Count distinct `orders`, `anonymous_orders`, `customers` and `previous_orders` per item."""
    orders = (
        filter_periods(sales, PREVIOUS, MAIN)
        .groupBy("stock_code", "invoice", is_in_periods(MAIN).alias("is_main"))
        .agg(F.bool_or(F.col("customer_id").isNull()).alias("is_anonymous"))
    )
    customers = (
        filter_periods(sales, MAIN).select("stock_code", "customer_id").distinct()
    )
    is_main = F.col("is_main")
    return (
        union_by_name([orders.drop("invoice"), customers])
        .groupBy("stock_code")
        .agg(
            F.count_if(is_main).alias("orders"),
            F.count_if(is_main & F.col("is_anonymous")).alias("anonymous_orders"),
            F.count("customer_id").alias("customers"),
            F.count_if(~is_main).alias("previous_orders"),
        )
    )


def classify_items(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Return one row per main-period item with its ABC class, XYZ class and `item_group`."""
    classified = demand.classify_xyz(
        classify_abc(demand.aggregate_item_demand(sales), settings), settings
    )
    return classified.withColumn("item_group", F.concat("abc", "xyz"))


def build_item_features(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Extend `classify_items` output with all features used by the decision rules except `has_companion`."""
    items = classify_items(sales, settings).join(
        compute_item_reach(sales), "stock_code"
    )
    return demand.flag_seasonality(
        demand.flag_lifecycle(items, settings), settings
    ).withColumns(
        {
            "avg_price": amount_per("cents", "units"),
            "family": F.substring("stock_code", 1, settings.family_prefix),
        }
    )


def with_holdout_sales(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `holdout_cents`, which is null for items with no sales in the holdout period."""
    holdout_sales = (
        filter_periods(sales, HOLDOUT)
        .groupBy("stock_code")
        .agg(F.sum("cents").alias("holdout_cents"))
    )
    return items.join(holdout_sales, "stock_code", "left")
