"""Customer concentration: identify items whose revenue depends on a single customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_zero, sum_or_zero
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import percent, ratio, share_at_least
from tallyhouse.operators.retail.settings import ShopSettings

_ITEM_KEY = ["period", "stock_code"]


def customer_dependence(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Find the top identified customer per item and period, and their share of the item's total revenue."""
    customer_spend = sales.groupBy(*_ITEM_KEY, "customer_id").agg(
        F.sum("cents").alias("spent")
    )
    is_identified = F.col("customer_id").isNotNull()
    sort_key = F.struct(-F.col("spent"), "customer_id")
    per_item = customer_spend.groupBy(_ITEM_KEY).agg(
        F.sum("spent").alias("cents"),
        F.min(F.when(is_identified, sort_key))["customer_id"].alias("top_customer"),
        or_zero(F.max(F.when(is_identified, F.col("spent")))).alias("top_cents"),
        sum_or_zero("spent", where=~is_identified).alias("anonymous_cents"),
    )
    return per_item.select(
        *_ITEM_KEY,
        "cents",
        "top_customer",
        ratio("top_cents", "cents").alias("top_share"),
        ratio("anonymous_cents", "cents").alias("anonymous_share"),
        share_at_least("top_cents", "cents", settings.dependence_share).alias(
            "is_dependent"
        ),
        F.col("top_customer").isNull().alias("no_known_customer"),
    )


def dependence_by_class(items: DataFrame) -> DataFrame:
    """Summarize customer-dependent items and their percentage of revenue per ABC class."""
    dependent_cents = sum_or_zero("cents", where="is_dependent")
    return items.groupBy("abc").agg(
        F.count("*").alias("item_count"),
        F.count_if("is_dependent").alias("dependent_items"),
        F.count_if("no_known_customer").alias("anonymous_only_items"),
        from_cents(dependent_cents).alias("dependent_revenue"),
        percent(dependent_cents, F.sum("cents")).alias("dependent_revenue_percent"),
    )


def key_customers(items: DataFrame) -> DataFrame:
    """Return the customers that class A items depend on, with the count and revenue of those items."""
    dependent_items = items.filter(F.col("is_dependent") & (F.col("abc") == "A"))
    return dependent_items.groupBy(F.col("top_customer").alias("customer_id")).agg(
        F.count("*").alias("item_count"), from_cents(F.sum("cents")).alias("revenue")
    )
