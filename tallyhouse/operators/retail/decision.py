"""Derive recommendations from item features and estimate their impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, or_zero, sum_or_zero
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import percent, ratio, share_at_most
from tallyhouse.operators.core.frames import union_and_sum, create_literal_df
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.operators.core.reach import count_distinct_reach
from tallyhouse.operators.retail.classes import with_previous_class
from tallyhouse.operators.retail.cleaning import filter_periods
from tallyhouse.operators.retail.settings import MAIN, ShopSettings

RECOMMENDATIONS = (
    "watch_new",
    "keep_seasonal",
    "check_status",
    "check_stock",
    "manual_review",
    "delist",
    "keep",
)
REMOVAL_RECOMMENDATIONS = ("delist", "check_status")
BOTH_LISTS = "both_lists"

EXPOSURE_BANDS = (0.05, 0.2, 0.5, 1.0)


def is_underperforming(settings: ShopSettings) -> Column:
    """Check for low revenue, erratic demand and few orders. Each anonymous order counts as a possible buyer."""
    condition = (F.col("item_group") == "CZ") & (
        F.col("orders") <= settings.weak_max_orders
    )
    if settings.weak_max_buyers is None:
        return condition
    return condition & (
        F.col("customers") + F.col("anonymous_orders") <= settings.weak_max_buyers
    )


def recommendation_expr() -> Column:
    """Return the recommendation of the first rule that matches an item's flags."""
    discontinued = F.col("is_stopped")
    underperforming = F.col("is_weak")
    rules = {
        "watch_new": F.col("is_new"),
        "keep_seasonal": F.col("is_seasonal"),
        "check_status": discontinued & (F.col("abc") == "C"),
        "check_stock": discontinued,
        "manual_review": underperforming & F.col("has_companion"),
        "delist": underperforming,
    }
    return first_match(rules.items(), "keep")


def has_recommendation(*names: str) -> Column:
    return F.col("recommendation").isin(*names)


def flag_companions(
    items: DataFrame, stable_pairs: DataFrame, in_scope: Column | None = None
) -> DataFrame:
    """Add `has_companion`. If the pair search was limited to `in_scope` items, it is null for the rest."""
    pair_counts = stable_pairs.groupBy(F.col("c_item").alias("stock_code")).agg(
        F.count("*").alias("partners")
    )
    has_match = F.col("partners").isNotNull()
    flag = has_match if in_scope is None else F.when(in_scope, has_match)
    return (
        items.join(pair_counts, "stock_code", "left")
        .withColumn("has_companion", flag)
        .drop("partners")
    )


def with_recommendation(items: DataFrame, settings: ShopSettings) -> DataFrame:
    """Add `is_weak` and `recommendation` to item features. Requires the `has_companion` column."""
    flagged = items.withColumn("is_weak", is_underperforming(settings))
    return flagged.withColumn("recommendation", recommendation_expr())


def with_combined_list(items: DataFrame) -> DataFrame:
    """Emit an extra `BOTH_LISTS` row for each item recommended for removal."""
    labels = F.array(
        "recommendation",
        F.when(has_recommendation(*REMOVAL_RECOMMENDATIONS), BOTH_LISTS),
    )
    return items.withColumn("recommendation", F.explode(F.array_compact(labels)))


def _join_recommendations(sales: DataFrame, decisions: DataFrame) -> DataFrame:
    recommendations = decisions.select("stock_code", "recommendation")
    return lookup_join(
        filter_periods(sales, MAIN), recommendations, ["stock_code"], "inner"
    )


def compute_delisting_effect(decisions: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate the items, revenue and orders affected by each recommendation."""
    item_totals = (
        with_combined_list(decisions)
        .groupBy("recommendation")
        .agg(
            F.count("*").alias("item_count"),
            percent(F.count("*"), F.max("period_items")).alias("item_percent"),
            from_cents(F.sum("cents")).alias("revenue"),
            percent(F.sum("cents"), F.max("period_cents")).alias("revenue_percent"),
        )
    )
    groups = {name: [name] for name in RECOMMENDATIONS}
    groups |= {BOTH_LISTS: REMOVAL_RECOMMENDATIONS, "any": RECOMMENDATIONS}
    lines = _join_recommendations(sales, decisions)
    orders = count_distinct_reach(lines, "invoice", "recommendation", groups, "orders")
    orders = orders.select(
        F.col("group").alias("recommendation"),
        "orders",
        percent("orders", F.max("orders").over(Window.partitionBy())).alias(
            "order_percent"
        ),
    )
    default_row = create_literal_df(
        decisions.sparkSession, [{"recommendation": BOTH_LISTS, "item_count": 0}]
    )
    effect = union_and_sum([item_totals, orders, default_row], ["recommendation"])
    return effect.filter(F.col("item_count").isNotNull()).fillna(0)


def product_families(decisions: DataFrame) -> DataFrame:
    """Count variants to remove and retain per family. Out-of-stock variants do not count as substitutes."""
    removal_count = F.count_if(has_recommendation(*REMOVAL_RECOMMENDATIONS))
    retained_count = F.count_if(
        ~has_recommendation(*REMOVAL_RECOMMENDATIONS, "check_stock")
    )
    variant_count = F.count("*")
    return decisions.groupBy("family").agg(
        variant_count.alias("variants"),
        from_cents(F.sum("cents")).alias("revenue"),
        removal_count.alias("leaving_items"),
        retained_count.alias("staying_items"),
        ((variant_count > 1) & (removal_count == variant_count)).alias("leaves_whole"),
        F.when(retained_count > 0, removal_count)
        .otherwise(0)
        .alias("leaving_with_sibling"),
    )


def family_totals(families: DataFrame) -> DataFrame:
    """Aggregate totals for single-item and multi-variant families."""
    family_type = F.when(F.col("variants") > 1, "several_variants").otherwise(
        "single_item"
    )
    return families.groupBy(family_type.alias("kind")).agg(
        F.count("*").alias("families"),
        F.sum("variants").alias("item_count"),
        F.round(F.sum("revenue"), 2).alias("revenue"),
        F.sum("leaving_items").alias("leaving_items"),
        F.count_if("leaves_whole").alias("families_leaving_whole"),
        F.sum("leaving_with_sibling").alias("leaving_with_sibling"),
    )


def former_hits(
    decisions: DataFrame, sales: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Rank discontinued class C items by previous-year revenue within their previous ABC class."""
    discontinued = decisions.filter(has_recommendation("check_status"))
    discontinued = with_previous_class(
        discontinued.select("stock_code", "cents", "last_sale", "has_companion"),
        sales,
        settings,
    )
    order_by = [F.desc("previous_cents"), "stock_code"]
    return with_running_totals(
        discontinued, order_by, ["previous_abc"], ["previous_cents", "cents"]
    ).select(
        "stock_code",
        "previous_abc",
        "position",
        from_cents("previous_cents").alias("previous_revenue"),
        from_cents("cents").alias("revenue"),
        "last_sale",
        "has_companion",
        F.col("group_size").alias("class_items"),
        from_cents("previous_cents_total").alias("class_previous_revenue"),
        from_cents("cents_total").alias("class_revenue"),
    )


def lost_revenue(
    decisions: DataFrame, sales: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Estimate the revenue that `check_stock` items lost in the trailing months without sales.

    `last_year_estimate` is their revenue in the same months a year earlier. `growth_estimate` scales
    their revenue by the growth of class A and B items with a `keep` recommendation.
    """
    in_main_tail = settings.main.final(settings.silent_months).contains("sale_month")
    in_previous_tail = settings.previous.final(settings.silent_months).contains(
        "sale_month"
    )
    trailing_sales = (
        sales.filter(in_main_tail | in_previous_tail)
        .groupBy("stock_code")
        .agg(
            sum_or_zero("cents", where=in_main_tail).alias("late_cents"),
            F.sum(F.when(in_previous_tail, F.col("cents"))).alias("last_year_cents"),
        )
    )
    is_out_of_stock = has_recommendation("check_stock")
    is_baseline = has_recommendation("keep") & F.col("abc").isin("A", "B")
    baseline_trailing_cents = sum_or_zero("late_cents", where=is_baseline)
    growth = ratio(
        baseline_trailing_cents,
        sum_or_zero("cents", where=is_baseline) - baseline_trailing_cents,
    )
    revenue = from_cents(sum_or_zero("cents", where=is_out_of_stock))
    return decisions.join(trailing_sales, "stock_code", "left").agg(
        F.count_if(is_out_of_stock).alias("item_count"),
        F.count_if(is_out_of_stock & F.col("last_year_cents").isNotNull()).alias(
            "sold_last_year"
        ),
        revenue.alias("revenue"),
        from_cents(sum_or_zero("last_year_cents", where=is_out_of_stock)).alias(
            "last_year_estimate"
        ),
        growth.alias("growth"),
        (revenue * growth).alias("growth_estimate"),
    )


def customer_exposure(
    decisions: DataFrame, sales: DataFrame, bands: Sequence[float] = EXPOSURE_BANDS
) -> DataFrame:
    """Group identified customers into bands by their share of spend on items recommended for delisting."""
    identified_sales = _join_recommendations(
        sales.filter(F.col("customer_id").isNotNull()), decisions
    )
    customer_spend = identified_sales.groupBy("customer_id").agg(
        F.sum("cents").alias("cents"),
        sum_or_zero("cents", where=has_recommendation("delist")).alias("exposed"),
    )
    band = first_match(
        enumerate(
            (share_at_most("exposed", "cents", upper_bound) for upper_bound in bands), 1
        )
    )
    banded = customer_spend.filter(F.col("exposed") > 0).select(
        band.alias("band"), F.lit(1).alias("customers"), "cents", "exposed"
    )
    band_spine = create_literal_df(
        decisions.sparkSession,
        [
            {"band": band_id, "upper_share": float(upper_bound)}
            for band_id, upper_bound in enumerate(bands, 1)
        ],
    )
    total_cents = decisions.agg(F.sum("cents")).scalar()
    band_totals = union_and_sum([banded, band_spine], ["band"]).fillna(0)
    return band_totals.select(
        "band",
        "upper_share",
        "customers",
        from_cents("cents").alias("revenue"),
        from_cents("exposed").alias("delist_revenue"),
        or_zero(percent("cents", total_cents)).alias("revenue_percent"),
    )
