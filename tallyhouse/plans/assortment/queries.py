"""Assortment review queries. Each reads the raw invoice lines and runs only the steps it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import profiling
from tallyhouse.operators.retail import (
    baskets,
    classes,
    decision,
    demand,
    dependence,
    items,
    robustness,
    summaries,
)
from tallyhouse.operators.retail.classes import ABC
from tallyhouse.operators.retail.demand import XYZ_CLASSES
from tallyhouse.operators.retail.settings import MAIN, PREVIOUS, ShopSettings
from tallyhouse.plans.assortment import review
from tallyhouse.plans.assortment.study import AssortmentAnalysis
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.tables import InputPaths
from tallyhouse.sources.workspace import store

DEFAULT_SETTINGS = ShopSettings()


def _load_sales(
    spark: SparkSession, data: InputPaths, settings: ShopSettings, *periods: str
) -> DataFrame:
    return AssortmentAnalysis(spark, data, settings).unstored_sales(*periods)


def _rank_items_by_revenue(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    return classes.classify_abc(classes.aggregate_item_revenue(sales), settings)


def abc_classes(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank items by revenue for both years, with their ABC class and Pareto curve coordinates.

    Class A holds the few items that generate most of the revenue, and class C is the long tail. An item that
    crosses a threshold is assigned to the lower class.
    """
    ranked = _rank_items_by_revenue(
        _load_sales(spark, data, settings, PREVIOUS, MAIN), settings
    )
    share_columns = ["revenue_share", "cum_revenue_share", "cum_item_share"]
    return ranked.select(
        "period", "stock_code", "revenue", "revenue_rank", *share_columns, "abc"
    )


def abc_transitions(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute year-over-year ABC class transitions for items sold in the main period.

    An item that recently dropped to class C needs a different recommendation than a long-standing
    class C item.
    """
    return classes.abc_transitions(
        _rank_items_by_revenue(
            _load_sales(spark, data, settings, PREVIOUS, MAIN), settings
        )
    )


def item_month_demand(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return units sold per item and month of the main period, and report the share of zero-demand months.

    Months without sales are zero-filled. Otherwise an item sold only once would appear perfectly stable.
    """
    series = demand.build_monthly_series(
        _load_sales(spark, data, settings, MAIN), settings
    )
    monthly_demand = demand.explode_monthly_series(
        store(series, "monthly-series"), settings
    )
    write_reports(
        spark, output_dir, zero_cells=demand.compute_zero_demand_share(monthly_demand)
    )
    return monthly_demand


def xyz_classes(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify items as X, Y or Z by monthly demand variability.

    `cv` is the coefficient of variation: the population standard deviation of monthly units divided by their
    mean, including zero-demand months. X items are easy to forecast, and Z items are not.
    """
    classified = demand.classify_xyz(
        demand.aggregate_item_demand(_load_sales(spark, data, settings, MAIN)), settings
    )
    return classified.select("stock_code", "mean_units", "std_units", "cv", "xyz")


def demand_variation_histogram(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    bins: int = 60,
) -> DataFrame:
    """Compute a histogram of the items' coefficients of variation, to assess the XYZ thresholds."""
    return profiling.compute_histogram(
        xyz_classes(spark, data, settings), "cv", bins, "item_count"
    )


def xyz_deseasonalized(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute XYZ classes adjusted for shop-wide seasonality, and report the class transitions.

    If few items change class, their variability is item-specific rather than driven by the shop's peak months.
    """
    series = demand.build_monthly_series(
        _load_sales(spark, data, settings, MAIN), settings
    )
    adjusted = demand.deseasonalize(series, settings)
    transitions = classes.build_transition_matrix(
        adjusted, "xyz", XYZ_CLASSES, "adjusted_xyz", XYZ_CLASSES
    )
    write_reports(spark, output_dir, xyz_changes=transitions)
    return adjusted


def item_lifecycle(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag new and discontinued items, and compute demand variability since launch for new items.

    Both appear underperforming and erratic over a full year only because they were on sale for part of it.
    """
    history = demand.aggregate_item_demand(
        _load_sales(spark, data, settings, PREVIOUS, MAIN)
    )
    classified = demand.with_xyz_since_launch(
        demand.flag_lifecycle(history, settings), settings
    )
    return classified.select(
        "stock_code",
        "first_sale",
        "last_sale",
        "is_new",
        "is_stopped",
        "launch_cv",
        "launch_xyz",
    )


def item_seasonality(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag seasonal items, whose monthly demand is correlated year over year.

    Their demand is variable but predictable, so they are exempt from delisting.
    """
    activity_columns = [
        "orders",
        "previous_orders",
        "active_months",
        "previous_active_months",
    ]
    sales = AssortmentAnalysis(spark, data, settings).stored_sales(PREVIOUS, MAIN)
    classified = demand.classify_xyz(demand.aggregate_item_demand(sales), settings)
    flagged = demand.flag_seasonality(
        classified.join(items.compute_item_reach(sales), "stock_code"), settings
    )
    return flagged.select("stock_code", "yoy_corr", *activity_columns, "is_seasonal")


def item_statistics(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the distributions used to set thresholds: demand variability and the reach of class C items."""
    return summaries.compute_item_statistics(
        AssortmentAnalysis(spark, data, settings).items
    )


def shop_kpis(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the shop's KPIs and revenue concentration for the main period."""
    sales = AssortmentAnalysis(spark, data, settings).stored_sales(MAIN)
    return summaries.compute_shop_kpis(sales, _rank_items_by_revenue(sales, settings))


def top_items(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten best-selling items overall and the top three in each ABC class."""
    analysis = AssortmentAnalysis(spark, data, settings)
    scopes = [(F.lit("all"), 10), (F.col("abc"), 3)]
    return summaries.get_top_items(
        _rank_items_by_revenue(analysis.main_sales, settings), analysis.names, scopes
    )


def top_z_items(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the three best-selling class Z items for each cause of erratic demand."""
    analysis = AssortmentAnalysis(spark, data, settings)
    z_items = analysis.items.filter(F.col("xyz") == "Z")
    return summaries.get_top_items(z_items, analysis.names, [(summaries.z_reason(), 3)])


def class_summary(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize item count and revenue for each ABC class and each XYZ class."""
    return summaries.class_summary(
        items.classify_items(_load_sales(spark, data, settings, MAIN), settings)
    )


def z_reasons(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize class Z items by cause of erratic demand: new, discontinued, seasonal or unexplained.

    Only the unexplained items are inherently hard to forecast.
    """
    return summaries.z_reasons(AssortmentAnalysis(spark, data, settings).items)


def abc_xyz_matrix(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize item count, revenue, reach and lifecycle flags per ABC-XYZ group, with totals.

    The class `all` marks a total row. Orders and customers are distinct counts, so they are not additive.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    return summaries.build_abc_xyz_matrix(analysis.items, analysis.sales)


def abc_xyz_grid(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ABC-XYZ matrix as a 3x3 heat map of item count and revenue."""
    return summaries.abc_xyz_grid(
        items.classify_items(_load_sales(spark, data, settings, MAIN), settings)
    )


def customer_dependence(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag items whose revenue depends on a single customer, and report them by class and by customer.

    Even a class A item can lose its revenue if that customer churns.
    """
    item_dependence = dependence.customer_dependence(
        _load_sales(spark, data, settings, MAIN), settings
    )
    classified = store(classes.classify_abc(item_dependence, settings), "dependence")
    write_reports(
        spark,
        output_dir,
        dependence_by_class=dependence.dependence_by_class(classified),
        key_customers=dependence.key_customers(classified),
    )
    dependence_columns = [
        "top_customer",
        "top_share",
        "anonymous_share",
        "is_dependent",
        "no_known_customer",
    ]
    return classified.select("stock_code", "abc", "revenue", *dependence_columns)


def basket_pairs(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count co-purchases of each C item with each A item, and report its attachment rate to any A item.

    Returns one row per pair that shares an order. A low-revenue item may be worth keeping if it drives
    sales of a best seller.
    """
    sales = AssortmentAnalysis(spark, data, settings).stored_sales(MAIN)
    order_baskets = baskets.Baskets(sales, baskets.build_basket_items(sales, settings))
    write_reports(spark, output_dir, attachment=order_baskets.attachment())
    return baskets.with_lift(order_baskets.pairs(), sales).drop("c_orders", "a_orders")


def item_companions(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the C items consistently co-purchased with an A item, each with its best companion.

    Delisting them could reduce the companion's sales. A pair requires multiple customers, to exclude
    patterns caused by a single wholesaler.
    """
    sales = AssortmentAnalysis(spark, data, settings).stored_sales(MAIN)
    stable_pairs = baskets.stable_pairs(
        sales, baskets.build_basket_items(sales, settings), settings
    )
    return baskets.select_best_companions(baskets.with_lift(stable_pairs, sales))


def companion_item_groups(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find groups of items connected by stable co-purchases, which are best kept or delisted together."""
    sales = AssortmentAnalysis(spark, data, settings).stored_sales(MAIN)
    basket_items = store(baskets.build_basket_items(sales, settings), "basket-items")
    return baskets.find_companion_groups(
        baskets.stable_pairs(sales, basket_items, settings), basket_items
    )


def assortment_decision(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one recommendation per item (keep, watch, check, review or delist) with supporting metrics.

    New and seasonal items are exempt from delisting. Items that stopped selling need a status or stock check.
    Other items are delisted only if they underperform and are not co-purchased with a best seller.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    recommendations = analysis.decide()
    analysis.check_decision(recommendations)
    metric_columns = [
        "revenue",
        "units",
        "orders",
        "customers",
        "anonymous_orders",
        "active_months",
    ]
    flag_columns = ["is_new", "is_stopped", "is_seasonal", "has_companion"]
    return recommendations.select(
        "stock_code",
        "item_group",
        *metric_columns,
        "avg_price",
        *flag_columns,
        "recommendation"
    )


def product_families(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Identify product families that would be fully or partially delisted, and report totals by family size.

    Variants share a stock code prefix. A retained variant may absorb the demand for a delisted one.
    """
    families = decision.product_families(
        AssortmentAnalysis(spark, data, settings).decided
    )
    write_reports(spark, output_dir, family_totals=decision.family_totals(families))
    return families


def delisting_effect(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the items, revenue and orders affected by each recommendation.

    `both_lists` is the union of the items to delist and the items that need a status check.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    return decision.compute_delisting_effect(analysis.decided, analysis.sales)


def former_hits(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank discontinued low-revenue items by their prior-year performance.

    If a former best seller stops selling, a supply problem is more likely than a loss of demand.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    return decision.former_hits(
        analysis.decide(companions_of=F.col("is_stopped")), analysis.sales, settings
    )


def lost_revenue(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the revenue lost on class A and B items that stopped selling.

    One estimate uses their prior-year sales as is. The other applies the growth rate of items still selling.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    # Only class C items can have a companion, and the estimates exclude them.
    ab_items = analysis.items.filter(F.col("abc") != "C").withColumn(
        "has_companion", F.lit(False)
    )
    return decision.lost_revenue(
        decision.with_recommendation(ab_items, settings), analysis.sales, settings
    )


def customer_exposure(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bucket customers by their share of spend on delisting candidates.

    Customers who mostly buy these items may churn, putting the rest of their revenue at risk.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    return decision.customer_exposure(analysis.decided, analysis.sales)


def abc_net_of_returns(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute ABC classes net of all returns, and report the changes in class and revenue.

    Cleaning removes only fully cancelled purchases; this measures the sensitivity to that choice.
    """
    distinct_lines = AssortmentAnalysis(spark, data, settings).distinct_lines()
    comparison = store(
        robustness.abc_net_of_returns(distinct_lines, settings), "net-abc"
    )
    write_reports(
        spark,
        output_dir,
        abc_changes=classes.build_transition_matrix(
            comparison, "abc", ABC, "net_abc", ABC
        ),
        net_revenue=robustness.compute_net_revenue_share(comparison),
    )
    return comparison


def duplicate_sensitivity(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the items that would change group if unexplained duplicate lines were treated as real sales.

    A duplicate line may be a load error or an item scanned twice; the data does not distinguish the two.
    """
    return robustness.duplicate_sensitivity(
        AssortmentAnalysis(spark, data, settings).distinct_lines(), settings
    )


def threshold_sweep(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how the delisting candidates change when thresholds are varied one at a time.

    Returns one row per parameter and value. Recommendations that hold across nearby values are robust to
    the choice of threshold.
    """
    grid = robustness.ThresholdGrid()
    recommendations = AssortmentAnalysis(spark, data, settings).decide(
        companions_of=grid.may_be_weak()
    )
    return robustness.threshold_sweep(recommendations, settings, grid)


def holdout_validation(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the recommendations against sales made after the decision date.

    Delisting candidates should have negligible revenue in the holdout period, which is not used to select them.
    """
    analysis = AssortmentAnalysis(spark, data, settings)
    return robustness.holdout_validation(analysis.decided, analysis.sales)


def delisting_backtest(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the rules using only the data available a year earlier, and measure how the items performed.

    Unlike holdout validation, this tracks the selected items through a full seasonal cycle.
    """
    distinct_lines = AssortmentAnalysis(spark, data, settings).distinct_lines()
    return robustness.backtest(
        store(distinct_lines.drop("description", "country"), "lines"), settings
    )


def review_list_export(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the items to delist or check as CSV for the purchasing team, and return the exported rows.

    Two columns flag uncertain cases: items with only anonymous purchases, and items that appear seasonal
    but have too few orders to confirm it.
    """
    return review.export_review_list(
        AssortmentAnalysis(spark, data, settings), output_dir
    )


def item_mart_export(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the dashboard's wide item mart as CSV, and return it at full precision."""
    return review.export_item_mart(
        AssortmentAnalysis(spark, data, settings), output_dir
    )


def item_month_mart_export(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export two years of monthly item sales with current classes as CSV, and return the exported rows."""
    return review.export_item_month_mart(
        AssortmentAnalysis(spark, data, settings), output_dir
    )
