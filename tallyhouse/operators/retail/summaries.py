"""Shop-level and class-level metrics for clean sales and classified items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    first_match,
    explode_records,
    or_zero,
    sum_or_zero,
)
from tallyhouse.functions.money import CENTS_PER_UNIT, amount_per, from_cents
from tallyhouse.functions.ratios import percent, ratio
from tallyhouse.operators.core.frames import (
    union_and_sum,
    explode_segments,
    create_literal_df,
    merge_single_rows,
    union_by_name,
    with_overall_group,
)
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.quantiles import (
    exact_percentiles,
    percentile_of_ranked,
    rank_distinct_values,
)
from tallyhouse.operators.core.ranking import top_n_per_group
from tallyhouse.operators.core.reach import count_distinct_reach
from tallyhouse.operators.profiling import describe_numbers
from tallyhouse.operators.retail.classes import ABC
from tallyhouse.operators.retail.cleaning import filter_periods
from tallyhouse.operators.retail.demand import XYZ_CLASSES
from tallyhouse.operators.retail.settings import MAIN, PREVIOUS, ShopSettings

ALL = "all"

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_shop_kpis(
    sales: DataFrame, ranked_items: DataFrame, low_revenue_threshold: float = 100
) -> DataFrame:
    """Compute one period's KPIs and the revenue concentration across ABC-ranked items."""
    sales_metrics = sales.agg(
        F.count_distinct("customer_id").alias("customers"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero("cents").alias("cents"),
        sum_or_zero("cents", where=F.col("customer_id").isNull()).alias(
            "anonymous_cents"
        ),
    )
    order_values = sales.groupBy("invoice").agg(F.sum("cents").alias("value"))
    order_metrics = rank_distinct_values(order_values, "value").agg(
        sum_or_zero("copies").alias("orders"),
        percentile_of_ranked("value", 0.5).alias("median_cents"),
    )
    rank = F.col("revenue_rank")
    item_count = F.col("period_items")
    share_conditions = {
        "top10_share": rank <= 10,
        "top_percent_share": rank <= F.floor(item_count / 100),
        "bottom_half_share": rank > item_count - F.floor(item_count / 2),
    }
    is_low_revenue = F.col("cents") < low_revenue_threshold * CENTS_PER_UNIT
    item_metrics = ranked_items.agg(
        F.count("*").alias("item_count"),
        *[
            or_zero(ratio(sum_or_zero("cents", where=condition), F.sum("cents"))).alias(
                name
            )
            for name, condition in share_conditions.items()
        ],
        ratio(F.count_if(is_low_revenue), F.count("*")).alias("small_item_share"),
    )
    return merge_single_rows(sales_metrics, order_metrics, item_metrics).select(
        "item_count",
        "orders",
        "customers",
        "units",
        from_cents("cents").alias("revenue"),
        amount_per("cents", "orders").alias("mean_order"),
        from_cents("median_cents").alias("median_order"),
        ratio("anonymous_cents", "cents").alias("anonymous_share"),
        *share_conditions,
        "small_item_share",
    )


def monthly_sales_yoy(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Compare revenue and orders for each main-period month with the same month of the previous period."""
    monthly_sales = (
        filter_periods(sales, PREVIOUS, MAIN)
        .groupBy("period", "period_month")
        .agg(
            F.sum("cents").alias("cents"), F.count_distinct("invoice").alias("invoices")
        )
    )
    month_spine = sales.sparkSession.range(len(settings.main), numPartitions=1)
    month_spine = month_spine.select(F.col("id").cast("int").alias("period_month"))
    sale_month = F.add_months(F.lit(settings.main.first_month), "period_month")
    is_main = F.col("period") == MAIN
    is_previous = F.col("period") == PREVIOUS
    cents = sum_or_zero("cents", where=is_main)
    previous_cents = sum_or_zero("cents", where=is_previous)
    return (
        monthly_sales.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(sale_month.alias("sale_month"))
        .agg(
            from_cents(cents).alias("revenue"),
            sum_or_zero("invoices", where=is_main).alias("orders"),
            from_cents(previous_cents).alias("previous_revenue"),
            sum_or_zero("invoices", where=is_previous).alias("previous_orders"),
            (ratio(cents, previous_cents) - 1).alias("revenue_growth"),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value quantiles by month and overall using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    orders = sales.groupBy("sale_month", "invoice").agg(F.sum("cents").alias("cents"))
    estimates = F.percentile_approx(
        "cents", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    orders_with_overall = with_overall_group(
        orders.withColumn("counted", F.lit(1)), "sale_month"
    )
    overall_placeholder = create_literal_df(sales.sparkSession, [{"counted": 0}])
    return (
        union_by_name([orders_with_overall, overall_placeholder])
        .groupBy("sale_month")
        .agg(
            F.sum("counted").alias("orders"),
            amount_per(F.sum("cents"), F.sum("counted")).alias("mean_value"),
            *[
                from_cents(estimates[index]).alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def get_top_items(
    items: DataFrame, item_names: DataFrame, scopes: list[tuple[Column, int]]
) -> DataFrame:
    """Return the top ABC-ranked items by revenue for each (label, limit) pair in `scopes`."""
    scoped_items = items.select(
        explode_records({"scope": label, "shown": limit} for label, limit in scopes),
        "stock_code",
        "revenue",
        "revenue_rank",
        (F.col("revenue_share") * 100).alias("revenue_percent"),
    )
    top_items = top_n_per_group(
        scoped_items, ["scope"], ["revenue_rank"], max(limit for _, limit in scopes)
    )
    named_items = top_items.filter(F.col("position") <= F.col("shown")).join(
        item_names, "stock_code", "left"
    )
    return named_items.select(
        "scope", "position", "stock_code", "item_name", "revenue", "revenue_percent"
    )


def _size_aggs() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        percent(F.count("*"), F.max("period_items")).alias("item_percent"),
        from_cents(F.sum("cents")).alias("revenue"),
        percent(F.sum("cents"), F.max("period_cents")).alias("revenue_percent"),
    ]


def class_summary(items: DataFrame) -> DataFrame:
    """Summarize item counts and revenue for each ABC class and each XYZ class."""
    schemes = {"abc": "abc", "xyz": "xyz"}
    segments = explode_segments(items, schemes, "cents", "period_cents", "period_items")
    keys = [F.col("dimension").alias("scheme"), F.col("segment").alias("item_class")]
    return segments.groupBy(keys).agg(*_size_aggs())


def compute_item_statistics(items: DataFrame) -> DataFrame:
    """Compute moments and percentiles of `cv` for all items and of sales metrics for class C items."""
    class_c_items = items.filter(F.col("abc") == "C")
    measures = {"cv": items.select("cv")}
    for name in ("revenue", "orders", "customers", "active_months"):
        measures[f"c_{name}"] = class_c_items.select(name)
    return describe_numbers(
        measures,
        {f"p{percentile}": percentile / 100 for percentile in (10, 25, 50, 75, 90)},
    )


def z_reason() -> Column:
    """Return an expression that labels the reason for an item's erratic (class Z) demand."""
    flags = {"new": "is_new", "stopped": "is_stopped", "seasonal": "is_seasonal"}
    return first_match(
        ((name, F.col(flag)) for name, flag in flags.items()), "unexplained"
    )


def z_reasons(items: DataFrame) -> DataFrame:
    """Summarize class Z item counts and revenue by `z_reason`."""
    class_z_items = items.filter(F.col("xyz") == "Z")
    reasons = class_z_items.groupBy(z_reason().alias("reason")).agg(*_size_aggs())
    z_item_count = F.sum("item_count").over(Window.partitionBy())
    z_percent = percent("item_count", z_item_count).alias("z_percent")
    return reasons.select(
        "reason", "item_count", z_percent, "revenue", "revenue_percent"
    )


def build_abc_xyz_matrix(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute main-period totals, distinct counts, medians and flag counts by group, by class and overall."""
    cell_keys = ["abc", "xyz"]
    cell_items = items
    for key in cell_keys:
        cell_items = cell_items.withColumn(key, F.explode(F.array(key, F.lit(ALL))))
    flag_counts = {
        f"{name}_items": F.count_if(f"is_{name}")
        for name in ("new", "stopped", "seasonal")
    }
    totals = cell_items.groupBy(cell_keys).agg(
        *_size_aggs(),
        F.sum("units").alias("units"),
        *[count.alias(name) for name, count in flag_counts.items()],
    )
    matrix = union_and_sum(
        [
            totals,
            *_compute_cell_distinct_counts(items, sales),
            _compute_cell_medians(cell_items),
        ],
        cell_keys,
    )
    non_flag_cols = [name for name in matrix.columns if name not in flag_counts]
    return (
        matrix.filter(F.col("item_count").isNotNull())
        .select(*non_flag_cols, *flag_counts)
        .fillna(0, "customers")
    )


def _compute_cell_distinct_counts(
    items: DataFrame, sales: DataFrame
) -> list[DataFrame]:
    """Count distinct orders and customers per cell. These counts are non-additive and cannot be rolled up."""
    groups_by_cell = {
        f"{abc}/{xyz}": [
            a + x
            for a in ABC
            if abc in (a, ALL)
            for x in XYZ_CLASSES
            if xyz in (x, ALL)
        ]
        for abc in (*ABC, ALL)
        for xyz in (*XYZ_CLASSES, ALL)
    }
    item_groups = items.select("stock_code", "item_group")
    lines = filter_periods(sales, MAIN).select("stock_code", "invoice", "customer_id")
    lines = lookup_join(lines, item_groups, ["stock_code"], "inner")
    class_labels = F.split("group", "/")
    return [
        count_distinct_reach(
            lines, entity_col, "item_group", groups_by_cell, output_col
        ).select(class_labels[0].alias("abc"), class_labels[1].alias("xyz"), output_col)
        for entity_col, output_col in (
            ("invoice", "orders"),
            ("customer_id", "customers"),
        )
    ]


def _compute_cell_medians(cell_items: DataFrame) -> DataFrame:
    measures = {"median_active_months": "active_months", "median_price": "avg_price"}
    unpivoted = cell_items.unpivot(
        ["abc", "xyz"], list(measures.values()), "measure", "value"
    )
    medians = exact_percentiles(
        unpivoted, "value", {"median": 0.5}, ["abc", "xyz", "measure"]
    )
    return medians.select(
        "abc",
        "xyz",
        *[
            F.when(F.col("measure") == source_col, F.col("median")).alias(name)
            for name, source_col in measures.items()
        ],
    )


def abc_xyz_grid(items: DataFrame) -> DataFrame:
    """Pivot item counts and revenue percentages into a 3x3 grid with one row per ABC class."""
    placeholders = create_literal_df(
        items.sparkSession, [{"abc": name} for name in ABC]
    )
    counts, shares = [], []
    for name in XYZ_CLASSES:
        in_class = F.col("xyz") == name
        share = or_zero(
            percent(sum_or_zero("cents", where=in_class), F.max("period_cents"))
        )
        counts.append(F.count_if(in_class).alias(f"{name.lower()}_items"))
        shares.append(share.alias(f"{name.lower()}_revenue_percent"))
    padded_items = items.unionByName(placeholders, allowMissingColumns=True)
    return padded_items.groupBy("abc").agg(*counts, *shares)
