"""Monthly demand metrics per item: variability (XYZ), lifecycle and seasonality.

Sales are aggregated to summary statistics per item, such as the sum and sum of squares of monthly
units. All metrics are derived from these aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import series
from tallyhouse.functions.columns import ColumnLike, first_match, sum_or_zero
from tallyhouse.functions.dates import calendar_months_between
from tallyhouse.functions.ratios import ratio, to_wide_integer
from tallyhouse.operators.retail.cleaning import filter_periods, is_in_periods
from tallyhouse.operators.retail.settings import MAIN, PREVIOUS, ShopSettings
from tallyhouse.sources.workspace import store

XYZ_CLASSES = ("X", "Y", "Z")

# Floating-point tolerance, so a coefficient of variation exactly on a boundary stays in the lower class.
_TOLERANCE = 1e-12


def demand_aggs(prefix: str = "") -> list[Column]:
    """Return aggregates over an item's monthly `units`: sum, sum of squares and active month count."""
    units = F.col(f"{prefix}units")
    return [
        F.sum(units).alias(f"{prefix}units"),
        F.sum(to_wide_integer(units) * units).alias(f"{prefix}squares"),
        F.count_if(units > 0).alias(f"{prefix}active_months"),
    ]


def aggregate_item_demand(sales: DataFrame) -> DataFrame:
    """Return `cents`, first and last sale month, and both years' `demand_aggs` per main-period item."""
    monthly_sales = (
        filter_periods(sales, PREVIOUS, MAIN)
        .groupBy("stock_code", "period_month")
        .agg(
            sum_or_zero("cents", where=is_in_periods(MAIN)).alias("cents"),
            sum_or_zero("quantity", where=is_in_periods(MAIN)).alias("units"),
            sum_or_zero("quantity", where=is_in_periods(PREVIOUS)).alias(
                "previous_units"
            ),
            F.min("sale_month").alias("first_sale"),
            F.max("sale_month").alias("last_sale"),
        )
    )
    items = monthly_sales.groupBy("stock_code").agg(
        F.lit(MAIN).alias("period"),
        F.sum("cents").alias("cents"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        *demand_aggs(),
        *demand_aggs("previous_"),
        F.sum(to_wide_integer("units") * F.col("previous_units")).alias("products"),
    )
    return items.filter(F.col("units") > 0)


def _xyz_class(scaled_var: ColumnLike, settings: ShopSettings) -> Column:
    conditions = [
        series.coefficient_of_variation_at_most(scaled_var, "units", bound)
        for bound in settings.xyz_bounds
    ]
    return first_match(zip(XYZ_CLASSES, conditions), XYZ_CLASSES[-1])


def classify_xyz(items: DataFrame, settings: ShopSettings) -> DataFrame:
    """Assign XYZ classes by `cv`, the population standard deviation of monthly units divided by the mean."""
    n_months = len(settings.main)
    return items.withColumn(
        "scatter", series.scaled_covariance(n_months, "squares", "units", "units")
    ).withColumns(
        {
            "mean_units": F.col("units") / n_months,
            "std_units": F.sqrt("scatter") / n_months,
            "cv": series.coefficient_of_variation("scatter", "units"),
            "xyz": _xyz_class("scatter", settings),
        }
    )


def is_new(settings: ShopSettings) -> Column:
    return F.col("first_sale") >= settings.new_from


def is_discontinued(settings: ShopSettings) -> Column:
    return F.col("last_sale") <= settings.stopped_by


def flag_lifecycle(items: DataFrame, settings: ShopSettings) -> DataFrame:
    return items.withColumns(
        {"is_new": is_new(settings), "is_stopped": is_discontinued(settings)}
    )


def with_xyz_since_launch(items: DataFrame, settings: ShopSettings) -> DataFrame:
    """Add `launch_cv` and `launch_xyz` for new items, excluding the months before their first sale."""
    launch_month = F.greatest("first_sale", F.lit(settings.main.first_month))
    n_months = calendar_months_between(launch_month, F.lit(settings.main.end))
    is_eligible = is_new(settings) & (n_months >= settings.min_launch_months)
    scaled_var = series.scaled_covariance(n_months, "squares", "units", "units")
    return items.withColumns(
        {
            "launch_cv": F.when(
                is_eligible, series.coefficient_of_variation(scaled_var, "units")
            ),
            "launch_xyz": F.when(is_eligible, _xyz_class(scaled_var, settings)),
        }
    )


def has_yoy_correlation(settings: ShopSettings) -> Column:
    return series.correlation_at_least(
        "joint_scatter", "scatter", "previous_scatter", settings.seasonal_corr
    )


def is_seasonal(settings: ShopSettings) -> Column:
    """Check for seasonality, requiring a minimum order count in both years to avoid spurious correlation."""
    has_min_orders = (
        F.least("orders", "previous_orders") >= settings.seasonal_min_orders
    )
    return has_yoy_correlation(settings) & has_min_orders


def flag_seasonality(items: DataFrame, settings: ShopSettings) -> DataFrame:
    """Add `yoy_corr` and `is_seasonal`. Requires XYZ-classified items with order counts for both years."""
    n_months = len(settings.main)
    previous_col = "previous_units"
    item_stats = items.withColumns(
        {
            "previous_scatter": series.scaled_covariance(
                n_months, "previous_squares", previous_col, previous_col
            ),
            "joint_scatter": series.scaled_covariance(
                n_months, "products", "units", previous_col
            ),
        }
    )
    return item_stats.withColumns(
        {
            "yoy_corr": series.correlation(
                "joint_scatter", "scatter", "previous_scatter"
            ),
            "is_seasonal": is_seasonal(settings),
        }
    )


def build_monthly_series(sales: DataFrame, settings: ShopSettings) -> DataFrame:
    """Build a `monthly_units` array per main-period item, zero-filling months without sales."""
    month_aggs = [
        sum_or_zero("quantity", where=F.col("period_month") == index)
        for index in range(len(settings.main))
    ]
    return (
        filter_periods(sales, MAIN)
        .groupBy("stock_code")
        .agg(F.array(*month_aggs).alias("monthly_units"))
    )


def explode_monthly_series(item_series: DataFrame, settings: ShopSettings) -> DataFrame:
    """Explode the output of `build_monthly_series` into one row per item and month."""
    exploded = item_series.select(
        "stock_code", F.posexplode("monthly_units").alias("index", "units")
    )
    month = F.add_months(F.lit(settings.main.first_month), "index")
    return exploded.select("stock_code", month.alias("sale_month"), "units")


def compute_zero_demand_share(demand: DataFrame) -> DataFrame:
    zero_count = F.count_if(F.col("units") == 0)
    return demand.agg(
        F.count("*").alias("cells"),
        zero_count.alias("zero_cells"),
        ratio(zero_count, F.count("*")).alias("zero_share"),
    )


def deseasonalize(item_series: DataFrame, settings: ShopSettings) -> DataFrame:
    """Compute XYZ classes for `build_monthly_series` output before and after seasonal adjustment.

    CV is scale-invariant, so dividing by shop-wide monthly units is equivalent to using a seasonal index.
    """
    item_series = store(item_series, "monthly-series")
    month_cols = [F.col("monthly_units")[index] for index in range(len(settings.main))]
    sums = {
        "units": sum(month_cols),
        "squares": sum(to_wide_integer(units) * units for units in month_cols),
    }
    shop_units = item_series.agg(F.array(*map(F.sum, month_cols))).scalar()
    adjusted = F.zip_with(
        "monthly_units",
        "shop_units",
        lambda item_units, total_units: ratio(item_units, total_units),
    )
    conditions = [
        F.col("adjusted_cv") <= bound + _TOLERANCE for bound in settings.xyz_bounds
    ]
    adjusted_xyz = first_match(zip(XYZ_CLASSES, conditions), XYZ_CLASSES[-1])
    return (
        classify_xyz(item_series.withColumns(sums), settings)
        .withColumn("shop_units", shop_units)
        .withColumn("adjusted", F.array_compact(adjusted))
        .withColumn("adjusted_cv", series.array_coefficient_of_variation("adjusted"))
        .select(
            "stock_code",
            "xyz",
            "adjusted_cv",
            adjusted_xyz.alias("adjusted_xyz"),
            (adjusted_xyz != F.col("xyz")).alias("changed"),
            series.array_coefficient_of_variation("shop_units").alias("shop_cv"),
        )
    )
