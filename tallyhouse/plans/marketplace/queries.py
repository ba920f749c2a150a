"""Queries on the marketplace's users, events, orders, products and marketing costs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.marketplace import kpis, significance, tables
from tallyhouse.sources.tables import InputPaths, read_table
from tallyhouse.sources.workspace import resolve_output_path, write_table


def _read_market_tables(
    spark: SparkSession, data: InputPaths, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data, f"market_{name}") for name in names]


def market_flat_events(
    spark: SparkSession, data: InputPaths, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized events table with parsed JSON fields and user and product attributes.

    One row per event. Malformed JSON, invalid dates and unmatched IDs produce nulls; no rows are dropped.
    """
    flattened_df = tables.flatten_events(
        *_read_market_tables(spark, data, "events", "users", "products")
    )
    return write_table(
        flattened_df, resolve_output_path(spark, output_dir, "flat_events")
    )


def market_monthly_kpis(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute monthly KPIs: audience size, conversion and revenue per order, user and buyer.

    Together, these show whether audience growth translates into revenue growth.
    """
    return kpis.compute_monthly_kpis(
        *_read_market_tables(spark, data, "events", "orders", "users")
    )


def market_segment_kpis(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute conversion, order value and revenue per user and buyer for each segment and category.

    Orders from unknown users are excluded. Category metrics are relative to the entire user base.
    """
    return kpis.compute_segment_kpis(
        *_read_market_tables(spark, data, "users", "orders", "products")
    )


def market_channel_mix(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute each channel's monthly share of new users and budget, and its return on spend.

    Revenue is the lifetime revenue of users acquired that month. A `return_multiple` below 1 is a loss.
    """
    return kpis.compute_channel_mix(
        *_read_market_tables(spark, data, "users", "orders", "costs")
    )


def market_purchase_funnel(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Build the funnel from page view to completed checkout, overall and by channel.

    Rows with a null channel cover all users. Steps are counted independently because events can be missing.
    """
    return kpis.build_purchase_funnel(
        *_read_market_tables(spark, data, "events", "users")
    )


def market_checkout_conversion(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the checkout completion rate by month and product category, with month-over-month change.

    Rows with a null category cover all checkouts.
    """
    return kpis.compute_checkout_conversion(
        *_read_market_tables(spark, data, "events", "products")
    )


def market_cohort_payback(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute lifetime value, return on spend and payback month for each registration cohort.

    One row per cohort and lifetime month. All spend in a month is attributed to that month's cohort.
    """
    return kpis.compute_cohort_payback(
        *_read_market_tables(spark, data, "users", "orders", "costs")
    )


def market_segment_tests(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Test whether each segment differs from the rest in conversion and revenue per user.

    The p-values are not corrected for multiple comparisons, so expect a few false positives.
    """
    return significance.run_segment_tests(
        *_read_market_tables(spark, data, "users", "orders")
    )


def market_bonus_experiment(
    spark: SparkSession, data: InputPaths, channel: str = "short_video", days: int = 21
) -> DataFrame:
    """Evaluate the effect of a first-purchase bonus on a channel's new users over their first `days` days.

    Includes revenue and order value, since the bonus may drive only low-value purchases.
    """
    return significance.evaluate_bonus_experiment(
        *_read_market_tables(spark, data, "users", "orders"), channel, days
    )


def market_bonus_break_even(
    spark: SparkSession,
    data: InputPaths,
    channel: str = "short_video",
    bonus_days: int = 21,
    horizons: tuple[int, ...] = (21, 60, 90),
) -> DataFrame:
    """Compute the uplift from the bonus and the break-even cost per bonus at each horizon.

    All horizons use the same users. Every test user who orders within `bonus_days` earns a bonus,
    even if they would have ordered anyway, so the total uplift is divided across all recipients.
    """
    return significance.compute_bonus_break_even(
        *_read_market_tables(spark, data, "users", "orders"),
        channel,
        bonus_days,
        horizons,
    )
