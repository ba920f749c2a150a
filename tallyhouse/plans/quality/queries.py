"""Queries that profile the input tables and reconcile them with derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators import profiling
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.experiments.events import (
    is_pre_experiment,
    aggregate_user_outcomes,
)
from tallyhouse.operators.retail.lines import (
    PRODUCT_CODE_PATTERN,
    normalize_lines,
    filter_paid_product_lines,
)
from tallyhouse.operators.retail.settings import ShopSettings
from tallyhouse.plans.assortment.study import AssortmentAnalysis
from tallyhouse.plans.quality import audit, invariants
from tallyhouse.sources.tables import InputPaths, read_table, read_tables

ANALYSIS_INPUTS = (
    "invoice_lines",
    "product_events",
    "app_visits",
    "app_orders",
    "ad_costs",
)

# Free-text notes have a long tail, so only the most frequent values are listed.
_TOP_NOTE_LIMITS = {"write_off_note": 10, "free_goods_note": 8}


def _load_pre_experiment_outcomes(spark: SparkSession, data: InputPaths) -> DataFrame:
    return aggregate_user_outcomes(
        read_table(spark, data, "product_events").filter(is_pre_experiment())
    )


def null_profile(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Profile the data type, row count and missing values of every column in the analysis inputs.

    One row per table and column. NaN counts as missing, but blank strings do not.
    """
    return audit.profile_table_nulls(read_tables(spark, data, *ANALYSIS_INPUTS))


def null_patterns(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count co-occurring nulls in invoice fields to distinguish anonymous sales from stock corrections."""
    return profiling.count_null_patterns(
        read_table(spark, data, "invoice_lines"),
        missing={"no_description": "description", "no_customer": "customer_id"},
        shares={
            "negative_quantity_share": F.col("quantity") < 0,
            "zero_price_share": F.col("price") == 0,
        },
    )


def period_coverage(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute each input's monthly date coverage to reveal gaps and truncated periods.

    One row per table and month, plus a table-level total with a null month. A partial month can be mistaken
    for a drop in demand, so check this before choosing analysis periods.
    """
    return audit.date_ranges(read_tables(spark, data, *audit.TIME_COLUMNS))


def numeric_summary(
    spark: SparkSession, data: InputPaths, product_pattern: str = PRODUCT_CODE_PATTERN
) -> DataFrame:
    """Compute exact summary statistics for line quantities, unit prices and deposits per user.

    The upper percentiles distinguish wholesale orders from data entry errors. Users without a deposit count as 0.
    """
    paid_lines_df = filter_paid_product_lines(
        normalize_lines(read_table(spark, data, "invoice_lines")), product_pattern
    )
    deposits_df = _load_pre_experiment_outcomes(spark, data).select(from_cents("cents"))
    return profiling.describe_numbers(
        {
            "quantity": paid_lines_df.select("quantity"),
            "price": paid_lines_df.select("price"),
            "user_deposit": deposits_df,
        }
    )


def get_deposit_histogram(
    spark: SparkSession, data: InputPaths, bins: int = 80
) -> DataFrame:
    """Compute a histogram of pre-experiment deposits per user.

    Users without a deposit count as 0. If the distribution has a long tail, compare quartiles as well as means.
    """
    return profiling.compute_money_histogram(
        _load_pre_experiment_outcomes(spark, data), "cents", bins, "users"
    )


def channel_overlap(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Check whether visits and ad spend use the same channel names.

    A channel spelled differently in the two tables would show users with no cost, or cost with no users.
    """
    return audit.channel_overlap(
        *read_tables(spark, data, "app_visits", "ad_costs").values()
    )


def reconcile_tables(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = ShopSettings()
) -> DataFrame:
    """Check invariants between input and derived tables. Review the output before sharing results.

    One row per check, with both totals. Failed checks are reported but do not fail the job.
    """
    check_results = [
        invariants.check_assortment_invariants(
            AssortmentAnalysis(spark, data, settings)
        ),
        invariants.check_experiment_invariants(
            read_table(spark, data, "product_events")
        ),
        invariants.check_order_invariants(
            *read_tables(spark, data, "app_orders", "app_visits").values()
        ),
    ]
    return union_by_name(check_results)
