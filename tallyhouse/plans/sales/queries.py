"""Queries that audit invoice lines, match cancellations to purchases and build the clean sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import assert_reconciled
from tallyhouse.operators.retail import cancellations, cleaning, summaries
from tallyhouse.operators.retail.lines import PRODUCT_CODE_PATTERN, normalize_lines
from tallyhouse.operators.retail.settings import (
    MAIN,
    PREVIOUS,
    NamedConditions,
    ShopSettings,
)
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.tables import InputPaths, read_table
from tallyhouse.sources.workspace import store

DEFAULT_SETTINGS = ShopSettings()

# Also treat vouchers, catalog goods and postage as products, and exclude bulk lines and blank descriptions.
CUSTOM_RULE_SETTINGS = ShopSettings(
    product_pattern=f"{PRODUCT_CODE_PATTERN}|(GIFT|DCGS).*|POST",
    added_rules=NamedConditions(
        (("bulk", "quantity <= 100"), ("unnamed", "description <> ''"))
    ),
)


def _read_invoice_lines(spark: SparkSession, data: InputPaths) -> DataFrame:
    return normalize_lines(read_table(spark, data, "invoice_lines"))


def _match_cancellations(lines: DataFrame, product_pattern: str) -> DataFrame:
    return cancellations.match_cancellations(
        cancellations.filter_matchable_lines(lines, product_pattern)
    )


def _read_distinct_lines(
    spark: SparkSession, data: InputPaths, settings: ShopSettings
) -> DataFrame:
    return cleaning.distinct_lines(_read_invoice_lines(spark, data), settings)


def _read_clean_sales(
    spark: SparkSession, data: InputPaths, settings: ShopSettings, *periods: str
) -> DataFrame:
    return cleaning.clean_sales(
        _read_distinct_lines(spark, data, settings), settings, *periods
    )


def match_cancellations(
    spark: SparkSession, data: InputPaths, product_pattern: str = PRODUCT_CODE_PATTERN
) -> DataFrame:
    """Match each cancellation to the purchase it fully reverses, if any.

    The match is the latest unmatched purchase with the same customer, item, quantity and price.
    `open_purchases` and `spans_months` indicate how ambiguous the match is.
    """
    return cancellations.flatten_matches(
        _match_cancellations(_read_invoice_lines(spark, data), product_pattern)
    )


def find_late_cancellations(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find main-period purchases that counted as sales on the decision date but were cancelled later.

    These remain in the clean sales to avoid look-ahead bias in the recommendations.
    """
    late_matches_df = _match_cancellations(
        _read_invoice_lines(spark, data), settings.product_pattern
    ).filter(cancellations.is_late_cancellation(settings))
    return cancellations.flatten_matches(late_matches_df)


def build_cancellation_report(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize cancellation match counts, match ambiguity and reversed revenue."""
    lines = _read_invoice_lines(spark, data)
    return cancellations.summarize_matches(
        _match_cancellations(lines, settings.product_pattern), lines, settings
    )


def manual_cancel_candidates(
    spark: SparkSession, data: InputPaths, product_pattern: str = PRODUCT_CODE_PATTERN
) -> DataFrame:
    """Find purchases that a manual entry may have reversed, as candidates for the exclusion list.

    Manual refunds do not identify an item, so they are matched only on customer, date and amount. Small
    amounts produce false positives, so candidates need manual review.
    """
    return cancellations.find_manual_cancel_candidates(
        _read_invoice_lines(spark, data), product_pattern
    )


def clean_sales(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the clean sales table used by all assortment jobs, as of the decision date.

    Reports the rows removed by each rule and writes cancellations to a separate returns table.
    """
    deduplicated_df = store(
        _read_distinct_lines(spark, data, settings), "distinct-lines"
    )
    write_reports(
        spark,
        output_dir,
        removed_rows=cleaning.build_cleaning_waterfall(deduplicated_df, settings),
        returns=cleaning.returns(deduplicated_df, settings),
    )
    return cleaning.build_sales_with_metadata(deduplicated_df, settings)


def clean_with_rules(
    spark: SparkSession,
    data: InputPaths,
    settings: ShopSettings = CUSTOM_RULE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each invoice line with its removal reason, using custom product codes and additional rules.

    Reports removed and remaining row counts per rule, and writes the retained lines as `clean_sales`,
    which assortment jobs with the same settings can use as input.
    """
    deduplicated_df = store(
        _read_distinct_lines(spark, data, settings), "distinct-lines"
    )
    write_reports(
        spark,
        output_dir,
        removed_rows=cleaning.build_cleaning_waterfall(
            deduplicated_df, settings, list(settings.periods)
        ),
        clean_sales=cleaning.build_sales_with_metadata(deduplicated_df, settings),
    )
    return cleaning.label_removal_reasons(deduplicated_df, settings)


def cleaning_waterfall(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the invoice lines removed by each cleaning rule in each year.

    One row per period and rule. Each line is attributed to the first rule it fails, so counts are additive.
    """
    return cleaning.build_cleaning_waterfall(
        _read_distinct_lines(spark, data, settings), settings
    )


def returns_summary(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare product returns with clean revenue for the main period.

    Partial returns are not subtracted from sales, and this gives an upper bound on the resulting error.
    """
    return cleaning.returns_summary(
        _read_distinct_lines(spark, data, settings), settings
    )


def apply_canonical_names(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply a canonical name per item to the clean sales, and return each name with its count of renamed lines.

    The canonical name is the item's most frequent description across both years. Fails if an item has multiple names.
    """
    sales_df = _read_clean_sales(spark, data, settings, PREVIOUS, MAIN)
    sales_df = store(
        sales_df.select("period", "stock_code", "description"), "descriptions"
    )
    named_sales_df = cleaning.with_item_names(
        sales_df, cleaning.resolve_item_names(sales_df)
    )
    name_summary_df = store(cleaning.summarize_renaming(named_sales_df), "names")
    counts_df = name_summary_df.agg(
        F.count("*").alias("names"), F.count_distinct("stock_code").alias("items")
    )
    assert_reconciled([counts_df], {"one_name_per_item": ("names", "items")})
    return name_summary_df


def monthly_sales_yoy(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the main period's monthly revenue and orders year over year.

    A pattern that repeats in both years indicates seasonality rather than a trend.
    """
    return summaries.monthly_sales_yoy(
        _read_clean_sales(spark, data, settings, PREVIOUS, MAIN), settings
    )


def approx_order_value_quantiles(
    spark: SparkSession, data: InputPaths, settings: ShopSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month without sorting.

    The row with a null month covers all orders. Counts and means are exact.
    """
    return summaries.estimate_order_value_quantiles(
        _read_clean_sales(spark, data, settings)
    )
