"""Pipeline that transforms raw invoice lines into per-item recommendations."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import assert_reconciled
from tallyhouse.operators.core.frames import union_and_sum
from tallyhouse.operators.retail import (
    baskets,
    classes,
    cleaning,
    decision,
    dependence,
    exports,
    items,
)
from tallyhouse.operators.retail.lines import normalize_lines
from tallyhouse.operators.retail.settings import MAIN, ShopSettings
from tallyhouse.sources.tables import InputPaths, read_table, read_saved_result
from tallyhouse.sources.workspace import store

_SALES_COLUMNS = [
    "period",
    "sale_month",
    "period_month",
    "invoice",
    "stock_code",
    "description",
    "customer_id",
    "quantity",
    "cents",
]


@dataclass
class AssortmentAnalysis:
    """Assortment tables, each materialized on first access so that invoice lines are cleaned only once.

    If `data` points to a saved `clean_sales` result, cleaning is skipped. The saved result is rejected if
    it was produced with different cleaning settings.
    """

    spark: SparkSession
    data: InputPaths
    settings: ShopSettings

    def distinct_lines(self) -> DataFrame:
        lines = normalize_lines(read_table(self.spark, self.data, "invoice_lines"))
        return cleaning.distinct_lines(lines, self.settings)

    def unstored_sales(self, *periods: str) -> DataFrame:
        """Return unmaterialized clean sales for the given periods (all by default), for single-pass jobs."""
        if self._saved_sales is None:
            sales = cleaning.clean_sales(self.distinct_lines(), self.settings, *periods)
        else:
            sales = cleaning.assign_periods(self._saved_sales, self.settings, *periods)
        return sales.select(_SALES_COLUMNS)

    def stored_sales(self, *periods: str) -> DataFrame:
        """Return clean sales for the given periods without `description`, materialized for reuse."""
        return self._reusable(self.unstored_sales(*periods).drop("description"))

    def _reusable(self, sales: DataFrame) -> DataFrame:
        return store(sales, "sales") if self._saved_sales is None else sales

    @cached_property
    def _saved_sales(self) -> DataFrame | None:
        saved_sales = read_saved_result(self.spark, self.data, "clean_sales")
        if saved_sales is not None:
            cleaning.validate_cleaning_settings(saved_sales, self.settings)
        return saved_sales

    @cached_property
    def sales(self) -> DataFrame:
        return self._reusable(self.unstored_sales())

    @property
    def main_sales(self) -> DataFrame:
        return cleaning.filter_periods(self.sales, MAIN)

    @property
    def names(self) -> DataFrame:
        return cleaning.resolve_item_names(self.sales)

    @cached_property
    def items(self) -> DataFrame:
        return store(items.build_item_features(self.sales, self.settings), "items")

    @cached_property
    def decided(self) -> DataFrame:
        """Items with their recommendation; `has_companion` is computed only where it affects the result."""
        return self.decide(companions_of=F.lit(False))

    def decide(self, companions_of: Column | None = None) -> DataFrame:
        """Return the items with their recommendation and `has_companion` flag.

        Computing item pairs is expensive, and only affects recommendations for underperforming items. If
        `companions_of` is set, pairs are computed only for those items and for items matching that predicate.
        """
        item_filter = (
            None
            if companions_of is None
            else companions_of | decision.is_underperforming(self.settings)
        )
        pairs = baskets.stable_pairs(
            self.main_sales, self.items, self.settings, among=item_filter
        )
        flagged = decision.flag_companions(self.items, pairs, item_filter)
        return store(decision.with_recommendation(flagged, self.settings), "decided")

    def item_mart(self) -> DataFrame:
        items_with_history = classes.with_previous_class(
            self.decided, self.sales, self.settings
        )
        item_dependence = dependence.customer_dependence(self.main_sales, self.settings)
        return exports.item_mart(
            items.with_holdout_sales(items_with_history, self.sales),
            self.names,
            item_dependence,
        )

    def item_month_mart(self) -> DataFrame:
        return exports.item_month_mart(self.sales, self.decided, self.names)

    def sold_totals(self) -> DataFrame:
        """Compute control totals (items, units and cents) directly from the main period's sales lines."""
        return self.main_sales.agg(
            F.count_distinct("stock_code").alias("sold_items"),
            F.sum("quantity").alias("sold_units"),
            F.sum("cents").alias("sold_cents"),
        )

    def check_decision(self, recommendations: DataFrame) -> None:
        """Assert that every sold item has exactly one row with a group, and that units and revenue reconcile."""
        expected = self.main_sales.select(
            "stock_code",
            F.col("quantity").alias("sold_units"),
            F.col("cents").alias("sold_cents"),
        )
        classified = recommendations.filter(F.col("item_group").isNotNull())
        actual = classified.select(
            "stock_code", "units", "cents", F.lit(1).alias("rows")
        )
        is_sold = F.col("sold_units").isNotNull()
        totals = union_and_sum([expected, actual], ["stock_code"]).agg(
            F.count("*").alias("items"),
            F.count_if(is_sold & (F.col("rows") == 1)).alias("listed_once"),
            *[
                F.sum(name).alias(name)
                for name in ("units", "sold_units", "cents", "sold_cents")
            ],
        )
        checks = {
            "one_row_per_item": ("listed_once", "items"),
            "units_conserved": ("units", "sold_units"),
            "revenue_conserved": ("cents", "sold_cents"),
        }
        assert_reconciled([totals], checks)
