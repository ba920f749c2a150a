"""ABC classification by revenue share, and transition matrices between classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import ratio, share_at_most
from tallyhouse.operators.core.frames import union_and_sum, create_literal_df
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.operators.retail.cleaning import filter_periods, value_in_period
from tallyhouse.operators.retail.settings import MAIN, PREVIOUS, ShopSettings

ABC = ("A", "B", "C")
NOT_SOLD = "not_sold"
TOTAL = "total"


def aggregate_item_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue in `cents` per period and item."""
    return sales.groupBy("period", "stock_code").agg(F.sum("cents").alias("cents"))


def classify_abc(items: DataFrame, settings: ShopSettings) -> DataFrame:
    """Rank each period's items by `cents` and classify them by inclusive cumulative revenue share.

    An item that crosses a threshold falls into the lower class. Amounts may be negative; if they sum
    to 0, revenue shares and classes are null.
    """
    ranked = with_running_totals(
        items, [F.desc("cents"), "stock_code"], ["period"], ["cents"]
    )
    total_cents = F.col("cents_total")
    cumulative_cents = F.col("cents_running") * F.signum(total_cents).cast("int")
    class_conditions = [
        share_at_most(cumulative_cents, F.abs(total_cents), bound)
        for bound in settings.abc_bounds
    ]
    return ranked.select(
        *items.columns,
        from_cents("cents").alias("revenue"),
        F.col("position").alias("revenue_rank"),
        ratio("cents", total_cents).alias("revenue_share"),
        ratio("cents_running", total_cents).alias("cum_revenue_share"),
        ratio("position", "group_size").alias("cum_item_share"),
        F.when(
            total_cents != 0, first_match(zip(ABC, class_conditions), ABC[-1])
        ).alias("abc"),
        total_cents.alias("period_cents"),
        F.col("group_size").alias("period_items"),
    )


def with_previous_class(
    items: DataFrame, sales: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Add `previous_abc`, ranked among all items sold in the previous period, and `previous_cents`."""
    ranked = classify_abc(
        aggregate_item_revenue(filter_periods(sales, PREVIOUS)), settings
    )
    previous = ranked.select("stock_code", "abc", "cents").toDF(
        "stock_code", "previous_abc", "previous_cents"
    )
    return items.join(previous, "stock_code", "left").fillna(
        {"previous_abc": NOT_SOLD, "previous_cents": 0}
    )


def build_transition_matrix(
    items: DataFrame,
    old_col: str,
    old_classes: Sequence[str],
    new_col: str,
    new_classes: Sequence[str],
) -> DataFrame:
    """Count items for every combination of old and new class, including empty cells and totals."""
    classified = items.dropna(subset=[old_col, new_col])
    counts = (
        classified.cube(old_col, new_col)
        .agg(F.count("*").alias("item_count"))
        .fillna(TOTAL)
    )
    class_spine = create_literal_df(
        items.sparkSession, [{old_col: name} for name in (*old_classes, TOTAL)]
    )
    class_spine = class_spine.withColumn(
        new_col, F.explode(F.lit([*new_classes, TOTAL]))
    )
    return union_and_sum([counts, class_spine], [old_col, new_col]).fillna(0)


def abc_transitions(classified: DataFrame) -> DataFrame:
    """Build the ABC transition matrix for the main period's items, given the classes of both periods."""
    transitions = classified.groupBy("stock_code").agg(
        F.coalesce(value_in_period(PREVIOUS, "abc"), F.lit(NOT_SOLD)).alias(
            "previous_abc"
        ),
        value_in_period(MAIN, "abc").alias("current_abc"),
    )
    return build_transition_matrix(
        transitions, "previous_abc", (*ABC, NOT_SOLD), "current_abc", ABC
    )
