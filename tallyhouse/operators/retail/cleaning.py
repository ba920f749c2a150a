"""Clean invoice lines into sales and report the rows removed by each rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.functions.columns import (
    all_of,
    any_of,
    first_match,
    explode_records,
    or_false,
    sum_or_zero,
)
from tallyhouse.functions.dates import calendar_months_between, midnight, month_start
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import percent, ratio
from tallyhouse.functions.text import strip
from tallyhouse.operators.core.frames import (
    union_and_sum,
    create_literal_df,
    union_by_name,
)
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import first_per_group
from tallyhouse.operators.retail.cancellations import (
    get_cancelled_purchases,
    match_cancellations,
    filter_matchable_lines,
)
from tallyhouse.operators.retail.lines import (
    LINE_COLUMNS,
    is_cancellation,
    is_product,
    is_sale,
    line_cents,
)
from tallyhouse.operators.retail.settings import HOLDOUT, MAIN, PREVIOUS, ShopSettings
from tallyhouse.session import get_shuffle_partitions

INPUT, DUPLICATE = "input", "duplicate"

_SETTINGS_METADATA_KEY = "cleaning_settings"
_COPIES_PER_BLOCK = 10_000


def distinct_lines(lines: DataFrame, settings: ShopSettings) -> DataFrame:
    """Deduplicate normalized lines, adding a row count (`copies`) and cancellation time (`closed_at`).

    Cancelled purchases are unioned into the deduplication aggregate to avoid a join. Cancellation
    matching needs the full history, so filter by period only after this step.
    """
    cancelled = get_cancelled_purchases(
        match_cancellations(filter_matchable_lines(lines, settings.product_pattern))
    )
    return (
        union_by_name([lines.withColumn("copies", F.lit(1)), cancelled])
        .groupBy(LINE_COLUMNS)
        .agg(F.sum("copies").alias("copies"), F.max("closed_at").alias("closed_at"))
    )


def assign_periods(
    lines: DataFrame, settings: ShopSettings, *periods: str
) -> DataFrame:
    """Filter lines to the given periods (default: all three) and add `period`, month columns and `cents`.

    `sale_month` is the calendar month. `period_month` is the zero-based month index within the period,
    which aligns the months of the previous and main periods.
    """
    period_filters = {
        name: settings.periods[name].contains("invoice_date")
        for name in periods or settings.periods
    }
    period_start = first_match(
        (settings.periods[name].first_month, cond)
        for name, cond in period_filters.items()
    )
    return lines.filter(any_of(period_filters.values())).withColumns(
        {
            "period": first_match(period_filters.items()),
            "sale_month": month_start("invoice_date"),
            "period_month": calendar_months_between(period_start, "invoice_date"),
            "cents": line_cents(),
        }
    )


def is_in_periods(*periods: str) -> Column:
    return F.col("period").isin(*periods)


def filter_periods(df: DataFrame, *periods: str) -> DataFrame:
    return df.filter(is_in_periods(*periods))


def value_in_period(period: str, column: str) -> Column:
    """Return an aggregate that selects the value of `column` in `period`. Assumes one row per period."""
    return F.max(F.when(is_in_periods(period), F.col(column)))


def is_excluded(settings: ShopSettings) -> Column:
    """Check whether a line is on the exclusion list. The invoice check short-circuits for most rows."""
    invoices = [invoice for invoice, _ in settings.exclusions]
    pairs = [
        F.array(F.lit(invoice), F.lit(code.upper()))
        for invoice, code in settings.exclusions
    ]
    return F.col("invoice").isin(invoices) & F.array("invoice", "stock_code").isin(
        pairs
    )


def cleaning_rules(settings: ShopSettings) -> dict[str, Column]:
    """Return the ordered predicates a deduplicated line must pass to be a sale, keyed by removal reason."""
    closed_at = F.col("closed_at")
    cancelled_after_cutoff = (F.col("period") != HOLDOUT) & (
        closed_at >= midnight(settings.decision_date)
    )
    rules = {
        "not_a_sale": is_sale(),
        "quantity": F.col("quantity") > 0,
        "price": F.col("price") > 0,
        "not_a_product": is_product(settings.product_pattern),
        "cancelled": closed_at.isNull() | cancelled_after_cutoff,
        "excluded": ~is_excluded(settings),
    }
    for name, condition in settings.added_rules:
        if name in (INPUT, DUPLICATE, *rules):
            raise SettingsError(f"there is already a cleaning step named {name}")
        rules[name] = F.expr(condition)
    return rules


def is_clean(settings: ShopSettings) -> Column:
    return all_of(cleaning_rules(settings).values())


def clean_sales(deduped: DataFrame, settings: ShopSettings, *periods: str) -> DataFrame:
    """Filter `distinct_lines` to valid sales as of the decision date in the given periods (default: all)."""
    return (
        assign_periods(deduped, settings, *periods)
        .filter(is_clean(settings))
        .drop("copies", "closed_at")
    )


def build_sales_with_metadata(deduped: DataFrame, settings: ShopSettings) -> DataFrame:
    """Return all `clean_sales` with revenue. Settings are stored in column metadata, which Parquet preserves."""
    period = F.col("period").alias(
        "period", metadata={_SETTINGS_METADATA_KEY: settings.cleaning}
    )
    revenue = from_cents("cents").alias("revenue")
    return clean_sales(deduped, settings).select(
        period, *LINE_COLUMNS, "sale_month", revenue
    )


def validate_cleaning_settings(saved_sales: DataFrame, settings: ShopSettings) -> None:
    """Raise `SettingsError` if saved `build_sales_with_metadata` output used different cleaning settings."""
    saved_settings = saved_sales.schema["period"].metadata.get(
        _SETTINGS_METADATA_KEY, {}
    )
    if mismatched_keys := [
        name
        for name, value in settings.cleaning.items()
        if saved_settings.get(name) != value
    ]:
        details = ", ".join(
            f"{name} = {saved_settings.get(name, 'unknown')}"
            for name in mismatched_keys
        )
        raise SettingsError(
            f"the saved clean_sales were made under other settings: {details}"
        )


def label_removal_reasons(deduped: DataFrame, settings: ShopSettings) -> DataFrame:
    """Label all lines in the three periods, including duplicates, with any first failed rule (`removed_by`)."""
    lines = assign_periods(deduped, settings)
    reason = first_match(
        (name, ~or_false(cond)) for name, cond in cleaning_rules(settings).items()
    )
    # Duplicate counts can be heavily skewed toward one line, so explode the duplicates in blocks.
    block_starts = F.explode(
        F.sequence(F.lit(1), F.col("copies") - 1, F.lit(_COPIES_PER_BLOCK))
    )
    blocks = lines.filter(F.col("copies") > 1).withColumn("start", block_starts)
    block_size = F.least(
        F.col("copies") - F.col("start"), F.lit(_COPIES_PER_BLOCK)
    ).cast("int")
    repartitioned = blocks.repartition(
        get_shuffle_partitions(lines.sparkSession), *LINE_COLUMNS, "start"
    )
    dupes = repartitioned.withColumn(
        "removed_by", F.explode(F.array_repeat(F.lit(DUPLICATE), block_size))
    )
    return union_by_name([lines.withColumn("removed_by", reason), dupes]).select(
        "period", *LINE_COLUMNS, "removed_by"
    )


def returns(deduped: DataFrame, settings: ShopSettings) -> DataFrame:
    """Select all cancellations from `distinct_lines`, whether or not they match a purchase."""
    amount = from_cents(line_cents()).alias("amount")
    product_flag = is_product(settings.product_pattern).alias("is_product")
    return deduped.filter(is_cancellation()).select(*LINE_COLUMNS, product_flag, amount)


def returns_summary(deduped: DataFrame, settings: ShopSettings) -> DataFrame:
    """Summarize main-period product returns, including their value as a share of clean revenue."""
    is_return = is_cancellation() & is_product(settings.product_pattern)
    returned_cents = -sum_or_zero("cents", where=is_return)
    return assign_periods(deduped, settings, MAIN).agg(
        F.count_if(is_return).alias("return_lines"),
        (-sum_or_zero("quantity", where=is_return)).alias("returned_units"),
        from_cents(returned_cents).alias("returned_amount"),
        ratio(returned_cents, sum_or_zero("cents", where=is_clean(settings))).alias(
            "share_of_revenue"
        ),
    )


def build_cleaning_waterfall(
    deduped: DataFrame,
    settings: ShopSettings,
    periods: Sequence[str] = (PREVIOUS, MAIN),
) -> DataFrame:
    """Count removed and remaining rows per rule and period, attributing each row to its first failed rule."""
    rules = cleaning_rules(settings)
    steps = [INPUT, DUPLICATE, *rules]
    valid_step = len(steps)
    failed_step = first_match(
        ((steps.index(name), ~or_false(cond)) for name, cond in rules.items()),
        valid_step,
    )
    step_counts = explode_records(
        [
            {"step": steps.index(DUPLICATE), "rows_removed": F.col("copies") - 1},
            {"step": failed_step, "rows_removed": 1},
        ]
    )
    removals = assign_periods(deduped, settings, *periods).select("period", step_counts)
    step_spine = create_literal_df(
        deduped.sparkSession, [{"period": name} for name in periods]
    )
    step_spine = step_spine.withColumns(
        {
            "step": F.explode(F.sequence(F.lit(0), F.lit(valid_step))),
            "rows_removed": F.lit(0),
        }
    )

    period_window = Window.partitionBy("period")
    following_window = period_window.orderBy("step").rowsBetween(
        1, Window.unboundedFollowing
    )
    waterfall = union_and_sum([removals, step_spine], ["period", "step"]).select(
        "period",
        "step",
        F.get(F.lit(steps), "step").alias("rule_name"),
        F.sum("rows_removed").over(following_window).alias("rows_left"),
        "rows_removed",
        percent("rows_removed", F.sum("rows_removed").over(period_window)).alias(
            "removed_percent"
        ),
    )
    return waterfall.filter(F.col("step") < valid_step)


def resolve_item_names(sales: DataFrame) -> DataFrame:
    """Return each item's most frequent description over both years, trimmed. Items without one are omitted."""
    described_sales = filter_periods(sales, PREVIOUS, MAIN).filter(
        F.col("description").isNotNull()
    )
    counts = described_sales.groupBy("stock_code", "description").count()
    most_frequent = first_per_group(
        counts, ["stock_code"], [F.desc("count"), "description"]
    )
    return most_frequent.select("stock_code", strip("description").alias("item_name"))


def with_item_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left join `item_name` from `resolve_item_names`, leaving it null for items without a name."""
    return lookup_join(df, names, ["stock_code"], "left")


def summarize_renaming(named_sales: DataFrame) -> DataFrame:
    """Count total lines and lines whose description differs from `item_name`, per item and name."""
    is_renamed = ~F.col("description").eqNullSafe(F.col("item_name"))
    return named_sales.groupBy("stock_code", "item_name").agg(
        F.count("*").alias("line_count"), F.count_if(is_renamed).alias("renamed_lines")
    )
