"""Match cancellations to the purchases they reverse.

For each customer, item, quantity and price, a cancellation matches the latest open purchase (LIFO).
This is bracket matching and needs no loop. Compute a running balance in time order, +1 for a purchase
and -1 for a cancellation: a cancellation matches the line that last crossed the same level, and the
number of open purchases is the balance minus its running minimum.

A single wholesaler's key can be heavily skewed, so lines are range partitioned into slices that are
processed independently. Only per-slice summaries and unmatched lines are combined across slices.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_false, or_zero, sum_or_zero
from tallyhouse.functions.dates import as_date, midnight, month_index, month_start
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import merge_single_rows
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import (
    RANGE_PARTITION_COL,
    assign_range_partitions,
)
from tallyhouse.operators.retail.lines import (
    LINE_COLUMNS,
    MANUAL_CODE,
    PRODUCT_CODE_PATTERN,
    is_cancellation,
    is_product,
    is_sale,
    line_cents,
    filter_paid_product_lines,
)
from tallyhouse.operators.retail.settings import ShopSettings

MATCH_KEY = ["customer_id", "stock_code", "units", "price"]

# Digits sort before "C", so a purchase precedes a cancellation with the same timestamp.
LINE_SORT_COLUMNS = ["invoice_date", "invoice", "description", "country"]

_CROSS_SLICE_ID = -1


def filter_matchable_lines(
    lines: DataFrame, product_pattern: str = PRODUCT_CODE_PATTERN
) -> DataFrame:
    """Keep known customers' purchases and product cancellations, with `units` as the quantity purchased.

    Purchases skip the product code check because they can only match a cancellation with the same code.
    """
    is_purchase = is_sale() & (F.col("quantity") > 0)
    is_eligible = F.col("customer_id").isNotNull() & (
        is_purchase | (is_cancellation() & is_product(product_pattern))
    )
    units = F.when(is_cancellation(), -F.col("quantity")).otherwise(F.col("quantity"))
    return (
        lines.filter(is_eligible)
        .withColumn("units", units)
        .select(*MATCH_KEY, *LINE_SORT_COLUMNS)
    )


def filter_by_match_keys(
    matchable_lines: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Keep the lines whose match key occurs in `key_source`.

    Keys are compared by hash to keep the lookup narrow. A collision only retains all lines of an extra key.
    """
    key_hash = F.xxhash64(*MATCH_KEY).alias("key_hash")
    target_hashes = key_source.select(key_hash).distinct()
    filtered = lookup_join(
        matchable_lines.select("*", key_hash), target_hashes, ["key_hash"], "left_semi"
    )
    return filtered.drop("key_hash")


def match_cancellations(
    matchable_lines: DataFrame, keys_of: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct cancellation from `filter_matchable_lines`, optionally only for keys in `keys_of`.

    Adds `purchase`, the matched line or null; `open_purchases`, the number of candidate purchases; and
    `spans_months`, whether those candidates fall in more than one calendar month.
    """
    key_source = (
        matchable_lines.filter(is_cancellation()) if keys_of is None else keys_of
    )
    candidate_lines = filter_by_match_keys(matchable_lines, key_source).distinct()
    slices = assign_range_partitions(candidate_lines, [*MATCH_KEY, *LINE_SORT_COLUMNS])
    balances = _compute_slice_running_balance(slices.one_per_task())
    if slices.is_split:
        balances = _add_prior_slice_offsets(balances)
    balances = balances.withColumn(
        "level", F.col("height") + F.greatest("step", F.lit(0))
    )
    if slices.is_split:
        balances = _move_unmatched_to_shared_slice(balances)

    paired = balances.withColumn(
        "purchase", F.lag(F.struct(*LINE_SORT_COLUMNS)).over(_level_window())
    )
    latest_purchase_age = -month_index("purchase.invoice_date")
    return paired.filter(F.col("step") < 0).select(
        *MATCH_KEY,
        *LINE_SORT_COLUMNS,
        "purchase",
        (F.col("height") - F.col("low.height")).alias("open_purchases"),
        or_false(F.col("low.age") != latest_purchase_age).alias("spans_months"),
    )


def _level_window() -> WindowSpec:
    return Window.partitionBy(*MATCH_KEY, RANGE_PARTITION_COL, "level").orderBy(
        *LINE_SORT_COLUMNS
    )


def _compute_slice_running_balance(lines: DataFrame) -> DataFrame:
    """Add the running balance before each line (`height`) and its running minimum (`low`) within each slice.

    Ties for the minimum resolve to the latest point; the line starting there is the oldest open purchase.
    Its month is stored as `age`, the negated month index, which is greater for earlier months.
    """
    slice_window = Window.partitionBy(*MATCH_KEY, RANGE_PARTITION_COL).orderBy(
        *LINE_SORT_COLUMNS
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance_with_age = F.struct("height", (-month_index("invoice_date")).alias("age"))
    return (
        lines.withColumn("step", F.when(is_cancellation(), -1).otherwise(1))
        .withColumn("height", F.sum("step").over(running_window) - F.col("step"))
        .withColumn("low", F.min(balance_with_age).over(running_window))
    )


def _add_prior_slice_offsets(balances: DataFrame) -> DataFrame:
    """Offset each slice's running balance by the closing balance of the key's prior slices."""
    offset = or_zero("base")
    adjusted_min = F.col("low").withField("height", F.col("low.height") + offset)
    key_window = Window.partitionBy(*MATCH_KEY).orderBy(RANGE_PARTITION_COL)
    prior_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a slice can have prior slices, so this has at most one row per slice.
    slice_offsets = (
        balances.groupBy(*MATCH_KEY, RANGE_PARTITION_COL)
        .agg(F.sum("step").alias("climb"), F.min("low").alias("low"))
        .withColumn("base", F.sum("climb").over(prior_window))
        .select(
            *MATCH_KEY,
            RANGE_PARTITION_COL,
            "base",
            F.min(adjusted_min).over(prior_window).alias("earlier_low"),
        )
        .filter(F.col("base").isNotNull())
    )
    return balances.join(
        F.broadcast(slice_offsets), [*MATCH_KEY, RANGE_PARTITION_COL], "left"
    ).withColumns(
        {
            "height": F.col("height") + offset,
            "low": F.least(adjusted_min, "earlier_low"),
        }
    )


def _move_unmatched_to_shared_slice(balances: DataFrame) -> DataFrame:
    """Move lines with no match in their own slice to a shared slice: at most two per level and slice."""
    window = _level_window()
    match_step = F.when(F.col("step") < 0, F.lag("step").over(window)).otherwise(
        F.lead("step").over(window)
    )
    return balances.withColumn(
        RANGE_PARTITION_COL,
        F.when(match_step.isNull(), _CROSS_SLICE_ID).otherwise(
            F.col(RANGE_PARTITION_COL)
        ),
    )


def get_cancelled_purchases(matches: DataFrame) -> DataFrame:
    """Return the cancelled purchase lines, with the cancellation timestamp as `closed_at`."""
    return matches.filter(F.col("purchase").isNotNull()).select(
        "customer_id",
        "stock_code",
        F.col("units").alias("quantity"),
        "price",
        "purchase.*",
        F.col("invoice_date").alias("closed_at"),
    )


def flatten_matches(matches: DataFrame) -> DataFrame:
    """Flatten matches into rows with the invoice and timestamp of both the cancellation and the purchase."""
    return matches.select(
        "customer_id",
        "stock_code",
        F.col("units").alias("quantity"),
        "price",
        F.col("invoice").alias("cancel_invoice"),
        F.col("invoice_date").alias("cancel_ts"),
        F.col("purchase.invoice").alias("purchase_invoice"),
        F.col("purchase.invoice_date").alias("purchase_ts"),
        "open_purchases",
        "spans_months",
    )


def _cancelled_cents() -> Column:
    return to_cents(F.col("units") * F.col("price"))


def is_late_cancellation(settings: ShopSettings) -> Column:
    """Return a predicate for main-period purchases cancelled on or after the decision date."""
    is_after_decision = F.col("invoice_date") >= midnight(settings.decision_date)
    return settings.main.contains("purchase.invoice_date") & is_after_decision


def summarize_matches(
    matches: DataFrame, lines: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Summarize match coverage, ambiguous matches and cancelled revenue."""
    is_matched = F.col("purchase").isNotNull()
    is_late = is_late_cancellation(settings)
    match_stats = matches.agg(
        F.count("*").alias("cancellations"),
        F.count_if(is_matched).alias("matched"),
        F.count_if(~is_matched).alias("unmatched"),
        F.count_if(F.col("open_purchases") > 1).alias("ambiguous"),
        F.count_if("spans_months").alias("ambiguous_across_months"),
        from_cents(sum_or_zero(_cancelled_cents(), where=is_matched)).alias(
            "cancelled_revenue"
        ),
        F.count_if(is_late).alias("late_purchases"),
        from_cents(sum_or_zero(_cancelled_cents(), where=is_late)).alias(
            "late_revenue"
        ),
    )
    paid_lines = filter_paid_product_lines(lines, settings.product_pattern)
    gross_revenue = paid_lines.distinct().agg(
        from_cents(F.sum(line_cents())).alias("gross")
    )
    return merge_single_rows(match_stats, gross_revenue).select(
        "cancellations",
        "matched",
        "unmatched",
        "ambiguous",
        "ambiguous_across_months",
        "cancelled_revenue",
        ratio("cancelled_revenue", "gross").alias("cancelled_share"),
        "late_purchases",
        "late_revenue",
    )


def build_cancellation_ledger(matches: DataFrame) -> DataFrame:
    """Aggregate cancelled units and amounts by item and purchase month, which is null for unmatched cancellations."""
    purchase_month = month_start("purchase.invoice_date").alias("purchase_month")
    return matches.groupBy("stock_code", purchase_month).agg(
        F.count("*").alias("cancellations"),
        F.sum("units").alias("units"),
        from_cents(F.sum(_cancelled_cents())).alias("amount"),
    )


def find_manual_cancel_candidates(lines: DataFrame, product_pattern: str) -> DataFrame:
    """Find purchases that match a manual refund on customer, day and amount."""
    customer_lines = lines.filter(F.col("customer_id").isNotNull()).withColumns(
        {"day": as_date("invoice_date"), "cents": line_cents()}
    )
    manual_cancellations = customer_lines.filter(
        is_cancellation() & (F.col("stock_code") == MANUAL_CODE)
    )
    refunds = manual_cancellations.select(
        "customer_id", "day", (-F.col("cents")).alias("cents")
    ).distinct()
    candidates = lookup_join(
        filter_paid_product_lines(customer_lines, product_pattern),
        refunds,
        refunds.columns,
        "left_semi",
    )
    output_cols = [
        "invoice",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
        "price",
    ]
    deduplicated = candidates.select(LINE_COLUMNS).distinct()
    return deduplicated.select(*output_cols, from_cents(line_cents()).alias("amount"))
