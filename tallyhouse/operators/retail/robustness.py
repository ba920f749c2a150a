"""Sensitivity analyses and backtests for item classifications and recommendations."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, explode_records, or_zero, sum_or_zero
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.ratios import percent, ratio
from tallyhouse.operators.core.frames import create_literal_df, union_by_name
from tallyhouse.operators.retail import decision
from tallyhouse.operators.retail.classes import (
    ABC,
    classify_abc,
    aggregate_item_revenue,
)
from tallyhouse.operators.retail.cleaning import (
    assign_periods,
    clean_sales,
    cleaning_rules,
    filter_periods,
    is_clean,
    is_excluded,
    value_in_period,
)
from tallyhouse.operators.retail.demand import (
    classify_xyz,
    demand_aggs,
    is_new,
    is_seasonal,
    is_discontinued,
)
from tallyhouse.operators.retail.items import build_item_features, with_holdout_sales
from tallyhouse.operators.retail.lines import is_adjustment
from tallyhouse.operators.retail.settings import HOLDOUT, MAIN, ShopSettings

# Treat the what-if scenario as an extra period so it is ranked in the same job as the baseline.
_WHAT_IF = "what_if"


def abc_net_of_returns(
    deduplicated_lines: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Compare each item's baseline ABC class with its class net of all returns, without matching them to sales."""
    in_net_revenue = (F.col("price") > 0) & ~is_adjustment() & ~is_excluded(settings)
    lines = assign_periods(deduplicated_lines, settings, MAIN).filter(in_net_revenue)
    items = lines.groupBy("stock_code").agg(
        F.sum(F.when(is_clean(settings), F.col("cents"))).alias("clean"),
        F.sum("cents").alias("net"),
    )
    scenarios = explode_records(
        [
            {"period": MAIN, "cents": F.col("clean")},
            {"period": _WHAT_IF, "cents": F.col("net")},
        ]
    )
    sold_items = items.filter(F.col("clean").isNotNull()).select(
        "stock_code", scenarios
    )
    classes_by_item = classify_abc(sold_items, settings).groupBy("stock_code")
    return classes_by_item.agg(
        value_in_period(MAIN, "revenue").alias("revenue"),
        value_in_period(MAIN, "abc").alias("abc"),
        value_in_period(_WHAT_IF, "revenue").alias("net_revenue"),
        value_in_period(_WHAT_IF, "cum_revenue_share").alias("net_cum_share"),
        value_in_period(_WHAT_IF, "abc").alias("net_abc"),
    ).withColumn("changed", F.col("abc") != F.col("net_abc"))


def compute_net_revenue_share(comparison: DataFrame) -> DataFrame:
    """Compute net revenue as a share of clean revenue from the output of `abc_net_of_returns`."""
    clean_cents = F.sum(to_cents("revenue"))
    net_cents = F.sum(to_cents("net_revenue"))
    return comparison.agg(
        from_cents(clean_cents).alias("revenue"),
        from_cents(net_cents).alias("net_revenue"),
        ratio(net_cents, clean_cents).alias("net_share"),
    )


def _aggregate_monthly_with_duplicates(
    deduplicated_lines: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Aggregate `lines`, `units` and `cents` by item and month, with and without restored duplicates.

    The what-if scenario restores one copy of each line duplicated outside the known double-load window,
    even if the original line was cancelled.
    """
    rules = cleaning_rules(settings)
    baseline_count = rules.pop("cancelled").cast("int")
    in_double_load = as_date("invoice_date").between(*settings.double_load)
    restored_count = ((F.col("copies") > 1) & ~in_double_load).cast("int")
    scenarios = explode_records(
        {
            "period": period,
            "lines": F.sum(weight),
            "units": F.sum(F.col("quantity") * weight),
            "cents": F.sum(F.col("cents") * weight),
        }
        for period, weight in (
            (MAIN, baseline_count),
            (_WHAT_IF, baseline_count + restored_count),
        )
    )
    lines = assign_periods(deduplicated_lines, settings, MAIN).filter(
        all_of(rules.values())
    )
    return (
        lines.groupBy("stock_code", "period_month")
        .agg(scenarios)
        .filter(F.col("lines") > 0)
    )


def duplicate_sensitivity(
    deduplicated_lines: DataFrame, settings: ShopSettings
) -> DataFrame:
    """Count the items that change class if each line with unexplained duplicates adds one real sale."""
    items = (
        _aggregate_monthly_with_duplicates(deduplicated_lines, settings)
        .groupBy("period", "stock_code")
        .agg(
            F.sum("lines").alias("lines"), F.sum("cents").alias("cents"), *demand_aggs()
        )
    )
    comparison = (
        classify_xyz(classify_abc(items, settings), settings)
        .withColumn("version", F.struct("abc", "xyz", "lines", "cents"))
        .groupBy("stock_code")
        .agg(
            value_in_period(MAIN, "version").alias("old"),
            value_in_period(_WHAT_IF, "version").alias("new"),
        )
    )
    old_group, new_group = (
        F.concat(f"{version}.abc", f"{version}.xyz") for version in ("old", "new")
    )
    return comparison.agg(
        (sum_or_zero("new.lines") - sum_or_zero("old.lines")).alias("restored_lines"),
        ratio(
            sum_or_zero("new.cents") - sum_or_zero("old.cents"),
            sum_or_zero("old.cents"),
        ).alias("revenue_growth"),
        F.count_if(F.col("old.abc") != F.col("new.abc")).alias("abc_changed"),
        F.count_if(F.col("old.xyz") != F.col("new.xyz")).alias("xyz_changed"),
        F.count_if(old_group != new_group).alias("group_changed"),
        F.count_if((old_group != "CZ") & (new_group == "CZ")).alias("into_cz"),
        F.count_if((old_group == "CZ") & (new_group != "CZ")).alias("out_of_cz"),
    )


@dataclass(frozen=True)
class ThresholdGrid:
    """Parameter grid for the threshold sweep. `rarity` holds (max orders, max buyers) pairs."""

    rarity: tuple[tuple[int, int | None], ...] = (
        (6, 5),
        (12, 10),
        (24, 15),
        (36, 25),
        (12, None),
    )
    silent_months: tuple[int, ...] = (9, 8, 6, 4, 3)
    seasonal_corr: tuple[float, ...] = (0.4, 0.5, 0.6, 0.7, 0.8)
    new_months: tuple[int, ...] = (9, 6, 3)

    def may_be_weak(self) -> Column:
        """Return a predicate for items whose recommendation may depend on a companion item in any variant."""
        max_orders = max((orders for orders, _ in self.rarity), default=0)
        return (F.col("item_group") == "CZ") & (F.col("orders") <= max_orders)

    def variants(
        self, base_settings: ShopSettings
    ) -> Iterator[tuple[str, str, dict[str, Column]]]:
        """Yield the parameter name, formatted value and flag override for each variant."""
        for orders, buyers in self.rarity:
            variant = replace(
                base_settings, weak_max_orders=orders, weak_max_buyers=buyers
            )
            yield "rarity", f"{orders}/{buyers}".lower(), {
                "is_weak": decision.is_underperforming(variant)
            }
        for months in self.silent_months:
            variant = replace(base_settings, silent_months=months)
            yield "stopped_by", f"{variant.stopped_by:%Y-%m}", {
                "is_stopped": is_discontinued(variant)
            }
        for threshold in self.seasonal_corr:
            variant = replace(base_settings, seasonal_corr=threshold)
            yield "seasonal_corr", str(threshold), {"is_seasonal": is_seasonal(variant)}
        for months in self.new_months:
            variant = replace(base_settings, new_months=months)
            yield "new_from", f"{variant.new_from:%Y-%m}", {"is_new": is_new(variant)}
        yield "group", "CZ", {}


def threshold_sweep(
    decisions: DataFrame, settings: ShopSettings, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Summarize the delisting candidates for every variant in a single pass over the items.

    The last variant is a naive benchmark that delists the entire CZ group.
    """
    flags = {
        name: F.col(name) for name in ("is_new", "is_stopped", "is_seasonal", "is_weak")
    }
    variants = explode_records(
        {"parameter": parameter, "setting": setting} | flags | overrides
        for parameter, setting, overrides in grid.variants(settings)
    )
    # A non-candidate placeholder row keeps every variant in the report when there are no sales.
    placeholder = create_literal_df(
        decisions.sparkSession, [{"recommendation": "keep"}]
    )
    item_variants = union_by_name([decisions, placeholder]).select(
        variants, *[name for name in decisions.columns if name not in flags]
    )
    item_variants = item_variants.withColumn("advice", decision.recommendation_expr())
    is_candidate = F.when(
        F.col("parameter") == "group", F.col("item_group") == F.col("setting")
    )
    is_candidate = is_candidate.otherwise(F.col("advice") == "delist")
    candidate_count = F.count_if(is_candidate)
    cents = sum_or_zero("cents", where=is_candidate)
    return item_variants.groupBy("parameter", "setting").agg(
        candidate_count.alias("candidates"),
        or_zero(percent(candidate_count, F.max("period_items"))).alias("item_percent"),
        or_zero(percent(cents, F.max("period_cents"))).alias("revenue_percent"),
        F.count_if(is_candidate & decision.has_recommendation("delist")).alias(
            "shared_with_base"
        ),
        F.count_if(F.col("advice") == "check_status").alias("check_status"),
    )


def holdout_validation(decisions: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize holdout-period sales by recommendation."""
    total_cents = filter_periods(sales, HOLDOUT).agg(F.sum("cents")).scalar()
    summary = (
        with_holdout_sales(decisions, sales)
        .groupBy("recommendation")
        .agg(
            F.count("*").alias("item_count"),
            F.count("holdout_cents").alias("sold_again"),
            sum_or_zero("holdout_cents").alias("cents"),
        )
    )
    return summary.select(
        "recommendation",
        "item_count",
        "sold_again",
        percent("sold_again", "item_count").alias("sold_again_percent"),
        from_cents("cents").alias("holdout_revenue"),
        percent("cents", total_cents).alias("holdout_percent"),
    )


def backtest(deduplicated_lines: DataFrame, settings: ShopSettings) -> DataFrame:
    """Apply the rules as of the end of the previous period and evaluate removal candidates on the main period.

    Seasonality cannot be detected from one year of history, so it is ignored. Companion items are also ignored.
    """
    prior_settings = settings.one_period_earlier()
    prior_features = build_item_features(
        clean_sales(deduplicated_lines, prior_settings, MAIN), prior_settings
    )
    disabled_flags = {"is_seasonal": F.lit(False), "has_companion": F.lit(False)}
    decisions = decision.with_recommendation(
        prior_features.withColumns(disabled_flags), prior_settings
    )
    next_abc = classify_abc(
        aggregate_item_revenue(clean_sales(deduplicated_lines, settings, MAIN)),
        settings,
    )

    candidates = decision.with_combined_list(
        decisions.filter(decision.has_recommendation(*decision.REMOVAL_RECOMMENDATIONS))
    )
    outcomes = next_abc.select(
        "stock_code", F.struct("abc", "cents", "period_cents").alias("next")
    )
    list_names = (*decision.REMOVAL_RECOMMENDATIONS, decision.BOTH_LISTS)
    placeholders = create_literal_df(
        candidates.sparkSession, [{"recommendation": name} for name in list_names]
    )
    candidate_outcomes = union_by_name(
        [candidates.join(outcomes, "stock_code", "left"), placeholders]
    )

    item_count = F.count("stock_code")
    sold_again_count = F.count("next")
    next_revenue_percent = percent(F.sum("next.cents"), F.max("next.period_cents"))
    return candidate_outcomes.groupBy(F.col("recommendation").alias("list_name")).agg(
        item_count.alias("item_count"),
        or_zero(percent(item_count, F.max("period_items"))).alias("item_percent"),
        or_zero(percent(F.sum("cents"), F.max("period_cents"))).alias(
            "revenue_percent"
        ),
        percent(sold_again_count, item_count).alias("survival_percent"),
        or_zero(next_revenue_percent).alias("next_revenue_percent"),
        *[
            F.count_if(F.col("next.abc") == name).alias(f"next_{name.lower()}")
            for name in ABC
        ],
        (item_count - sold_again_count).alias("next_not_sold"),
    )
