"""Assortment review exports for the purchasing team and the dashboard, and the job that produces them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.checks import assert_reconciled
from tallyhouse.operators.retail import (
    cleaning,
    decision,
    exports,
    robustness,
    summaries,
)
from tallyhouse.operators.retail.settings import MAIN, ShopSettings
from tallyhouse.plans.assortment.study import AssortmentAnalysis
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import export_csv
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.tables import InputPaths
from tallyhouse.sources.workspace import resolve_output_path, store


def _export(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return export_csv(df, resolve_output_path(df.sparkSession, output_dir, name))


def export_review_list(study: AssortmentAnalysis, output_dir: str | None) -> DataFrame:
    """Export the items to delist or check in ascending revenue order, and return the exported rows."""
    review_list = exports.review_list(study.decided, study.names, study.settings)
    return _export(review_list.orderBy("position"), output_dir, "review_list")


def export_item_mart(study: AssortmentAnalysis, output_dir: str | None) -> DataFrame:
    """Export the item mart rounded for display, validate the export, and return the full-precision mart."""
    mart = store(study.item_mart(), "item-mart")
    exported = _export(exports.format_item_mart(mart), output_dir, "item_mart")
    counts = exported.agg(
        F.count("*").alias("rows"), F.count_distinct("stock_code").alias("items")
    )
    checks = {
        "one_row_per_item": ("rows", "items"),
        "every_sold_item": ("items", "sold_items"),
    }
    assert_reconciled([counts, study.sold_totals()], checks)
    return mart


def export_item_month_mart(
    study: AssortmentAnalysis, output_dir: str | None
) -> DataFrame:
    """Export monthly item sales, reconcile main-period revenue, and return the exported rows."""
    exported = _export(study.item_month_mart(), output_dir, "item_month_mart")
    revenue = cleaning.filter_periods(exported, MAIN).agg(
        F.sum(to_cents("revenue")).alias("cents")
    )
    checks = {"revenue_conserved": (from_cents("cents"), from_cents("sold_cents"))}
    assert_reconciled([revenue, study.sold_totals()], checks)
    return exported


def assortment_review(
    spark: SparkSession,
    data: InputPaths,
    review_dir: str,
    settings: ShopSettings = ShopSettings(),
) -> DataFrame:
    """Write all three review exports and their supporting reports, cleaning the invoices only once.

    Returns a summary of the items, revenue and orders affected by each recommendation.
    """
    study = AssortmentAnalysis(spark, data, settings)
    recommendations = study.decided
    sales = study.sales
    study.check_decision(recommendations)
    exporters = (export_review_list, export_item_mart, export_item_month_mart)
    run_concurrently(
        spark, [partial(exporter, study, review_dir) for exporter in exporters]
    )
    write_reports(
        spark,
        review_dir,
        shop_kpis=summaries.compute_shop_kpis(study.main_sales, recommendations),
        abc_xyz_matrix=summaries.build_abc_xyz_matrix(recommendations, sales),
        z_reasons=summaries.z_reasons(recommendations),
        product_families=decision.product_families(recommendations),
        lost_revenue=decision.lost_revenue(recommendations, sales, settings),
        customer_exposure=decision.customer_exposure(recommendations, sales),
        holdout_validation=robustness.holdout_validation(recommendations, sales),
    )
    return decision.compute_delisting_effect(recommendations, sales)
