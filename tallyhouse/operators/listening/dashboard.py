"""Chart datasets for the content dashboard, built from the daily marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.ratios import percent
from tallyhouse.operators.core.frames import union_with_labels
from tallyhouse.operators.core.ranking import top_n_rows
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN


def _rank_by_minutes(
    mart: DataFrame, group_exprs: Mapping[str, Column], limit: int, *extra_aggs: Column
) -> DataFrame:
    grouped = mart.groupBy(*[expr.alias(name) for name, expr in group_exprs.items()])
    totals = grouped.agg(
        sum_or_zero("total_minutes").alias("total_minutes"), *extra_aggs
    )
    return top_n_rows(
        totals, [F.desc("total_minutes"), *map(F.asc_nulls_last, group_exprs)], limit
    )


def build_daily_minutes_chart(type_mart: DataFrame, limit: int = 1000) -> DataFrame:
    return _rank_by_minutes(
        type_mart, {"label": F.col(BUSINESS_DATE_COLUMN).cast("string")}, limit
    )


def build_weekend_split_chart(type_mart: DataFrame) -> DataFrame:
    label = F.when(F.col("is_weekend").cast("boolean"), "weekend").otherwise("weekday")
    grand_total = F.sum("total_minutes").over(Window.partitionBy())
    totals = _rank_by_minutes(type_mart, {"label": label}, 2)
    return totals.withColumn("minutes_percent", percent("total_minutes", grand_total))


def build_content_type_chart(type_mart: DataFrame, limit: int = 50) -> DataFrame:
    return _rank_by_minutes(type_mart, {"label": F.col("main_content_type")}, limit)


def build_top_regions_chart(geo_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Rank regions by total minutes. Regions with the same name are combined across countries."""
    return _rank_by_minutes(geo_mart, {"label": F.col("usage_geo_id_name")}, limit)


def build_top_titles_chart(title_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Rank titles, grouped by name and type. `user_days` sums daily listeners and is not a distinct count."""
    group_exprs = {
        "label": F.col("main_content_name"),
        "content_type": F.col("main_content_type"),
    }
    return _rank_by_minutes(
        title_mart, group_exprs, limit, F.sum("unique_users").alias("user_days")
    )


def build_all_charts(
    type_mart: DataFrame, geo_mart: DataFrame, title_mart: DataFrame
) -> DataFrame:
    """Union the five charts into one DataFrame. Columns that don't apply to a chart are null."""
    charts = {
        "daily": build_daily_minutes_chart(type_mart),
        "weekend": build_weekend_split_chart(type_mart),
        "content_type": build_content_type_chart(type_mart),
        "region": build_top_regions_chart(geo_mart),
        "title": build_top_titles_chart(title_mart),
    }
    return union_with_labels(charts, "chart").select(
        "chart",
        "position",
        "label",
        "content_type",
        "total_minutes",
        "minutes_percent",
        "user_days",
    )
