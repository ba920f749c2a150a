"""Input data quality reports that accompany analysis results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, sum_or_zero
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.operators import profiling
from tallyhouse.operators.core.frames import union_with_labels
from tallyhouse.sources.workspace import materialize_all

# The event-time column of each table.
TIME_COLUMNS = {
    "auditions": "msk_business_dt_str",
    "invoice_lines": "invoice_date",
    "product_events": "event_ts",
    "app_visits": "session_start",
    "app_orders": "event_dt",
    "ad_costs": "dt",
}


def profile_table_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null profile of each table, labeled by table name."""
    profiles = {name: profiling.profile_nulls(df) for name, df in tables.items()}
    return union_with_labels(profiles, "table_name")


def date_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's monthly coverage, based on its column in `TIME_COLUMNS`."""
    time_dfs = {}
    for name, df in tables.items():
        time_col = TIME_COLUMNS[name]
        time_dfs[name] = df.select(
            parse_iso_date(time_col) if (time_col, "string") in df.dtypes else time_col
        )
    return profiling.period_coverage(time_dfs)


def channel_overlap(
    visits_df: DataFrame, costs_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count visit and cost rows per channel, with `presence` indicating which tables contain the channel."""
    counts_df = profiling.compute_domain_overlap(visits_df, costs_df, "channel", weight)
    presence_conditions = {
        "visits_only": F.col("cost_rows") == 0,
        "costs_only": F.col("visit_rows") == 0,
    }
    presence = first_match(presence_conditions.items(), "both")
    return counts_df.toDF("channel", "visit_rows", "cost_rows").withColumn(
        "presence", presence
    )


def audit_inputs(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build reports on missing values and exact duplicate rows."""
    return {
        "nulls": profile_table_nulls(tables),
        "repeated_rows": profiling.count_duplicates_by_table(tables),
    }


def build_digests(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize each table's `digest` in a single scan, grouped by channel if that column exists."""
    group_cols = {
        name: ["channel"] if "channel" in df.columns else []
        for name, df in tables.items()
    }
    digests = {
        name: profiling.digest(df, TIME_COLUMNS[name], group_cols[name])
        for name, df in tables.items()
    }
    return materialize_all(digests, "digest")


def build_digest_reports(
    tables: Mapping[str, DataFrame], digests: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the `audit_inputs` and `date_ranges` reports from digests, without rescanning the tables."""
    profiles = {
        name: profiling.profile_nulls(df, digests[name]) for name, df in tables.items()
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("row_count", "duplicates")]
    return {
        "nulls": union_with_labels(profiles, "table_name"),
        "repeated_rows": union_with_labels(
            {name: df.agg(*sum_exprs) for name, df in digests.items()}, "table_name"
        ),
        "date_ranges": profiling.compute_coverage_from_spans(digests),
    }
