"""Jobs that promote date partitions from the raw layer through staging and the quality gate to serving.

Every write overwrites whole partitions, so the jobs are idempotent and can be rerun after failing at any step.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError, MissingDataError
from tallyhouse.functions.columns import first_match
from tallyhouse.operators.core.frames import union_and_sum
from tallyhouse.operators.listening import dashboard, gate
from tallyhouse.operators.listening.marts import (
    CONTENT_TYPE_MART,
    GEO_MART,
    MARTS,
    TITLE_MART,
    build_marts,
)
from tallyhouse.plans.listening.mart_store import ValidationResult, MartStore
from tallyhouse.plans.listening.raw_layer import RawLayer
from tallyhouse.sources.dated_table import (
    BUSINESS_DATE_COLUMN,
    create_dates_df,
    dates_between,
)
from tallyhouse.sources.reports import report_failure, write_reports


def _stage_and_validate(
    log: DataFrame, catalog: DataFrame, staging_dir: str, dates: Collection[date]
) -> ValidationResult:
    """Build the marts for all dates in one pass over the log, then overwrite and validate the staged partitions."""
    staging = MartStore(log.sparkSession, staging_dir)
    staging.replace_dates(build_marts(log, catalog), dates)
    return staging.inspect(dates)


def check_readiness(log: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the `raw_rows` count for each expected date, with `is_ready` true if it is nonzero."""
    counts = log.groupBy(BUSINESS_DATE_COLUMN).agg(F.count("*").alias("raw_rows"))
    filled_counts = (
        create_dates_df(log.sparkSession, dates)
        .join(counts, BUSINESS_DATE_COLUMN, "left")
        .fillna(0)
    )
    return filled_counts.withColumn("is_ready", F.col("raw_rows") > 0)


def _report_failed_dates(dates: Collection[date], reason: str) -> None:
    if dates:
        report_failure(f"{reason}: {', '.join(map(str, sorted(dates)))}")


def check_raw(
    spark: SparkSession, raw_dir: str, first: date, last: date | None = None
) -> DataFrame:
    """Check that raw partitions exist for a date or date range. The run fails if any is missing."""
    dates = dates_between(first, last or first)
    log_table = RawLayer(spark, raw_dir).log
    missing_dates = set(dates) - log_table.dates()
    _report_failed_dates(missing_dates, "not in the raw layer")
    is_ready = ~F.col(BUSINESS_DATE_COLUMN).isin(sorted(missing_dates))
    counts = check_readiness(log_table.read(dates), dates)
    return counts.select(
        BUSINESS_DATE_COLUMN,
        is_ready.alias("is_ready"),
        F.col("raw_rows").alias("landed_rows"),
    )


def check_staged(
    spark: SparkSession,
    staging_dir: str,
    first: date,
    last: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List all quality violations in the staged marts for a date or date range. The run fails if any is found.

    Also reports the validation result for each date.
    """
    dates = dates_between(first, last or first)
    counts = MartStore(spark, staging_dir).inspect(dates).counts
    write_reports(spark, output_dir, verdicts=gate.summarize_validation_results(counts))
    _report_failed_dates(
        set(dates) - gate.collect_passing_dates(counts), "failed the quality gate"
    )
    return gate.list_violations(counts)


def run_day(
    spark: SparkSession, raw_dir: str, staging_dir: str, serving_dir: str, day: date
) -> None:
    """Build, validate and publish the marts for one business date; raise if its data is missing or invalid."""
    raw_layer = RawLayer(spark, raw_dir)
    log = raw_layer.log.read([day])
    if log.isEmpty():
        raise MissingDataError(f"no raw listening data for {day}")
    validation = _stage_and_validate(log, raw_layer.catalog(), staging_dir, [day])
    if day not in MartStore(spark, serving_dir, serving=True).publish(validation):
        violations = gate.list_violations(validation.counts).collect()
        details = "; ".join(
            f"{row.mart}: {row.problem} ({row.violations})" for row in violations
        )
        raise DataCheckError(f"{day} was not published. {details}")


def backfill(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    serving_dir: str,
    first: date,
    last: date,
) -> DataFrame:
    """Build, validate and publish the marts for a date range, and return the status of each date.

    The status is `missing` (no raw rows), `empty` (no valid rows), `rejected` (failed the quality gate) or
    `published`. A failed date does not block the others, but the run fails unless all are published.
    """
    dates = dates_between(first, last)
    raw_layer = RawLayer(spark, raw_dir)
    log = raw_layer.log.read(dates)
    validation = _stage_and_validate(log, raw_layer.catalog(), staging_dir, dates)
    serving = MartStore(spark, serving_dir, serving=True)
    published_dates = serving.publish(validation)
    _report_failed_dates(set(dates) - published_dates, "not published")

    grouped_marts = {
        mart: df.groupBy(BUSINESS_DATE_COLUMN)
        for mart, df in serving.read(published_dates).items()
    }
    totals = [F.sum(name).alias(name) for name in ("sessions", "total_minutes")]
    daily_metrics = [
        check_readiness(log, dates).drop("is_ready"),
        validation.counts.select(
            BUSINESS_DATE_COLUMN, F.col("row_count").alias("staged_rows")
        ),
        grouped_marts[CONTENT_TYPE_MART].agg(F.count("*").alias("type_rows")),
        grouped_marts[GEO_MART].agg(F.count("*").alias("geo_rows"), *totals),
        grouped_marts[TITLE_MART].agg(F.count("*").alias("title_rows")),
    ]
    count_column_by_status = {
        "missing": "raw_rows",
        "empty": "staged_rows",
        "rejected": "geo_rows",
    }
    status = first_match(
        (
            (label, F.col(column) == 0)
            for label, column in count_column_by_status.items()
        ),
        "published",
    )
    metric_columns = [
        "raw_rows",
        "type_rows",
        "geo_rows",
        "title_rows",
        "sessions",
        "total_minutes",
    ]
    report = union_and_sum(daily_metrics, [BUSINESS_DATE_COLUMN]).fillna(0)
    return report.select(BUSINESS_DATE_COLUMN, status.alias("status"), *metric_columns)


def register_marts(
    spark: SparkSession, serving_dir: str, database: str = "default"
) -> None:
    """Register the published marts as tables in a Spark catalog database, for SQL and BI tools.

    Run this after publishing a new date so that the catalog discovers the new partition.
    """
    serving = MartStore(spark, serving_dir, serving=True)
    for mart in MARTS:
        serving.table(mart).create_if_absent()
        serving.table(mart).register(f"{database}.{mart.name}")


def served_dashboard(spark: SparkSession, serving_dir: str) -> DataFrame:
    """Build the data for the five dashboard charts from the published marts."""
    return dashboard.build_all_charts(
        *MartStore(spark, serving_dir, serving=True).read().values()
    )
