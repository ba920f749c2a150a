"""Queries on the listening log and the content catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.listening import dashboard, listeners, sessions
from tallyhouse.operators.listening.marts import (
    CONTENT_TYPE_MART,
    GEO_MART,
    TITLE_MART,
    build_marts,
)
from tallyhouse.operators.profiling import compute_join_loss
from tallyhouse.plans.listening import runs
from tallyhouse.plans.listening.raw_layer import CATALOG, LOG, RawLayer
from tallyhouse.sources.dated_table import dates_between
from tallyhouse.sources.tables import InputPaths, read_table
from tallyhouse.sources.workspace import (
    resolve_output_path,
    materialize_all,
    write_table,
)

FIRST_DATE = date(2024, 9, 1)
LAST_DATE = date(2024, 12, 11)


def _read_dated_log(spark: SparkSession, data: InputPaths) -> DataFrame:
    return sessions.parse_business_date(read_table(spark, data, LOG))


def _read_catalog(spark: SparkSession, data: InputPaths) -> DataFrame:
    return read_table(spark, data, CATALOG)


def enriched_sessions(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return clean listening sessions joined to their titles, one row per date and session ID.

    A session requires a valid date, an adult flag and a matching catalog title. Deduplication keeps the
    longest session per date and ID. All three marts are aggregated from these rows.
    """
    return sessions.deduplicate_sessions(
        _read_dated_log(spark, data),
        sessions.deduplicate_titles(_read_catalog(spark, data)),
    )


def mart_daily_content_type(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Aggregate minutes, sessions and listeners by date, content type and audience.

    Covers all dates in the log and applies no quality gate. Null grouping keys form their own group.
    """
    return CONTENT_TYPE_MART.build(
        _read_dated_log(spark, data), _read_catalog(spark, data)
    )


def mart_geo(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Aggregate minutes, sessions and listeners by date, country and region.

    Covers all dates in the log and applies no quality gate. Null grouping keys form their own group.
    """
    return GEO_MART.build(_read_dated_log(spark, data), _read_catalog(spark, data))


def mart_content_top(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Aggregate minutes, sessions and listeners by date and title, as the source for top-N rankings.

    Every played title is included, since a multi-day top N cannot be derived from daily top-N lists.
    """
    return TITLE_MART.build(_read_dated_log(spark, data), _read_catalog(spark, data))


def audience_minutes(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compare weekday and weekend listening minutes for adult, non-adult and all content.

    This is an exploratory query, so duplicate sessions and unmatched titles are included.
    """
    return sessions.aggregate_minutes_by_audience(_read_dated_log(spark, data))


def catalog_join_loss(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count the sessions and listeners that an inner join to the catalog would drop or duplicate.

    The marts drop sessions with unmatched titles, so a growing loss indicates a stale catalog.
    """
    filtered_log = sessions.filter_known_audience(read_table(spark, data, LOG))
    return compute_join_loss(
        filtered_log, _read_catalog(spark, data), sessions.TITLE_ID, "puid"
    )


def partition_readiness(
    spark: SparkSession,
    data: InputPaths,
    first: date = FIRST_DATE,
    last: date = LAST_DATE,
) -> DataFrame:
    """Check which of the expected business dates have raw listening data."""
    return runs.check_readiness(
        _read_dated_log(spark, data), dates_between(first, last)
    )


def marts_backfill(
    spark: SparkSession,
    data: InputPaths,
    first: date = FIRST_DATE,
    last: date = LAST_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the raw layer, publish the marts for a date range, and return the status of each date.

    Use `backfill` if the raw layer is already loaded.
    """
    raw_dir, staging_dir, serving_dir = (
        resolve_output_path(spark, output_dir, name)
        for name in ("raw", "staging", "serving")
    )
    RawLayer(spark, raw_dir).land(
        _read_catalog(spark, data), read_table(spark, data, LOG)
    )
    return runs.backfill(spark, raw_dir, staging_dir, serving_dir, first, last)


def content_dashboard(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Materialize the three marts and build the data for the five dashboard charts.

    Returns one row per chart and position, covering all dates with no quality gate. Use `served_dashboard`
    to query the published marts.
    """
    marts = materialize_all(
        build_marts(_read_dated_log(spark, data), _read_catalog(spark, data)), "mart"
    )
    return dashboard.build_all_charts(*marts.values())


def approx_unique_listeners(
    spark: SparkSession, data: InputPaths, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly, monthly and overall distinct listeners from stored daily sketches.

    Summing daily counts gives `user_days`, which counts a listener once per active day. Sketches can be
    merged across any dates without rescanning the log, with an error of about 1%.
    """
    sketches = listeners.build_daily_listener_sketches(enriched_sessions(spark, data))
    stored_sketches = write_table(
        sketches, resolve_output_path(spark, output_dir, "listener_sketches")
    )
    return listeners.estimate_listeners_by_period(stored_sketches)
