"""Clean and deduplicate the raw listening log into one row per session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import first_per_group
from tallyhouse.operators.core.repeats import (
    MAYBE_DUPLICATE_COL,
    flag_possible_duplicates,
)
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN

DATE_STRING_COLUMN = "msk_business_dt_str"
TITLE_ID = "main_content_id"
TITLE_NAME = "main_content_name"
TITLE_TYPE = "main_content_type"

_GEO_COLUMNS = ["usage_country_name", "usage_geo_id_name"]
_AUDIENCE_FLAG_COLUMNS = ["adult_content_flg", "kids_content_flg"]
_SATURDAY = 5


def parse_business_date(raw_log: DataFrame) -> DataFrame:
    """Replace the date string with a parsed business date, dropping rows where it is missing or invalid."""
    parsed = raw_log.withColumn(
        BUSINESS_DATE_COLUMN, parse_iso_date(DATE_STRING_COLUMN)
    ).drop(DATE_STRING_COLUMN)
    return parsed.filter(F.col(BUSINESS_DATE_COLUMN).isNotNull())


def filter_known_audience(log: DataFrame) -> DataFrame:
    return log.filter(F.col("adult_content_flg").isNotNull())


def build_session_features(log: DataFrame) -> DataFrame:
    """Keep sessions with a non-null adult flag, and add `is_weekend` and `minutes` (truncated toward zero)."""
    return filter_known_audience(log).withColumns(
        {
            "is_weekend": F.weekday(BUSINESS_DATE_COLUMN) >= _SATURDAY,
            "minutes": (F.col("hours_sessions_long") * 60).try_cast("int"),
        }
    )


def deduplicate_titles(catalog: DataFrame) -> DataFrame:
    """Keep the first row per title id, ordered by name and type, to prevent join fan-out."""
    order_by = [F.asc_nulls_last(name) for name in (TITLE_NAME, TITLE_TYPE)]
    return first_per_group(
        catalog.select(TITLE_ID, TITLE_NAME, TITLE_TYPE), [TITLE_ID], order_by
    )


def deduplicate_sessions(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Return one row per date and session id, joined with the given columns from `deduplicate_titles`.

    Sessions with unknown titles are dropped. The longest duplicate is kept, with the other columns as
    tie-breakers, so the result does not depend on row order. Only possible duplicates are ranked.
    """
    sessions = build_session_features(log)
    dedup_key = ["audition_id", BUSINESS_DATE_COLUMN]
    matched = lookup_join(
        flag_possible_duplicates(sessions, dedup_key),
        titles,
        [TITLE_ID],
        "inner",
        probe=sessions,
    ).select(
        BUSINESS_DATE_COLUMN,
        "audition_id",
        "puid",
        *titles.columns,
        *_GEO_COLUMNS,
        *_AUDIENCE_FLAG_COLUMNS,
        "is_weekend",
        "minutes",
        MAYBE_DUPLICATE_COL
    )
    tie_breakers = [
        F.asc_nulls_last(name)
        for name in (TITLE_ID, "puid", *_GEO_COLUMNS, *_AUDIENCE_FLAG_COLUMNS)
    ]
    deduplicated = first_per_group(
        matched.filter(MAYBE_DUPLICATE_COL),
        dedup_key,
        [F.desc("minutes"), *tie_breakers],
    )
    return (
        matched.filter(~F.col(MAYBE_DUPLICATE_COL))
        .unionByName(deduplicated)
        .drop(MAYBE_DUPLICATE_COL)
    )


def aggregate_minutes_by_audience(log: DataFrame) -> DataFrame:
    """Sum weekday and weekend minutes by adult content flag. Rows with a null flag cover all content."""
    grouped = build_session_features(log).groupingSets(
        [["adult_content_flg", "is_weekend"], ["is_weekend"]],
        "adult_content_flg",
        "is_weekend",
    )
    return grouped.agg(
        F.sum("minutes").alias("total_minutes"), F.count("*").alias("row_count")
    )
