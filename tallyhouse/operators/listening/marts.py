"""The three daily marts: minutes, sessions and distinct listeners by date and a few dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.core.joins import has_skewed_key
from tallyhouse.operators.listening.sessions import (
    TITLE_ID,
    TITLE_NAME,
    deduplicate_sessions,
    deduplicate_titles,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN
from tallyhouse.sources.schemas import Schema
from tallyhouse.sources.workspace import is_broadcastable, store

MEASURES = ("total_minutes", "sessions", "unique_users")

_LISTENER_DAY_KEY = (BUSINESS_DATE_COLUMN, "puid")


@dataclass(frozen=True, eq=False)
class Mart:
    """A daily mart definition. `key` uniquely identifies a row within a date and sets the storage sort order."""

    name: str
    dimensions: Schema
    key: tuple[str, ...]

    @property
    def schema(self) -> Schema:
        return {
            BUSINESS_DATE_COLUMN: "date",
            **self.dimensions,
            **dict.fromkeys(MEASURES, "bigint"),
        }

    @property
    def serving_schema(self) -> Schema:
        """The published schema, with booleans stored as 0 or 1 for BI tools."""
        return {
            name: "tinyint" if dtype == "boolean" else dtype
            for name, dtype in self.schema.items()
        }

    @property
    def groups(self) -> list[str]:
        """The dimensions that sessions are grouped by."""
        return [name for name in self.dimensions if name != TITLE_NAME]

    def build(self, log: DataFrame, catalog: DataFrame) -> DataFrame:
        """Build only this mart, for all dates in the log."""
        titles = deduplicate_titles(catalog)
        return self.aggregate(
            deduplicate_sessions(log, titles.drop(TITLE_NAME)), titles
        )

    def aggregate(self, sessions: DataFrame, titles: DataFrame) -> DataFrame:
        totals = sessions.groupBy(BUSINESS_DATE_COLUMN, *self.groups).agg(
            F.sum("minutes").alias("total_minutes"),
            F.count("*").alias("sessions"),
            F.count_distinct("puid").alias("unique_users"),
        )
        return self.from_totals(totals, titles)

    def from_totals(self, totals: DataFrame, titles: DataFrame) -> DataFrame:
        """Select the mart's columns. Title names can be long, so they are joined after aggregation."""
        if TITLE_NAME in self.dimensions:
            totals = totals.join(titles.select(TITLE_ID, TITLE_NAME), TITLE_ID)
        return totals.select(*self.schema)


CONTENT_TYPE_MART = Mart(
    "mart_daily_content_type",
    {
        "main_content_type": "string",
        "adult_content_flg": "boolean",
        "kids_content_flg": "boolean",
        "is_weekend": "boolean",
    },
    key=("main_content_type", "adult_content_flg", "kids_content_flg", "is_weekend"),
)

GEO_MART = Mart(
    "mart_geo",
    {"usage_country_name": "string", "usage_geo_id_name": "string"},
    key=("usage_country_name", "usage_geo_id_name"),
)

# Keyed by id only, so that the duplicate key check catches a title that appears under two names.
TITLE_MART = Mart(
    "mart_content_top",
    {
        "main_content_id": "string",
        "main_content_name": "string",
        "main_content_type": "string",
    },
    key=("main_content_id",),
)

MARTS = (CONTENT_TYPE_MART, GEO_MART, TITLE_MART)

_ALL_GROUP_COLUMNS = list(dict.fromkeys(name for mart in MARTS for name in mart.groups))


def build_marts(log: DataFrame, catalog: DataFrame) -> dict[Mart, DataFrame]:
    """Build all three marts, deduplicating and aggregating the sessions only once."""
    titles = deduplicate_titles(catalog)
    sessions = deduplicate_sessions(log, titles.drop(TITLE_NAME))
    listener_totals = union_by_name(
        map(_aggregate_per_listener, _partition_by_listener_day(sessions, log))
    )
    totals = listener_totals.groupBy(
        "mart", *_ALL_GROUP_COLUMNS, BUSINESS_DATE_COLUMN
    ).agg(
        F.sum("minutes").alias("total_minutes"),
        F.sum("sessions").alias("sessions"),
        F.count("puid").alias("unique_users"),
    )
    # Sort by title so that repeated ids and names compress well in any file written from these rows.
    materialized = store(totals.sortWithinPartitions(TITLE_ID, "mart"), "totals")
    return {
        mart: mart.from_totals(materialized.filter(F.col("mart") == index), titles)
        for index, mart in enumerate(MARTS)
    }


def _partition_by_listener_day(sessions: DataFrame, log: DataFrame) -> list[DataFrame]:
    """Split the sessions into DataFrames with disjoint (date, listener) keys.

    Co-locating each key in one partition lets all marts count that listener without another shuffle. Range
    partitioning gives each task few dates, and so few partial aggregates, and splits a large date by listener.
    Skewed keys, such as a bot's, go to a separate DataFrame that is partially aggregated before the shuffle.
    """
    if is_broadcastable(log):
        return [sessions]
    is_skewed = has_skewed_key(log, _LISTENER_DAY_KEY)
    repartitioned = sessions.filter(~is_skewed).repartitionByRange(
        get_shuffle_partitions(log.sparkSession), *_LISTENER_DAY_KEY
    )
    return [repartitioned, sessions.filter(is_skewed)]


def _aggregate_per_listener(sessions: DataFrame) -> DataFrame:
    """Aggregate per listener at each mart's grain. `mart` is an index into `MARTS`; unused dimensions are null."""
    mart_dimensions = explode_records(
        {
            "mart": index,
            **{
                name: F.col(name) if name in mart.groups else None
                for name in _ALL_GROUP_COLUMNS
            },
        }
        for index, mart in enumerate(MARTS)
    )
    grouped = sessions.select(*_LISTENER_DAY_KEY, "minutes", mart_dimensions).groupBy(
        *_LISTENER_DAY_KEY, "mart", *_ALL_GROUP_COLUMNS
    )
    return grouped.agg(
        F.sum("minutes").alias("minutes"), F.count("*").alias("sessions")
    )
