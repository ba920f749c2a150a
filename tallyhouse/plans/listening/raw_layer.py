"""Raw layer: the source catalog and listening log stored as Parquet, with the log partitioned by date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_zero, sum_or_zero
from tallyhouse.operators.core.frames import union_with_labels
from tallyhouse.operators.listening.sessions import (
    DATE_STRING_COLUMN,
    TITLE_ID,
    parse_business_date,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_typed_csv
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN, DatePartitionedTable
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.tables import read_table, get_table_path

CATALOG, LOG = "content_catalog", "auditions"

LANDED_LOG_SCHEMA = {
    **{
        name: dtype
        for name, dtype in INPUT_SCHEMAS[LOG].items()
        if name != DATE_STRING_COLUMN
    },
    BUSINESS_DATE_COLUMN: "date",
}


@dataclass(frozen=True)
class RawLayer:
    """A directory containing the ingested catalog and listening log."""

    spark: SparkSession
    folder: str

    @property
    def log(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{LOG}", LANDED_LOG_SCHEMA, sort_by=()
        )

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.folder, CATALOG)

    def land(self, catalog: DataFrame, log: DataFrame) -> None:
        """Overwrite the catalog and the entire log, dropping log rows without a valid date."""
        self._land(catalog, partial(self.log.overwrite, parse_business_date(log)))

    def land_day(self, catalog: DataFrame, log: DataFrame, day: date) -> None:
        """Overwrite the catalog and one date partition of the log, leaving other partitions unchanged."""
        daily_log = parse_business_date(
            log.filter(F.col(DATE_STRING_COLUMN) == day.isoformat())
        )
        self._land(catalog, partial(self.log.replace_dates, daily_log, [day]))

    def _land(self, catalog: DataFrame, write_log: Callable[[], None]) -> None:
        write_catalog = partial(
            catalog.write.parquet,
            get_table_path(self.folder, CATALOG),
            mode="overwrite",
        )
        run_concurrently(self.spark, [write_catalog, write_log])

    def describe(self) -> DataFrame:
        """Read back the stored data and compute control totals for the catalog and each log partition."""
        catalog, log = self.catalog(), self.log.read()
        totals = {
            LOG: log.groupBy(BUSINESS_DATE_COLUMN).agg(*_control_totals(log, "hours")),
            CATALOG: catalog.agg(
                *_control_totals(catalog, "main_content_duration_hours")
            ),
        }
        return union_with_labels(totals, "dataset")


def _control_totals(df: DataFrame, hours_column: str) -> list[Column]:
    string_lengths = [
        or_zero(F.length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return [
        F.count("*").alias("row_count"),
        F.count_distinct(F.nullif(TITLE_ID, F.lit(""))).alias("titles"),
        sum_or_zero(sum(string_lengths)).alias("text_chars"),
        sum_or_zero(hours_column, where=F.abs(hours_column) < float("inf")).alias(
            "hours_total"
        ),
    ]


def land_csv(
    spark: SparkSession, catalog_csv: str, log_csv: str, raw_dir: str
) -> DataFrame:
    """Ingest the catalog and listening log from headerless CSV, and return control totals per dataset and date."""
    raw_layer = RawLayer(spark, raw_dir)
    raw_layer.land(
        read_typed_csv(spark, catalog_csv, INPUT_SCHEMAS[CATALOG]),
        read_typed_csv(spark, log_csv, INPUT_SCHEMAS[LOG]),
    )
    return raw_layer.describe()
