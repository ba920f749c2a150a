"""A Parquet table partitioned by business date, written one whole partition at a time."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.session import run_concurrently, set_default_conf
from tallyhouse.sources.folders import (
    exists,
    glob_paths,
    list_partition_values,
    qualify_path,
)
from tallyhouse.sources.schemas import Schema, to_ddl
from tallyhouse.sources.tables import empty_table
from tallyhouse.sources.workspace import is_broadcastable

BUSINESS_DATE_COLUMN = "business_dt"

_FILE_PATH_COLUMN = "_metadata.file_path"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _to_sql_date_literals(dates: Collection[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))


def create_dates_df(spark: SparkSession, dates: Collection[date]) -> DataFrame:
    return spark.sql(
        f"SELECT explode(CAST(array({_to_sql_date_literals(dates)}) AS array<date>)) AS {BUSINESS_DATE_COLUMN}"
    )


def filter_by_dates(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    return rows.filter(
        f"{BUSINESS_DATE_COLUMN} IN ({_to_sql_date_literals(dates)})"
        if dates
        else "false"
    )


def collect_distinct_dates(rows: DataFrame) -> set[date]:
    """Collect the distinct business dates to the driver, one row per date."""
    return {row[0] for row in rows.select(BUSINESS_DATE_COLUMN).distinct().collect()}


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise SettingsError(
            f"the last date, {end_date}, lies before the first, {start_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def is_read_failure(error: Exception) -> bool:
    return any(
        condition in str(error)
        for condition in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")
    )


def dates_with_rowless_files(rows: DataFrame) -> set[date]:
    """Return the dates in a table scan with a file that yields no rows. Spark silently skips zero-byte files."""
    input_paths = set(map(_uri_to_path, rows.inputFiles()))
    files_with_rows = (
        rows.select(_FILE_PATH_COLUMN).distinct().collect() if input_paths else []
    )
    return set(
        map(
            _parse_partition_date,
            input_paths - {_uri_to_path(file) for (file,) in files_with_rows},
        )
    )


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


def _parse_partition_date(path: str) -> date:
    return date.fromisoformat(
        path.rpartition(f"/{BUSINESS_DATE_COLUMN}=")[2].partition("/")[0]
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned Parquet table with files sorted by `sort_by`. `schema` includes the business date."""

    spark: SparkSession
    path: str
    schema: Schema
    sort_by: Sequence[str]

    def folder(self, day: date) -> str:
        return f"{self.path}/{BUSINESS_DATE_COLUMN}={day.isoformat()}"

    def dates(self) -> set[date]:
        """Return the dates of all partitions, including empty ones."""
        partition_values = list_partition_values(
            self.spark, self.path, BUSINESS_DATE_COLUMN
        )
        return {date.fromisoformat(value) for value in partition_values}

    def read(
        self, dates: Collection[date] | None = None, skip_damage: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given dates without listing files in other partitions.

        A corrupt or missing file fails the read unless `skip_damage` is set, regardless of the session config.
        """
        existing_dates = self.dates() if dates is None else self.dates() & set(dates)
        if not existing_dates:
            return empty_table(self.spark, self.schema)
        paths = (
            [self.path]
            if dates is None
            else [self.folder(day) for day in sorted(existing_dates)]
        )
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        reader = reader.options(
            ignoreCorruptFiles=skip_damage, ignoreMissingFiles=skip_damage
        )
        # Partition discovery defaults to one task per directory; one task per core is faster.
        set_default_conf(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        )
        return reader.parquet(*paths).select(*self.schema)

    def damaged_dates(self, dates: Collection[date]) -> set[date]:
        """Return the subset of `dates` with a corrupt file, checking all partitions in a single pass.

        A file is suspect if it yields no rows, or fewer than its footer's row count. It counts as corrupt only
        if it also fails when read individually, which rules out empty files and transient storage errors.
        """
        rows = self.read(dates, skip_damage=True)
        if not rows.inputFiles():
            return set()
        by_file = rows.groupBy(_FILE_PATH_COLUMN)
        decoded_stats = by_file.agg(F.count("*"), F.max(F.hash(*self.schema))).collect()
        footer_counts = dict(by_file.count().collect())
        valid_paths = {
            _uri_to_path(file)
            for file, count, _ in decoded_stats
            if count == footer_counts.get(file)
        }
        suspect_files = [
            file for file in rows.inputFiles() if _uri_to_path(file) not in valid_paths
        ]
        readable = run_concurrently(
            self.spark, [partial(self._is_readable, file) for file in suspect_files]
        )
        return {
            _parse_partition_date(file)
            for file, is_readable in zip(suspect_files, readable)
            if not is_readable
        }

    def _is_readable(self, file: str) -> bool:
        reader = self.spark.read.option("ignoreCorruptFiles", False)
        try:
            # Schema inference reads the footer even if a scan would skip the file.
            reader.parquet(unquote(file))
            reader.schema(to_ddl(self.schema)).parquet(unquote(file)).write.format(
                "noop"
            ).mode("overwrite").save()
        except (Py4JJavaError, PySparkException) as error:
            if not is_read_failure(error):
                raise
            return False
        return True

    def create_if_absent(self) -> None:
        if not exists(self.spark, self.path):
            empty_df = empty_table(self.spark, self.schema)
            empty_df.write.mode("ignore").partitionBy(BUSINESS_DATE_COLUMN).parquet(
                self.path
            )

    def register(self, name: str) -> None:
        """Create the table in the session catalog if it does not exist, and recover its partitions."""
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(self.schema)}) "
                f"USING parquet PARTITIONED BY ({BUSINESS_DATE_COLUMN}) LOCATION :path",
                args={"name": name, "path": qualify_path(self.spark, self.path)},
            )
        self.spark.catalog.recoverPartitions(name)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(self._arranged(rows), "static", [BUSINESS_DATE_COLUMN])

    def replace_dates(self, rows: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for `dates`, leaving all other partitions unchanged.

        A requested partition with no new rows is truncated; dynamic overwrite alone would keep its old rows.
        """
        if not dates:
            return
        rows = filter_by_dates(rows, dates)
        existing_dates = self.dates() & set(dates)
        if existing_dates:
            self._clear(existing_dates - collect_distinct_dates(rows))
        self._write(self._arranged(rows), "dynamic", [BUSINESS_DATE_COLUMN])

    def copy_dates(self, rows: DataFrame) -> None:
        """Overwrite matching partitions with rows read from another date-partitioned table. No shuffle is needed."""
        self._write(self._typed(rows), "dynamic", [BUSINESS_DATE_COLUMN])

    def add_delivery(self, rows: DataFrame, delivery_id: int) -> set[date]:
        """Write rows to a `delivery` subpartition of each date and return the affected dates.

        Repeating a `delivery_id` overwrites its subpartitions. Never mix deliveries and whole-partition writes
        in one table. A large delivery is not shuffled: each task writes one file per date in its input.
        """
        prepared_df = (
            self._arranged(rows) if is_broadcastable(rows) else self._typed(rows)
        )
        delivery_df = prepared_df.withColumn("delivery", F.lit(delivery_id))
        self._write(delivery_df, "dynamic", [BUSINESS_DATE_COLUMN, "delivery"])
        return set(
            map(
                _parse_partition_date,
                glob_paths(
                    self.spark,
                    f"{self.path}/{BUSINESS_DATE_COLUMN}=*/delivery={delivery_id}",
                ),
            )
        )

    def _clear(self, dates: Collection[date]) -> None:
        """Truncate the partitions for the given dates."""

        def truncate_partition(day: date) -> None:
            empty_df = empty_table(self.spark, self.schema).drop(BUSINESS_DATE_COLUMN)
            empty_df.write.parquet(self.folder(day), mode="overwrite")

        run_concurrently(
            self.spark, [partial(truncate_partition, day) for day in dates]
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[F.col(name).cast(dtype) for name, dtype in self.schema.items()]
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition so that small date partitions get one file and large ones are split across tasks.

        Rebalancing would coalesce a small table into a single task, which would write its files sequentially.
        """
        typed_df = self._typed(rows)
        if is_broadcastable(typed_df):
            return typed_df.repartition(
                self.spark.sparkContext.defaultParallelism, BUSINESS_DATE_COLUMN
            )
        return typed_df.hint("rebalance", BUSINESS_DATE_COLUMN)

    def _write(
        self, rows: DataFrame, overwrite_mode: str, partition_columns: list[str]
    ) -> None:
        writer = rows.sortWithinPartitions(
            *partition_columns, *self.sort_by
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *partition_columns
        ).parquet(self.path)
