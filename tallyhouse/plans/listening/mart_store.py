"""Storage for the three marts: staging tables for validation and serving tables for the dashboard."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.core.frames import union_with_labels
from tallyhouse.operators.listening import gate
from tallyhouse.operators.listening.marts import MARTS, MEASURES, Mart
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dated_table import (
    DatePartitionedTable,
    dates_with_rowless_files,
    is_read_failure,
    filter_by_dates,
)
from tallyhouse.sources.workspace import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Quality gate `counts` per mart and date, with `marts` backed by the exact files that were validated."""

    marts: dict[Mart, DataFrame]
    counts: DataFrame


@dataclass(frozen=True)
class MartStore:
    """A directory with one date-partitioned table per mart. A serving store encodes flags as 0 and 1."""

    spark: SparkSession
    folder: str
    serving: bool = False

    def table(self, mart: Mart) -> DatePartitionedTable:
        schema = mart.serving_schema if self.serving else mart.schema
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{mart.name}", schema, mart.key
        )

    def read(self, dates: Collection[date] | None = None) -> dict[Mart, DataFrame]:
        dfs = run_concurrently(
            self.spark, [partial(self.table(mart).read, dates) for mart in MARTS]
        )
        return dict(zip(MARTS, dfs))

    def read_stacked(self) -> DataFrame:
        """Union all marts into one DataFrame, filling missing columns with null."""
        combined = union_with_labels(
            {mart.name: df for mart, df in self.read().items()}, "mart"
        )
        return combined.select(
            *[name for name in combined.columns if name not in MEASURES], *MEASURES
        )

    def replace_dates(
        self, marts: Mapping[Mart, DataFrame], dates: Collection[date]
    ) -> None:
        """Overwrite the given date partitions of each mart, creating the tables if needed."""

        def overwrite_partitions(mart: Mart) -> None:
            self.table(mart).create_if_absent()
            self.table(mart).replace_dates(marts[mart], dates)

        run_concurrently(
            self.spark, [partial(overwrite_partitions, mart) for mart in marts]
        )

    def publish(self, validation: ValidationResult) -> set[date]:
        """Create the tables if needed, copy in the partitions that passed validation, and return their dates."""
        passing_dates = gate.collect_passing_dates(validation.counts)

        def copy_partitions(mart: Mart) -> None:
            self.table(mart).create_if_absent()
            self.table(mart).copy_dates(
                filter_by_dates(validation.marts[mart], passing_dates)
            )

        run_concurrently(self.spark, [partial(copy_partitions, mart) for mart in MARTS])
        return passing_dates

    def inspect(self, dates: Collection[date]) -> ValidationResult:
        """Run the quality gate against the stored files.

        A partition with an unreadable file is treated as empty; skipping only the corrupt file would let
        an incomplete partition pass. Intact marts take one scan, and corrupt marts take two more.
        """
        marts = self.read(dates)

        def count_violations() -> DataFrame:
            return store(gate.count_violations(marts, dates), "gate")

        try:
            empty_file_checks = [
                partial(dates_with_rowless_files, marts[mart]) for mart in MARTS
            ]
            counts, *suspect_dates = run_concurrently(
                self.spark, [count_violations, *empty_file_checks]
            )
        except (Py4JJavaError, PySparkException) as error:
            if not is_read_failure(error):
                raise
            counts, suspect_dates = None, [dates] * len(MARTS)
        corruption_checks = {
            mart: partial(self.table(mart).damaged_dates, days)
            for mart, days in zip(MARTS, suspect_dates)
            if days
        }
        for mart, corrupt_dates in zip(
            corruption_checks, run_concurrently(self.spark, corruption_checks.values())
        ):
            if corrupt_dates:
                log.warning(
                    "%s cannot be read for %s",
                    mart.name,
                    ", ".join(map(str, sorted(corrupt_dates))),
                )
                marts[mart], counts = (
                    filter_by_dates(marts[mart], set(dates) - corrupt_dates),
                    None,
                )
        return ValidationResult(marts, count_violations() if counts is None else counts)
