"""Side outputs of a job: reports and failed checks."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import resolve_output_path, write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 25


@dataclass
class JobOutcome:
    """A job's full reports, keyed by name, and its non-fatal failure messages."""

    reports: dict[str, DataFrame] = field(default_factory=dict)
    failures: list[str] = field(default_factory=list)

    @property
    def exit_status(self) -> int:
        return 1 if self.failures else 0


_watched_outcomes: ContextVar[tuple[JobOutcome, ...]] = ContextVar(
    "watched_outcomes", default=()
)


@contextmanager
def watch_outcome() -> Iterator[JobOutcome]:
    """Capture the reports and failures of jobs run within the block."""
    outcome = JobOutcome()
    token = _watched_outcomes.set((*_watched_outcomes.get(), outcome))
    try:
        yield outcome
    finally:
        _watched_outcomes.reset(token)


def report_failure(message: str) -> None:
    """Mark the run as failed without raising, so the job can still return its result."""
    log.error("%s", message)
    for outcome in _watched_outcomes.get():
        outcome.failures.append(message)


def write_reports(
    spark: SparkSession, output_dir: str | None, **reports: DataFrame
) -> None:
    """Write each full report to `reports/<name>`, record it for `watch_outcome`, and log a preview."""
    reports_dir = resolve_output_path(spark, output_dir, "reports")
    saved_dfs = run_concurrently(
        spark,
        [
            partial(_write_report, df, f"{reports_dir}/{name}")
            for name, df in reports.items()
        ],
    )
    for outcome in _watched_outcomes.get():
        outcome.reports.update(zip(reports, saved_dfs))


def _write_report(rows: DataFrame, path: str) -> DataFrame:
    saved_df = write_table(rows, path)
    if log.isEnabledFor(logging.INFO):
        preview = pd.DataFrame(
            saved_df.take(PREVIEW_ROWS), columns=saved_df.columns, dtype=object
        )
        log.info(
            "report %s\n%s",
            path,
            "(empty)" if preview.empty else preview.to_string(index=False),
        )
    return saved_df
