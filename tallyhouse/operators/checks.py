"""Cross-table reconciliation checks, defined as pairs of totals that must match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.functions.columns import ColumnLike, explode_records, or_zero
from tallyhouse.operators.core.frames import merge_single_rows

Checks = Mapping[str, tuple[ColumnLike, ColumnLike]]


def reconcile(
    totals: Sequence[DataFrame], checks: Checks, tolerance: float = 1
) -> DataFrame:
    """Return one row per check. A check passes if its two values differ by less than `tolerance`.

    `totals` are single-row DataFrames whose columns the checks reference, so each table is scanned once.
    """
    return merge_single_rows(*totals).select(
        explode_records(
            {
                "check_name": name,
                "left_value": or_zero(left).cast("double"),
                "right_value": or_zero(right).cast("double"),
                "passed": F.abs(or_zero(left) - or_zero(right)) < tolerance,
            }
            for name, (left, right) in checks.items()
        )
    )


def assert_reconciled(
    totals: Sequence[DataFrame], checks: Checks, tolerance: float = 1
) -> None:
    """Run the checks eagerly and raise a `DataCheckError` listing all failures, if any."""
    failures = [
        row for row in reconcile(totals, checks, tolerance).collect() if not row.passed
    ]
    if failures:
        raise DataCheckError(
            "; ".join(
                f"{row.check_name}: {row.left_value} != {row.right_value}"
                for row in failures
            )
        )
