"""Input tables may be empty. Every query must still run on them without reporting spurious values."""

import math

import pytest

from tallyhouse.plans.catalog import get_table_queries
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.helpers import run_queries_concurrently, write_tables

COUNT_COLUMNS = {
    "row_count",
    "item_count",
    "users",
    "orders",
    "customers",
    "sessions",
    "control_n",
    "test_n",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )
    return run_queries_concurrently(get_table_queries(), spark, data_dir)


@pytest.mark.parametrize("name", get_table_queries())
def test_counts_are_zero_and_floats_are_finite(results, name):
    columns, rows = results[name].result()
    for row in rows:
        assert all(row[column] == 0 for column in COUNT_COLUMNS.intersection(columns))
        assert all(math.isfinite(value) for value in row if isinstance(value, float))


@pytest.mark.parametrize(
    "name, overall_rows", [("period_coverage", 6), ("approx_order_value_quantiles", 1)]
)
def test_summary_rows_are_still_returned(results, name, overall_rows):
    assert len(results[name].result()[1]) == overall_rows
