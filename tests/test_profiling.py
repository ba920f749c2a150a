import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.operators import profiling
from tallyhouse.operators.checks import reconcile, assert_reconciled
from tests.helpers import index_by_key, make_df, collect_sorted_tuples


def test_profile_nulls_counts_nan_but_not_blank_strings(spark):
    schema = {"x": "double", "text": "string"}
    df = make_df(
        spark, schema, [(float("nan"), ""), (None, " "), (1.0, None), (2.0, "a")]
    )
    assert collect_sorted_tuples(
        profiling.profile_nulls(df), "column_name", "null_share"
    ) == [("text", 0.25), ("x", 0.5)]
    assert (
        collect_sorted_tuples(
            profiling.profile_nulls(df.limit(0)), "row_count", "null_share"
        )
        == [(0, None)] * 2
    )


@pytest.mark.parametrize(
    "cents, expected",
    [
        ([0, 10, 10, 29, 30], [(1, 0.0, 0.1, 1), (2, 0.1, 0.2, 2), (3, 0.2, 0.3, 2)]),
        ([0, 300], [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 0), (3, 2.0, 3.0, 1)]),
        ([200, 200], [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)]),
        ([], []),
    ],
)
def test_money_histogram_bin_edges(spark, cents, expected):
    df = make_df(spark, {"cents": "bigint"}, [(value,) for value in cents])
    assert (
        collect_sorted_tuples(
            profiling.compute_money_histogram(df, "cents", len(expected) or 2, "users")
        )
        == expected
    )


def test_float_histogram_includes_upper_edge_only_in_last_bin(spark):
    df = make_df(spark, {"x": "double"}, [(0.0,), (0.5,), (0.75,), (1.0,), (None,)])
    assert collect_sorted_tuples(profiling.compute_histogram(df, "x", 2, "rows")) == [
        (1, 0.0, 0.5, 1),
        (2, 0.5, 1.0, 3),
    ]


def test_profile_columns_counts_signed_zeros_as_one_distinct_value(spark):
    schema = {"x": "double", "y": "double", "text": "string"}
    df = make_df(
        spark, schema, [(0.0, 1.0, None), (-0.0, 0.0, None), (None, 1.0, None)]
    )
    assert collect_sorted_tuples(profiling.profile_columns(df)) == [
        ("text", "text", 3, 0, 0),
        ("x", "number", 3, 2, 1),
        ("y", "number", 3, 3, 2),
    ]


def test_describe_numbers_returns_nulls_for_too_few_values(spark):
    single_value_df = make_df(spark, {"x": "double"}, [(4.0,), (None,)])
    stats = index_by_key(
        profiling.describe_numbers(
            {"one": single_value_df, "none": single_value_df.limit(0)}, {"p50": 0.5}
        ),
        "measure",
    )
    assert stats["one"][1:] == (1, 4.0, 4.0, None, 4.0, 4.0, 4.0)
    assert stats["none"][1:] == (0, *[None] * 6)


def test_reconciliation_reports_all_checks_and_raises_on_failures(spark):
    totals = [
        spark.range(3).agg(F.count("*").alias("three")),
        spark.range(0).agg(F.sum("id").alias("none")),
    ]
    checks = {
        "close": ("three", F.lit(3.5)),
        "off_by_one": ("three", F.lit(4)),
        "empty": ("none", F.lit(0)),
    }
    actual = dict(
        collect_sorted_tuples(reconcile(totals, checks), "check_name", "passed")
    )
    assert actual == {"close": True, "off_by_one": False, "empty": True}
    with pytest.raises(DataCheckError, match=r"^off_by_one: 3.0 != 4.0$"):
        assert_reconciled(totals, checks)
