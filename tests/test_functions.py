from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, distributions, series
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.ratios import rounded_percent, share_at_most
from tallyhouse.functions.text import strip
from tests.helpers import make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def assert_text_cases(spark, cases, expression):
    actual = evaluate(
        spark, {"text": "string"}, [(text,) for text in cases], expression
    )
    assert dict(zip(cases, actual)) == cases


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2024-9-5",
        "2023-02-29",
        "2024-09-05 ",
        "2024-09-05\n",
        "2024-09-05T00",
        "0000-01-01",
        "",
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        [*invalid_dates, "2024", None]
    )
    assert_text_cases(spark, cases, dates.parse_iso_date("text"))


def test_parse_mixed_format_date_supports_three_formats(spark):
    cases = dict.fromkeys(["2024-03-01", "01.03.2024", "2024/03/01"], date(2024, 3, 1))
    cases |= dict.fromkeys(["1.3.2024", "31.04.2024", "2024/03-01", "01/03/2024", None])
    assert_text_cases(spark, cases, dates.parse_mixed_format_date("text"))


def test_elapsed_days_are_24_hour_periods_and_weeks_start_on_monday(spark):
    cases = {
        ("2024-06-02 23:00", "2024-06-03 01:00"): [0, 1],
        ("2024-06-03 00:30", "2024-06-02 23:30"): [-1, -1],
        ("2024-06-03 10:00", "2024-06-04 09:59:59.999999"): [0, 0],
        ("2024-09-07 00:30", "2024-09-08 00:30"): [1, 0],
        ("2024-09-08 00:30", "2024-09-09 00:30"): [1, 1],
    }
    days_and_weeks = F.array(
        dates.elapsed_days("a", "b"), dates.calendar_weeks_between("a", "b")
    )
    schema = {"a": "timestamp_ntz", "b": "timestamp_ntz"}
    assert evaluate(spark, schema, list(cases), days_and_weeks) == list(cases.values())


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {"\t a  b \n": "a  b", " x": "x", "  ": "", None: None}
    assert_text_cases(spark, cases, strip("text"))


def test_to_cents_rounds_to_nearest_cent(spark):
    amounts = [(0.29,), (-1.15,), (0.1 + 0.2,), (float("nan"),), (None,)]
    assert evaluate(spark, {"x": "double"}, amounts, to_cents("x")) == [
        29,
        -115,
        30,
        None,
        None,
    ]


def test_shares_are_compared_and_rounded_exactly(spark):
    schema = {"part": "bigint", "whole": "bigint"}
    scale = 10**18
    boundary_rows = [(4 * scale, 5 * scale), (4 * scale + 1, 5 * scale)]
    assert evaluate(
        spark, schema, boundary_rows, share_at_most("part", "whole", 0.8)
    ) == [True, False]
    rounding_rows = [(29, 2_000_000), (1, 3), (1, 0)]
    assert evaluate(
        spark, schema, rounding_rows, rounded_percent("part", "whole", 4)
    ) == [0.0015, 33.3333, None]


def test_correlation_threshold_is_inclusive_and_does_not_overflow(spark):
    def meets_threshold(xs, ys):
        def scaled_cov(x, y):
            sum_xy = Decimal(sum(a * b for a, b in zip(x, y)))
            return series.scaled_covariance(
                len(x), F.lit(sum_xy), F.lit(sum(x)), F.lit(sum(y))
            )

        covariances = {
            "xy": scaled_cov(xs, ys),
            "xx": scaled_cov(xs, xs),
            "yy": scaled_cov(ys, ys),
        }
        covariances_df = spark.range(1).withColumns(covariances)
        return covariances_df.select(
            series.correlation_at_least("xy", "xx", "yy", 0.6)
        ).first()[0]

    assert meets_threshold([1, 2, 3, 4], [2, 1, 4, 3])
    assert not meets_threshold([1, 2, 3, 4], [4, 3, 2, 1])
    assert not meets_threshold([1, 2, 3, 4], [5, 5, 5, 5])
    assert meets_threshold([0, 10**12, 0, 0], [0, 10**12, 1, 0])


def test_tail_probabilities_and_critical_values_match_published_tables(spark):
    one = F.lit(1.0)
    cases = [
        (distributions.normal_upper_tail(one * 1.959963985), 0.025),
        (distributions.normal_upper_tail(-one), 0.841344746),
        (distributions.student_two_sided_tail(one * 2.228138852, one * 10), 0.05),
        (distributions.student_critical_value(0.95, one), 12.70620474),
        (distributions.student_critical_value(0.999, one), 636.6192488),
        (distributions.student_critical_value(0.95, one * 30), 2.042272456),
        (distributions.student_critical_value(0.95, one * 1e8), 1.959964),
        (distributions.binomial_two_sided_tail(F.lit(2), F.lit(8)), 112 / 1024),
        (distributions.binomial_two_sided_tail(F.lit(0), F.lit(1)), 1),
        (
            distributions.binomial_two_sided_tail(
                F.lit(10**9 + 43_827), F.lit(10**9 - 43_827)
            ),
            0.0499985,
        ),
    ]
    actual = spark.range(1).select([column for column, _ in cases]).first()
    assert list(actual) == pytest.approx([expected for _, expected in cases], rel=1e-5)
