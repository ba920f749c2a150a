"""Tests for cancellation matching and the cleaning rules."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.errors import SettingsError
from tallyhouse.operators.retail import cancellations
from tallyhouse.operators.retail.lines import normalize_lines
from tallyhouse.operators.retail.settings import Period, ShopSettings
from tallyhouse.plans.assortment.queries import abc_classes
from tallyhouse.plans.plain_sql import build_statement
from tallyhouse.plans.sales import queries
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.helpers import make_invoice_line as line


def match(spark, lines):
    matchable_df = cancellations.filter_matchable_lines(
        normalize_lines(make_df(spark, "invoice_lines", lines))
    )
    return cancellations.flatten_matches(
        cancellations.match_cancellations(matchable_df)
    )


def match_with_stacks(lines):
    """Match cancellations to purchases in LIFO order, as a sequential reference implementation."""
    stacks, matches = defaultdict(list), []
    distinct_lines = {
        (row["invoice_date"], row["invoice"], row["customer_id"]) for row in lines
    }
    for invoice_ts, invoice, customer in sorted(distinct_lines):
        stack = stacks[customer]
        if invoice.startswith("C"):
            ambiguity = (len(stack), len({(ts.year, ts.month) for _, ts in stack}) > 1)
            matches.append(
                (
                    customer,
                    invoice,
                    invoice_ts,
                    *(stack.pop() if stack else (None, None)),
                    *ambiguity,
                )
            )
        else:
            stack.append((invoice, invoice_ts))
    return matches


def test_cancellation_matches_latest_open_purchase(either_spark):
    lines = [
        line(1, at="2011-01-31"),
        line(2, at="2011-02-01"),
        line("C3", quantity=-1, at="2011-02-01"),
        line("C4", quantity=-1, at="2011-02-02"),
        line("C5", quantity=-1, at="2011-02-03"),
        line(6, at="2011-02-04"),
    ]
    columns = ("cancel_invoice", "purchase_invoice", "open_purchases", "spans_months")
    assert collect_sorted_tuples(match(either_spark, lines + lines), *columns) == [
        ("C3", "2", 2, True),
        ("C4", "1", 1, False),
        ("C5", None, 0, False),
    ]


def test_match_requires_exact_reversal_by_known_customer(spark):
    cancel_kwargs = {"at": "2011-04-01", "quantity": -2, "code": "10001a"}
    lines = [
        line(1, "10001A", 2),
        line(2, "10001A", 2, customer=None),
        line("C1", **cancel_kwargs | {"quantity": -1}),
        line("C2", **cancel_kwargs | {"quantity": 2}),
        line("C3", **cancel_kwargs, price=1.01),
        line("C4", **cancel_kwargs, customer=2),
        line("C5", **cancel_kwargs, customer=None),
        line("C6", **cancel_kwargs),
    ]
    actual = dict(
        collect_sorted_tuples(match(spark, lines), "cancel_invoice", "purchase_invoice")
    )
    assert actual == {"C1": None, "C2": None, "C3": None, "C4": None, "C6": "1"}


@pytest.mark.parametrize("cancel_share, days", [(0.5, 200), (0.3, 70), (0.6, 1)])
def test_matching_on_skewed_key_equals_lifo_reference(either_spark, cancel_share, days):
    rng = random.Random(days)
    lines = []
    for _ in range(1500):
        prefix, quantity = ("C", -1) if rng.random() < cancel_share else ("", 1)
        invoice_ts = datetime(2011, 1, 1) + timedelta(days=rng.randrange(days))
        customer = rng.choice([5, 5, 5, rng.randrange(30)])
        lines.append(
            line(
                f"{prefix}{rng.randrange(400)}",
                quantity=quantity,
                at=invoice_ts,
                customer=customer,
            )
        )
    matches_df = match(either_spark, lines).drop("stock_code", "quantity", "price")
    assert_same_rows(matches_df.collect(), match_with_stacks(lines))


def test_removed_line_is_counted_under_first_failed_rule(spark, tmp_path):
    lines = [
        *[line(1, "10001a", price=0.0), line(1, "10001A", price=0.0)],
        line("A2", price=-1.0),
        line(3, quantity=0),
        *[line(4, "POST"), line(4, "10001\n")],
        *[line(5, "10005"), line("C5", "10005", -1, at="2011-11-30 23:59:59")],
        *[line(6, "10006"), line("C6", "10006", -1, at="2011-12-01")],
        *[line(7, "10007", at="2011-12-02"), line("C7", "10007", -1, at="2012-03-01")],
        line(900001, "20417"),
        line(8, customer=None),
        line(9, at="2009-11-30 23:59:59"),
    ]
    output_dir = tmp_path / "out"
    sales_df = queries.clean_sales(
        spark, write_tables(tmp_path, invoice_lines=lines), output_dir=str(output_dir)
    )
    assert collect_sorted_tuples(sales_df, "period", "invoice") == [
        ("main", "6"),
        ("main", "8"),
    ]

    report_df = spark.read.parquet(f"{output_dir}/reports/removed_rows").filter(
        "period = 'main'"
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            report_df, "step", "rule_name", "rows_removed", "rows_left"
        )
    ] == [
        ("input", 0, 11),
        ("duplicate", 1, 10),
        ("not_a_sale", 2, 8),
        ("quantity", 1, 7),
        ("price", 1, 6),
        ("not_a_product", 2, 4),
        ("cancelled", 1, 3),
        ("excluded", 1, 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/reports/returns"), "invoice"
    ) == [("C5",), ("C6",), ("C7",)]


def test_periods_decision_date_and_exclusions_are_configurable(spark, tmp_path):
    settings = ShopSettings(
        previous=Period.parse("2023-01:2023-03"),
        main=Period.parse("2024-01:2024-03"),
        holdout=Period.parse("2024-04"),
        decision_date=date(2024, 4, 10),
        exclusions=(("3", "10001"),),
    )
    lines = [
        line(1, at="2023-03-31", quantity=3),
        line(2, at="2023-04-01", quantity=3),
        line(3, at="2024-01-01", quantity=3),
        *[line(4, at="2024-02-01"), line("C4", quantity=-1, at="2024-04-09")],
        line(5, at="2024-04-30"),
    ]
    sales_df = queries.clean_sales(
        spark, write_tables(tmp_path, invoice_lines=lines), settings
    )
    assert collect_sorted_tuples(sales_df, "period", "invoice") == [
        ("holdout", "5"),
        ("previous", "1"),
    ]


@pytest.mark.parametrize(
    "exclusions, left", [((), 4), ((("1", "10001a"), ("2", "10002")), 2)]
)
def test_exclusion_matches_on_both_invoice_and_stock_code(
    spark, tmp_path, exclusions, left
):
    lines = [line(invoice, code) for invoice in (1, 2) for code in ("10001A", "10002")]
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    assert (
        queries.clean_sales(
            spark, data_dir, ShopSettings(exclusions=exclusions)
        ).count()
        == left
    )


def test_rejects_unequal_or_overlapping_periods():
    with pytest.raises(ValueError, match="equally long"):
        ShopSettings(main=Period.parse("2010-12:2011-05"))
    with pytest.raises(ValueError, match="follow each other"):
        ShopSettings(holdout=Period.parse("2011-11"))


def test_canonical_name_is_selected_before_stripping_whitespace(spark, tmp_path):
    names = ["b ", "b ", "a", "a\t", "c", "c", None, None, None]
    lines = [line(invoice, description=name) for invoice, name in enumerate(names)]
    lines.append(line(99, "10002", description=None))
    actual = index_by_key(
        queries.apply_canonical_names(
            spark, write_tables(tmp_path, invoice_lines=lines)
        ),
        "stock_code",
    )
    assert actual["10001"][1:] == ("b", 9, 9)
    assert actual["10002"][1:] == (None, 1, 0)


def test_approx_order_quantiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    _, monthly_values = run_sql(
        data_dir,
        f"""SELECT sale_month, list(value ORDER BY value)
            FROM (SELECT sale_month, round(sum(revenue), 2) AS value
                  FROM ({build_statement("clean_sales")}) GROUP BY sale_month, invoice)
            GROUP BY ROLLUP (sale_month)""",
    )
    actual = index_by_key(
        queries.approx_order_value_quantiles(spark, data_dir), "sale_month"
    )
    assert len(actual) == len(monthly_values)
    for month, values in monthly_values:
        row, count = actual[month], len(values)
        assert (row.orders, row.mean_value) == (
            count,
            pytest.approx(sum(values) / count),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            allowed_values = values[
                max(int((quantile - 0.001) * count) - 1, 0) : int(
                    (quantile + 0.001) * count
                )
                + 1
            ]
            assert allowed_values[0] <= estimate <= allowed_values[-1]


def test_custom_product_pattern_and_rules_are_applied_and_reported_in_waterfall(
    spark, tmp_path
):
    lines = [
        line(1, "gift_5", 100),
        *[line(2, "POST"), line("C3", "POST", -1), line(4, "POSTAGE")],
        line(5, quantity=101, description=""),
        line(6, description=None),
        *[line(7, description=" ")] * 20_002,
    ]
    flagged_df = queries.clean_with_rules(
        spark, write_tables(tmp_path, invoice_lines=lines), output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(
        flagged_df.groupBy("invoice", "removed_by").count()
    ) == [
        ("1", None, 1),
        ("2", "cancelled", 1),
        ("4", "not_a_product", 1),
        ("5", "bulk", 1),
        ("6", "unnamed", 1),
        ("7", "duplicate", 20_001),
        ("7", None, 1),
        ("C3", "not_a_sale", 1),
    ]
    custom_steps_df = spark.read.parquet(f"{tmp_path}/reports/removed_rows").filter(
        "period = 'main' AND step > 7"
    )
    assert collect_sorted_tuples(
        custom_steps_df, "step", "rule_name", "rows_removed", "rows_left"
    ) == [(8, "bulk", 1, 3), (9, "unnamed", 1, 2)]

    saved_paths = {"clean_sales": f"{tmp_path}/reports/clean_sales"}
    classes_df = abc_classes(spark, saved_paths, queries.CUSTOM_RULE_SETTINGS)
    assert collect_sorted_tuples(classes_df, "stock_code", "revenue") == [
        ("10001", 1.0),
        ("GIFT_5", 100.0),
    ]
    with pytest.raises(SettingsError, match="product_pattern.*added_rules"):
        abc_classes(spark, saved_paths)


def test_custom_rule_cannot_override_builtin_rule(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=[line(1)])
    with pytest.raises(SettingsError, match="price"):
        queries.cleaning_waterfall(
            spark, data_dir, ShopSettings(added_rules=(("price", "true"),))
        )
