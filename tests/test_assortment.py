"""Tests for ABC/XYZ classification, market basket analysis, recommendations and exports."""

import csv
import random
from collections import Counter, defaultdict
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.operators.retail import baskets, classes, cleaning, decision, demand
from tallyhouse.operators.retail.settings import ShopSettings
from tallyhouse.plans.assortment import queries, review
from tallyhouse.plans.assortment.study import AssortmentAnalysis
from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples, write_tables
from tests.helpers import make_invoice_line as line

SETTINGS = ShopSettings()
SALES_SCHEMA = {"invoice": "string", "stock_code": "string", "customer_id": "bigint"}
ITEMS_SCHEMA = {"stock_code": "string", "abc": "string", "orders": "bigint"}
PAIR_COLUMNS = [
    "c_item",
    "a_item",
    "joint_orders",
    "customers",
    "anonymous_orders",
    "confidence",
    "lift",
]


def make_small_shop():
    """Build invoice lines with one item per recommendation, plus one just above the buyer threshold."""
    lines = [
        line(100 + n, "10001", 10, str(month), 50.0, n)
        for n, month in enumerate(SETTINGS.main.months)
    ]
    lines += [
        line(200, "10002", 1, "2011-05-31", 1500.0),
        line(201, "10003", 1, "2011-06-01", 1000.0),
    ]
    lines.append(line(202, "10004", 1, "2011-05-31", 0.5, description=' Ю, "x"\t'))
    for i in range(6):
        lines += [
            line(f"{year}{i}", "10005", 1, f"{year}-12-20") for year in (2009, 2010)
        ]
        day = "2011-01-05" if i else "2011-07-05"
        lines += [
            line(300 + i, code, 1, day, customer=i) for code in ("10006", "10001")
        ]
    for code, anonymous_orders in (("10007", 2), ("10008", 3)):
        customers = [*range(8), *[None] * anonymous_orders, 0, 0][:12]
        for i, customer in enumerate(customers):
            day = "2011-01-05" if i else "2011-07-05"
            lines.append(line(f"{code}{i}", code, 1, day, customer=customer))
    return lines


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"), invoice_lines=make_small_shop()
    )


def read_export(export_dir):
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_abc_upper_bounds_are_inclusive(either_spark):
    cases = {
        "exact hits": ([80, 15, 5], "ABC"),
        "no A": ([90, 10], "BC"),
        "ties": ([1] * 20, "A" * 16 + "BBBC"),
        "negative item": ([70, 40, -10], "ACC"),
        "negative total": ([-10, -20, -70], "AAC"),
        "zero total": ([5, -5], [None, None]),
    }
    rows = [
        (case, f"{i:02}", cents)
        for case, (amounts, _) in cases.items()
        for i, cents in enumerate(amounts)
    ]
    items_df = make_df(
        either_spark,
        {"period": "string", "stock_code": "string", "cents": "bigint"},
        rows,
    )
    actual = collect_sorted_tuples(
        classes.classify_abc(items_df, SETTINGS), "period", "stock_code", "abc"
    )
    for case, (_, expected_classes) in cases.items():
        assert [abc for period, _, abc in actual if period == case] == list(
            expected_classes
        ), case


@pytest.mark.parametrize("scale", [1, 7, 3 * 10**12])
def test_xyz_bounds_are_exact_at_any_scale(spark, scale):
    series = [[1, 3] * 6, [2, 0] * 6, [1] + [0] * 11]
    scaled = [[units * scale for units in monthly_units] for monthly_units in series]
    scaled.append([scaled[1][0] + 1, *scaled[1][1:]])
    lines = [
        line(1, f"1000{i}", units, str(month))
        for i, monthly_units in enumerate(scaled)
        for month, units in zip(SETTINGS.main.months, monthly_units)
        if units
    ]
    sales_df = cleaning.assign_periods(make_df(spark, "invoice_lines", lines), SETTINGS)
    actual = collect_sorted_tuples(
        demand.classify_xyz(demand.aggregate_item_demand(sales_df), SETTINGS),
        "stock_code",
        "xyz",
        "cv",
    )
    assert [xyz for _, xyz, _ in actual] == ["X", "Y", "Z", "Z"]
    assert [cv for *_, cv in actual[:3]] == pytest.approx([0.5, 1, 11**0.5])


def test_new_item_is_classified_from_launch_given_three_months_of_history(spark):
    months_by_item = {
        "10001": ["2011-09", "2011-10", "2011-11"],
        "10002": ["2011-08", "2011-09"],
        "10003": ["2011-10"],
    }
    months_by_item["10004"] = ["2010-11", "2011-09", "2011-10", "2011-11"]
    lines = [
        line(1, code, 5, f"{month}-15")
        for code, months in months_by_item.items()
        for month in months
    ]
    sales_df = cleaning.assign_periods(make_df(spark, "invoice_lines", lines), SETTINGS)
    classified_df = demand.with_xyz_since_launch(
        demand.aggregate_item_demand(sales_df), SETTINGS
    )
    assert collect_sorted_tuples(
        classified_df, "stock_code", "launch_cv", "launch_xyz"
    ) == [
        ("10001", 0.0, "X"),
        ("10002", 1.0, "Y"),
        ("10003", None, None),
        ("10004", None, None),
    ]


def test_decision_produces_every_recommendation(either_spark, shop):
    decisions_df = queries.assortment_decision(either_spark, shop)
    assert dict(
        collect_sorted_tuples(decisions_df, "stock_code", "recommendation")
    ) == {
        "10001": "keep",
        "10002": "check_stock",
        "10003": "watch_new",
        "10004": "check_status",
        "10005": "keep_seasonal",
        "10006": "manual_review",
        "10007": "delist",
        "10008": "keep",
    }


def test_abc_xyz_matrix_counts_zero_customers_when_all_orders_are_anonymous(
    spark, tmp_path
):
    matrix_df = queries.abc_xyz_matrix(
        spark, write_tables(tmp_path, invoice_lines=[line(1, customer=None)])
    )
    assert collect_sorted_tuples(matrix_df, "abc", "xyz", "orders", "customers") == [
        (abc, xyz, 1, 0) for abc in ("C", "all") for xyz in ("Z", "all")
    ]


def test_thresholds_are_configurable(spark, shop):
    settings = replace(SETTINGS, weak_max_buyers=None, min_joint_orders=7)
    delisted_df = queries.assortment_decision(spark, shop, settings).filter(
        "recommendation = 'delist'"
    )
    assert collect_sorted_tuples(delisted_df, "stock_code") == [
        ("10006",),
        ("10007",),
        ("10008",),
    ]


def test_check_decision_raises_on_missing_or_ungrouped_item(spark, shop):
    analysis = AssortmentAnalysis(spark, shop, SETTINGS)
    with pytest.raises(DataCheckError, match="one_row_per_item.*revenue_conserved"):
        analysis.check_decision(analysis.items.filter("stock_code <> '10004'"))
    with pytest.raises(DataCheckError, match="one_row_per_item"):
        analysis.check_decision(analysis.items.replace("CZ", None, "item_group"))


def test_review_list_is_sorted_and_overwrites_previous_export(
    large_spark, shop, tmp_path
):
    (tmp_path / "review_list").mkdir()
    (tmp_path / "review_list" / "earlier.csv").write_text(
        "stock_code,item_name\n1,old\n"
    )
    queries.review_list_export(large_spark, shop, output_dir=str(tmp_path))
    exported_rows = [
        (row["stock_code"], row["item_name"])
        for row in read_export(tmp_path / "review_list")
    ]
    assert exported_rows == [("10004", 'Ю, "x"'), ("10007", "MUG")]


def test_item_mart_is_rounded_only_in_exported_file(spark, shop, tmp_path):
    mart_df = queries.item_mart_export(spark, shop, output_dir=str(tmp_path))
    exported_rows = read_export(tmp_path / "item_mart")
    assert [row["revenue_rank"] for row in exported_rows] == list("12345678")
    assert (exported_rows[1]["cv"], exported_rows[1]["cum_revenue_percent"]) == (
        "3.317",
        "87.87",
    )
    assert mart_df.filter("revenue_rank = 2").first().cv == pytest.approx(11**0.5)


def test_assortment_review_deduplicates_once_and_writes_all_outputs(
    spark, shop, tmp_path
):
    with mock.patch.object(
        cleaning, "distinct_lines", wraps=cleaning.distinct_lines
    ) as distinct_lines_spy:
        impact_df = review.assortment_review(spark, shop, str(tmp_path))
    assert distinct_lines_spy.call_count == 1
    counts = dict(collect_sorted_tuples(impact_df, "recommendation", "item_count"))
    assert counts == dict.fromkeys(decision.RECOMMENDATIONS, 1) | {
        "keep": 2,
        "both_lists": 2,
    }
    assert [
        len(read_export(tmp_path / name)) for name in ("review_list", "item_mart")
    ] == [2, 8]
    monthly_rows = [
        row
        for row in read_export(tmp_path / "item_month_mart")
        if row["period"] == "main"
    ]
    kpis = spark.read.parquet(f"{tmp_path}/reports/shop_kpis").first()
    assert sum(float(row["revenue"]) for row in monthly_rows) == pytest.approx(
        kpis.revenue
    )


def generate_random_orders(rng):
    """Generate sales rows for many small orders and a few that contain most of the assortment."""
    codes = [f"{abc}{i}" for abc, count in zip("ABC", (9, 2, 25)) for i in range(count)]
    weights = [12 if code in ("A0", "A1") else 1 for code in codes]
    sizes = [rng.randint(1, 7) for _ in range(150)] + [25, 25, 40, 40, 40, 200, 200]
    return [
        (str(invoice), code, rng.choice([None, 1, 2, 3, 4]))
        for invoice, size in enumerate(sizes)
        for code in rng.choices(codes, weights, k=size)
    ]


def find_pairs_brute_force(sales):
    buyers = defaultdict(lambda: defaultdict(set))
    for invoice, code, customer in sales:
        buyers[code][invoice] |= {customer} - {None}
    order_count = len({invoice for invoice, _, _ in sales})
    pairs = []
    for c_item, a_item in (
        (c, a) for c in buyers for a in buyers if c[0] + a[0] == "CA"
    ):
        joint_invoices = buyers[c_item].keys() & buyers[a_item].keys()
        customer_ids = [
            min(buyers[c_item][invoice])
            for invoice in joint_invoices
            if buyers[c_item][invoice]
        ]
        confidence = len(joint_invoices) / len(buyers[c_item])
        lift = confidence * order_count / len(buyers[a_item])
        if joint_invoices:
            counts = (
                len(joint_invoices),
                len(set(customer_ids)),
                len(joint_invoices) - len(customer_ids),
            )
            pairs.append((c_item, a_item, *counts, confidence, lift))
    return pairs


@pytest.mark.parametrize("tile", [1, 4, baskets.TILE_SIZE])
def test_item_pairs_match_brute_force_for_any_tile_size(either_spark, tile):
    sales = generate_random_orders(random.Random(5))
    order_counts = Counter(code for _, code in {row[:2] for row in sales})
    sales_df = make_df(either_spark, SALES_SCHEMA, sales)
    items_df = make_df(
        either_spark,
        ITEMS_SCHEMA,
        [(code, code[0], count) for code, count in order_counts.items()],
    )

    def collect_pair_metrics(pairs_df):
        return collect_sorted_tuples(
            baskets.with_lift(pairs_df, sales_df), *PAIR_COLUMNS
        )

    expected = find_pairs_brute_force(sales)
    assert_same_rows(
        collect_pair_metrics(baskets.Baskets(sales_df, items_df, tile).pairs()),
        expected,
    )

    expected_stable = [
        row
        for row in expected
        if row[2] >= 5 and row[5] >= 0.5 and row[3] + row[4] >= 3
    ]
    assert 10 < len(expected_stable) < len(expected)
    assert_same_rows(
        collect_pair_metrics(baskets.stable_pairs(sales_df, items_df, SETTINGS, tile)),
        expected_stable,
    )

    filtered_pairs_df = baskets.stable_pairs(
        sales_df, items_df, SETTINGS, tile, among=F.col("stock_code") < "C13"
    )
    assert_same_rows(
        collect_pair_metrics(filtered_pairs_df),
        [row for row in expected_stable if row[0] < "C13"],
    )


def test_attachment_counts_c_purchases_made_with_any_a_item(spark):
    sales = [
        ("1", "C1", 1),
        ("1", "C1", 1),
        ("1", "C2", 1),
        ("1", "A1", 1),
        ("2", "C1", 1),
        ("3", "A1", 1),
    ]
    items_df = make_df(
        spark, ITEMS_SCHEMA, [("A1", "A", 2), ("C1", "C", 2), ("C2", "C", 1)]
    )
    assert collect_sorted_tuples(
        baskets.Baskets(make_df(spark, SALES_SCHEMA, sales), items_df).attachment()
    ) == [(3, 2, 2 / 3)]
