"""Tests for marketplace business rules on small handwritten datasets."""

import json
from datetime import date

from tallyhouse.plans.marketplace import queries
from tests.helpers import index_by_key, collect_sorted_tuples, write_tables

PRODUCTS = [("p1", "Kite", "toys", 9.0)]


def make_user(user_id, registration_date="2024-01-01", arm=None, **params):
    return user_id, registration_date, json.dumps(params), arm


def orders(*rows):
    return [
        (order_id, buyer_id, "p1", ordered_at, 1, amount)
        for order_id, (buyer_id, ordered_at, amount) in enumerate(rows)
    ]


def test_flattening_returns_one_row_per_event(either_spark, tmp_path):
    # The truncated JSON is synthetic test data.
    events = [
        *[(1, 1, "2024-02-01", "product_view", '{"product_id": "p1"}')] * 2,
        (2, 99, "2024-02-01", "page_view", '{"product_id": "p1", "page": "cu'),
        (3, None, "2024-02-01", None, '{"product_id": "P1"}'),
    ]
    users = [make_user(1, "31.01.2024", channel="search")]
    data_dir = write_tables(
        tmp_path, market_events=events, market_users=users, market_products=PRODUCTS
    )
    flat_events_df = queries.market_flat_events(either_spark, data_dir)
    assert collect_sorted_tuples(
        flat_events_df, "event_id", "product_id", "category", "channel", "registered"
    ) == [
        (1, "p1", "toys", "search", date(2024, 1, 31)),
        (2, None, None, None, None),
        (3, "P1", None, None, None),
    ]


def test_checkout_conversion_change_requires_consecutive_months(spark, tmp_path):
    steps = [("01", "start"), ("01", "complete"), ("02", "start"), ("04", "start")]
    events = [
        (n, 1, f"2024-{month}-15", f"checkout_{step}")
        for n, (month, step) in enumerate(steps)
    ]
    data_dir = write_tables(tmp_path, market_events=events, market_products=PRODUCTS)
    monthly_rows = collect_sorted_tuples(
        queries.market_checkout_conversion(spark, data_dir),
        "report_month",
        "conversion",
        "change",
    )
    assert [row[1:] for row in monthly_rows] == [(1.0, None), (0.0, -1.0), (0.0, None)]


def test_payback_includes_pre_registration_orders_and_months_without_orders(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        market_users=[make_user(1, "2024/02/10"), make_user(2, "2024-02-30")],
        market_orders=orders(
            (1, "2024-01-05", 0.1), (1, "2024-04-01", 0.7), (2, "2024-03-01", 50.0)
        ),
        market_costs=[("2024-02-01", "search", 0.4)] * 2,
    )
    payback_df = queries.market_cohort_payback(spark, data_dir)
    assert collect_sorted_tuples(payback_df, "life_month", "cum_revenue") == [
        (0, 0.1),
        (1, 0.1),
        (2, 0.8),
    ]
    assert set(collect_sorted_tuples(payback_df, "payback_month")) == {(2,)}


def test_bonus_experiment_uses_fully_observed_21_day_window(spark, tmp_path):
    registration_dates = {1: "2024-01-01", 2: "2024-01-01", 3: "2024-01-02"}
    users = [
        make_user(user_id, day, "test", channel="short_video")
        for user_id, day in registration_dates.items()
    ]
    order_rows = orders(
        (1, "2024-01-01", 1.0), (1, "2024-01-21 23:59", 3.0), (2, "2024-01-22", 50.0)
    )
    data_dir = write_tables(tmp_path, market_users=users, market_orders=order_rows)
    metrics = index_by_key(queries.market_bonus_experiment(spark, data_dir), "metric")
    actual = {name: (row.test_n, row.test_value) for name, row in metrics.items()}
    assert actual == {
        "conversion": (2, 0.5),
        "arpu": (2, 2.0),
        "arppu": (1, 4.0),
        "aov": (2, 2.0),
    }
