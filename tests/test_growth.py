"""Tests for attribution, cohorts, payback, budget reallocation and the revenue forecast."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.growth import budget
from tallyhouse.operators.growth.cohorts import CohortSettings
from tallyhouse.plans.acquisition import queries
from tallyhouse.plans.plain_sql import build_statement
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_df,
    run_sql,
    collect_sorted_tuples,
    make_visit,
    write_tables,
)

CHANNELS_SCHEMA = {
    "channel": "string",
    "users": "bigint",
    "spend": "double",
    "revenue": "double",
}


def test_spend_is_allocated_to_users_by_acquisition_channel_and_day(
    either_spark, tmp_path
):
    visits = [
        *[
            make_visit(1, "2024-04-01 08:00", None),
            make_visit(1, "2024-04-03", "search"),
        ],
        *[make_visit(2, "2024-04-01", "video"), make_visit(2, "2024-04-01", "search")],
        make_visit(3, "2024-04-02"),
        make_visit(4, "2024-04-03"),
        make_visit(5, "2024-04-01", None),
    ]
    costs = [("2024-04-01", "search", 3.0)] * 2
    costs += [("2024-04-02", "search", None), ("2024-04-01", "radio", 9.0)]
    data_dir = write_tables(tmp_path, app_visits=visits, ad_costs=costs)
    profiles_df = queries.user_profiles(
        either_spark, data_dir, output_dir=f"{data_dir}/out"
    )
    assert collect_sorted_tuples(profiles_df, "user_id", "first_channel", "cac") == [
        (1, "search", 3.0),
        (2, "search", 3.0),
        (3, "search", 0.0),
        (4, "search", None),
        (5, None, None),
    ]
    unmatched_df = either_spark.read.parquet(
        f"{data_dir}/out/reports/unmatched_channels"
    )
    assert collect_sorted_tuples(unmatched_df, "channel") == [
        ("radio",),
        ("video",),
        (None,),
    ]


def test_retention_and_horizon_bounds(spark, tmp_path):
    timestamps = [
        "2024-04-15 11:59",
        "2024-04-15 12:00",
        "2024-04-29 11:59",
        "2024-04-29 12:00",
    ]
    visits = [
        make_visit(user, ts)
        for user, return_ts in enumerate(timestamps)
        for ts in ("2024-04-01 12:00", return_ts)
    ]
    orders = [(user, ts, None) for user, ts in enumerate(timestamps)]
    data_dir = write_tables(tmp_path, app_visits=visits, app_orders=orders)
    default_df = queries.cohort_retention_conversion(spark, data_dir)
    assert collect_sorted_tuples(default_df, "retention", "conversion") == [(0.5, 0.75)]
    settings = CohortSettings(horizon_days=14, retention_days=(1, 13))
    short_horizon_df = queries.cohort_retention_conversion(spark, data_dir, settings)
    assert collect_sorted_tuples(short_horizon_df, "retained", "buyers") == [(1, 1)]


def test_exact_break_even_counts_as_payback(spark, tmp_path):
    visits = [make_visit(user, "2024-04-01") for user in range(7)]
    visits += [
        make_visit(7, "2024-04-01", "video"),
        make_visit(7, "2024-05-20", "video"),
    ]
    orders = [
        (0, "2024-04-02", 0.1),
        (1, "2024-04-09", 0.7),
        (1, "2024-04-16", -0.7),
        (7, "2024-05-20", 1.0),
    ]
    costs = [("2024-04-01", "search", 0.8), ("2024-04-01", "video", 1.0)]
    data_dir = write_tables(
        tmp_path, app_visits=visits, app_orders=orders, ad_costs=costs
    )
    alerts_df = queries.payback_alerts(spark, data_dir)
    assert collect_sorted_tuples(alerts_df, "channel", "payback_week", "alert") == [
        ("search", 1, False),
        ("video", 7, True),
    ]


def test_reallocation_preserves_total_budget_and_favours_higher_roi_channels(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    allocation = sorted(
        queries.budget_reallocation(spark, data_dir).collect(), key=lambda row: row.roi
    )
    _, expected = run_sql(
        data_dir,
        f"""SELECT channel, sum(costs),
                   (SELECT coalesce(sum(paid), 0)::DOUBLE FROM ({build_statement("mature_users")}) mature
                    WHERE mature.channel = ad_costs.channel)
            FROM ad_costs WHERE dt <= '2024-10-31' GROUP BY channel""",
    )
    assert_same_rows(
        [(row.channel, row.spend, row.revenue) for row in allocation], expected
    )
    spend_ratios = [row.proposed_spend / row.spend for row in allocation]
    assert spend_ratios == sorted(spend_ratios) and spend_ratios[0] >= 0.5
    assert sum(row.proposed_spend for row in allocation) == pytest.approx(
        sum(row.spend for row in allocation)
    )
    assert (allocation[0].action, allocation[-1].action) == ("cut", "grow")
    assert allocation[0].expected_overall_roi > allocation[0].overall_roi


def test_unconstrained_reallocation_maximizes_revenue(spark):
    channels_df = make_df(
        spark, CHANNELS_SCHEMA, [("a", 1, 30.0, 60.0), ("b", 1, 70.0, 50.0)]
    )
    spend_grid = np.linspace(0, 100, 100_001)
    revenues = 60 * (spend_grid / 30) ** 0.6 + 50 * ((100 - spend_grid) / 70) ** 0.6
    allocation = index_by_key(
        budget.reallocate_budget(channels_df, movable=1, elasticity=0.6), "channel"
    )
    assert allocation["a"].proposed_spend == pytest.approx(
        spend_grid[revenues.argmax()], abs=0.01
    )
    assert allocation["a"].expected_overall_roi == pytest.approx(
        revenues.max() / 100 - 1
    )


def test_budget_is_unchanged_without_positive_revenue(spark):
    channels_df = make_df(
        spark, CHANNELS_SCHEMA, [("a", 0, 30.0, 0.0), ("b", 1, 70.0, -5.0)]
    )
    allocation_df = budget.reallocate_budget(channels_df)
    assert collect_sorted_tuples(allocation_df, "action", "proposed_spend") == [
        ("hold", 30),
        ("hold", 70),
    ]


def test_forecast_beats_both_baselines_on_holdout(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    users = queries.user_ltv_forecast(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    _, expected = run_sql(
        data_dir,
        f"""SELECT user_id, CASE WHEN first_ts < '2024-09-01' THEN 'train'
                                 WHEN first_ts < '2024-11-01' THEN 'holdout' ELSE 'young' END,
                   coalesce(sum(revenue) FILTER (lifetime < 7), 0),
                   coalesce(sum(revenue) FILTER (lifetime < 28), 0)
            FROM ({build_statement("activity_lifetimes")}) WHERE first_ts IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows([user[:4] for user in users], expected)

    first_week_revenue, actual, predicted = np.array(
        [user[2:] for user in users if user.split == "holdout"]
    ).T
    training_mean = np.mean(
        [user.revenue_28 for user in users if user.split == "train"]
    )
    mse_values = [
        np.mean((forecast - actual) ** 2)
        for forecast in (predicted, training_mean, first_week_revenue)
    ]
    assert mse_values[0] < min(mse_values[1:])
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert spark.read.parquet(f"{tmp_path}/reports/holdout_errors").first()[
        1:4
    ] == pytest.approx(mse_values)


def test_holdout_activity_after_first_week_does_not_leak_into_predictions(
    spark, data_root, tmp_path
):
    visits, orders = (
        pq.read_table(f"{data_root}/sf0.001/app_{name}.parquet").to_pylist()
        for name in ("visits", "orders")
    )
    visits.append(make_visit(1, "2024-09-01", None))

    def run_forecast(scenario, extra_visits, extra_orders):
        tables = {
            "app_visits": visits + extra_visits,
            "app_orders": orders + extra_orders,
        }
        data_dir = write_tables(tmp_path / scenario, **tables)
        return collect_sorted_tuples(
            queries.user_ltv_forecast(spark, data_dir), "user_id", "predicted_28"
        )

    actual = run_forecast(
        "later",
        [make_visit(1, "2024-09-08", visits[0]["channel"])],
        [(1, "2024-09-08", 500.0)],
    )
    assert actual == run_forecast("base", [], [])


def test_revenue_outlier_does_not_inflate_forecast_for_other_users(spark, tmp_path):
    visits = [make_visit(user, "2024-08-01") for user in range(1000)] + [
        make_visit(1000, "2024-10-01")
    ]
    orders = [(user, "2024-08-20", 10.0) for user in range(1000)] + [
        (0, "2024-08-21", 5e7)
    ]
    data_dir = write_tables(tmp_path, app_visits=visits, app_orders=orders)
    new_user = (
        queries.user_ltv_forecast(spark, data_dir).filter("user_id = 1000").first()
    )
    assert new_user.predicted_28 == pytest.approx(10, rel=0.15)


@pytest.mark.parametrize("first_visit", ["2024-08-01", "2024-10-01"])
def test_forecast_falls_back_to_first_week_revenue_without_training_signal(
    spark, tmp_path, first_visit
):
    data_dir = write_tables(
        tmp_path,
        app_visits=[make_visit(1, first_visit)],
        app_orders=[(1, first_visit, 2.5)],
    )
    assert collect_sorted_tuples(
        queries.user_ltv_forecast(spark, data_dir), "predicted_28"
    ) == [(2.5,)]
