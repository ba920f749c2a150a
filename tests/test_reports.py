"""Tests for the auxiliary reports that jobs write alongside their main output."""

from datetime import date

import pytest

from tallyhouse.plans.catalog import get_table_queries
from tallyhouse.plans.quality import audit
from tallyhouse.sources.reports import PREVIEW_ROWS, watch_outcome
from tallyhouse.sources.tables import read_tables
from tests.helpers import make_invoice_line as line
from tests.helpers import make_product_event as event
from tests.helpers import (
    assert_same_rows,
    collect_sorted_tuples,
    make_visit,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Revenues of 80, 15 and 5 give one item per ABC class; a partial return reduces the first to a net of 8.
    invoice_lines = [
        line(1, "10001A", 80, "2011-07-01", customer=7),
        line("C2", "10001A", -72, "2011-07-02", customer=7),
        line(3, "10001B", 15, "2011-08-01", customer=None),
        line(4, "10002", 5, "2011-01-01", customer=8),
    ]
    events = [
        *[event("twice", "registration")] * 2,
        *[event("mixed", "registration", arm=arm) for arm in ("control", "test")],
        event("young", "main_page", "2025-06-20", first="2025-06-19", platform=None),
    ]
    visits = [
        make_visit(1, "2024-05-31"),
        make_visit(1, "2024-06-01"),
        make_visit(2, "2024-06-01"),
    ]
    tables = {
        "invoice_lines": invoice_lines,
        "product_events": events,
        "app_visits": visits,
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def reports_of(spark, folder, tmp_path):
    def run_and_read_reports(job_name):
        get_table_queries()[job_name](spark, folder, output_dir=str(tmp_path))
        return {
            path.name: spark.read.parquet(str(path))
            for path in (tmp_path / "reports").iterdir()
        }

    return run_and_read_reports


def test_reports_share_of_zero_demand_months(reports_of):
    assert collect_sorted_tuples(reports_of("item_month_demand")["zero_cells"]) == [
        (36, 33, 33 / 36)
    ]


def test_reports_xyz_changes_after_deseasonalization(reports_of):
    changes_df = reports_of("xyz_deseasonalized")["xyz_changes"]
    assert changes_df.count() == 16
    nonzero_labels = ("Z", "total")
    assert collect_sorted_tuples(changes_df.filter("item_count > 0")) == [
        (old, new, 3) for old in nonzero_labels for new in nonzero_labels
    ]


def test_reports_abc_changes_and_revenue_net_of_returns(reports_of):
    reports = reports_of("abc_net_of_returns")
    transitions_df = reports["abc_changes"].filter(
        "item_count > 0 AND 'total' NOT IN (abc, net_abc)"
    )
    assert collect_sorted_tuples(transitions_df) == [
        ("A", "B", 1),
        ("B", "A", 1),
        ("C", "C", 1),
    ]
    assert collect_sorted_tuples(reports["net_revenue"]) == [(100.0, 28.0, 0.28)]


def test_reports_dependence_by_class_and_customer(reports_of):
    reports = reports_of("customer_dependence")
    class_rows = collect_sorted_tuples(
        reports["dependence_by_class"],
        "abc",
        "dependent_items",
        "dependent_revenue_percent",
    )
    assert class_rows == [("A", 1, 100.0), ("B", 0, 0.0), ("C", 1, 100.0)]
    assert collect_sorted_tuples(reports["key_customers"]) == [(7, 1, 80.0)]


def test_reports_totals_for_single_items_and_multi_variant_families(reports_of):
    totals_df = reports_of("product_families")["family_totals"]
    assert collect_sorted_tuples(
        totals_df, "kind", "item_count", "revenue", "leaving_items"
    ) == [
        ("several_variants", 2, 95.0, 0),
        ("single_item", 1, 5.0, 1),
    ]


def test_onboarding_funnel_reports_event_audit(reports_of):
    reports = reports_of("onboarding_funnel")
    assert collect_sorted_tuples(reports["repeated_rows"]) == [("product_events", 5, 1)]
    assert collect_sorted_tuples(reports["event_names"]) == [
        ("main_page", 1),
        ("registration", 4),
    ]
    assert collect_sorted_tuples(
        reports["nulls"].filter("column_name = 'platform'"), "null_count"
    ) == [(1,)]


def test_reports_arm_sizes_and_users_in_both_arms(reports_of):
    reports = reports_of("experiment_readout")
    assert collect_sorted_tuples(reports["arm_sizes"]) == [
        ("control", 1, 1),
        ("test", 3, 1),
    ]
    assert collect_sorted_tuples(reports["users_in_both_arms"]) == [("mixed",)]


def test_scorecard_reports_excluded_users_and_window_coverage(reports_of):
    reports = reports_of("experiment_scorecard_7d")
    assert collect_sorted_tuples(reports["users_set_aside"]) == [("mixed", True, False)]
    assert collect_sorted_tuples(reports["window_coverage"]) == [("test", 2, 1, 1)]


def test_daily_active_users_report_is_written_and_logged(reports_of, caplog):
    with caplog.at_level("INFO", "tallyhouse"):
        dau_df = reports_of("launch_dau_effect")["daily_active_users"]
    assert collect_sorted_tuples(dau_df) == [
        (date(2024, 5, 31), 1),
        (date(2024, 6, 1), 2),
    ]
    assert "2024-05-31" in caplog.text


def test_full_reports_are_available_without_output_dir(spark, tmp_path):
    invoice_lines = [line(f"C{n}", quantity=-1) for n in range(2 * PREVIEW_ROWS)]
    with watch_outcome() as outcome:
        get_table_queries()["clean_sales"](
            spark, write_tables(tmp_path, invoice_lines=invoice_lines)
        )
    assert (
        outcome.reports["returns"].count() == len(invoice_lines)
        and outcome.exit_status == 0
    )


def test_single_pass_audit_matches_separate_profiles(spark, data_root):
    tables = read_tables(
        spark, f"{data_root}/sf0.01", "app_visits", "app_orders", "ad_costs"
    )
    with watch_outcome() as outcome:
        get_table_queries()["channel_scorecard"](spark, f"{data_root}/sf0.01")
    unmatched_df = audit.channel_overlap(
        tables["app_visits"], tables["ad_costs"]
    ).filter("presence <> 'both'")
    expected_reports = audit.audit_inputs(tables) | {
        "date_ranges": audit.date_ranges(tables),
        "unmatched_channels": unmatched_df,
    }
    assert outcome.reports.keys() == expected_reports.keys()
    for name, expected_df in expected_reports.items():
        assert_same_rows(outcome.reports[name].collect(), expected_df.collect())


@pytest.mark.parametrize(
    "multiple, expected", [(10.0, (3, 1, 100.0)), (None, (3, 0, None))]
)
def test_forecast_reports_clipped_target_count(spark, tmp_path, multiple, expected):
    orders = [
        (user_id, "2024-04-10", amount)
        for user_id, amount in enumerate([1.0, 1.0, 1000.0])
    ]
    data_dir = write_tables(
        tmp_path,
        app_visits=[make_visit(user_id, "2024-04-01") for user_id in range(3)],
        app_orders=orders,
    )
    with watch_outcome() as outcome:
        get_table_queries()["user_ltv_forecast"](
            spark, data_dir, clip_multiple=multiple
        )
    assert collect_sorted_tuples(outcome.reports["clipped_targets"]) == [expected]
