"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyhouse.plans.catalog import get_table_queries
from tests.helpers import get_executed_plan


@pytest.fixture(scope="module")
def plan(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return lambda name: get_executed_plan(
        get_table_queries()[name](session, f"{data_root}/sf0.001")
    )


def extract_scan_details(plan_text, field_name):
    return re.findall(
        rf"{field_name}: (.*?)(?:, ReadSchema|$)", plan_text, re.MULTILINE
    )


@pytest.mark.parametrize(
    "name",
    [
        "mart_content_top",
        "match_cancellations",
        "abc_classes",
        "duplicate_sensitivity",
        "new_user_trend",
        "experiment_daily_trend",
        "monthly_stickiness",
        "payback_alerts",
        "market_segment_tests",
        "market_cohort_payback",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search("Python|Cartesian|NestedLoop", plan(name))


def test_date_filter_is_pushed_down_to_sales_scan_but_not_matching_scan(plan):
    date_filters = [
        filters
        for filters in extract_scan_details(plan("xyz_classes"), "PushedFilters")
        if "invoice_date" in filters
    ]
    assert len(date_filters) == 1
    assert "GreaterThanOrEqual(invoice_date,2010-12-01" in date_filters[0]
    assert "LessThan(invoice_date,2011-12-01" in date_filters[0]


def test_unused_columns_are_pruned(plan):
    assert extract_scan_details(plan("daily_active_users"), "ReadSchema") == [
        "struct<user_id:bigint,session_start:timestamp_ntz>"
    ]
    assert "_params" not in plan("market_monthly_kpis")


def test_user_json_is_parsed_once(plan):
    assert plan("market_segment_kpis").count("from_json") == 1


def test_title_names_are_excluded_from_aggregation(plan):
    aggregations = [
        line for line in plan("mart_content_top").splitlines() if "Aggregate" in line
    ]
    assert aggregations and not any(
        "main_content_name" in line for line in aggregations
    )
