"""Tests for funnels, significance testing, the bootstrap and the propensity model."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.experiments import bootstrap, funnels, readouts, validity
from tallyhouse.operators.experiments.inference import (
    Metric,
    compare_arms,
    compute_metric_moments,
    with_confidence_interval,
)
from tallyhouse.plans.onboarding import queries
from tests.helpers import index_by_key, make_df, collect_sorted_tuples, write_tables
from tests.helpers import make_product_event as event

UNITS_SCHEMA = {"ab_group": "string", "user_id": "bigint", "cents": "bigint"}


def make_units_df(spark, **arms):
    rows = [
        (arm, user, int(cents))
        for arm, values in arms.items()
        for user, cents in enumerate(values)
    ]
    return make_df(spark, UNITS_SCHEMA, rows)


def run_arm_comparison(spark, is_rate, **arms):
    moments_df = compute_metric_moments(
        make_units_df(spark, **arms), [Metric("metric", "cents", is_rate)]
    )
    return with_confidence_interval(compare_arms(moments_df)).first()


def test_funnel_stages_are_counted_independently(spark):
    stages_df = make_df(
        spark, {"stage_position": "int"}, [(1,), (1,), (2,), (2,), (2,), (4,)]
    )
    assert collect_sorted_tuples(
        funnels.build_funnel(stages_df, "abcd", []).drop("stage")
    ) == [
        (1, 2, 100.0, None),
        (2, 3, 150.0, 150.0),
        (3, 0, 0.0, 0.0),
        (4, 1, 50.0, 0.0),
    ]


def test_rates_use_pooled_z_test_and_unpooled_confidence_interval(spark):
    result = run_arm_comparison(
        spark, True, control=[1] * 30 + [0] * 70, test=[1] * 90 + [0] * 110
    )
    z = 0.15 / math.sqrt(0.4 * 0.6 * (1 / 100 + 1 / 200))
    margin = 1.959963985 * math.sqrt(0.3 * 0.7 / 100 + 0.45 * 0.55 / 200)
    assert (result.statistic, result.p_value) == pytest.approx(
        (z, math.erfc(z / math.sqrt(2)))
    )
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (0.15 - margin, 0.15 + margin)
    )


def test_small_drop_in_large_experiment_is_not_significant(spark):
    result = run_arm_comparison(
        spark, True, control=np.arange(4512) < 3228, test=np.arange(4265) < 2987
    )
    assert result.p_value == pytest.approx(0.121, abs=5e-4)
    assert (result.ci_low, result.ci_high) == pytest.approx((-0.0341, 0.0040), abs=5e-5)


def test_sample_ratio_mismatch_p_value_matches_exact_binomial(spark):
    events = [
        event(user, "registration", arm="control" if user < 4847 else "test")
        for user in range(9415)
    ]
    overall = (
        validity.check_sample_ratio_mismatch(make_df(spark, "product_events", events))
        .filter("dimension = 'all'")
        .first()
    )
    assert overall.p_value == pytest.approx(
        2 * sum(math.comb(9415, k) for k in range(4569)) / 2**9415
    )


@pytest.mark.parametrize("offset", [0, 10**13])
def test_welch_t_test_matches_closed_form_regardless_of_offset(spark, offset):
    result = run_arm_comparison(
        spark, False, control=[offset, offset + 200], test=[offset + 300, offset + 500]
    )
    t = 3 / math.sqrt(2)
    assert (result.statistic, result.freedom) == pytest.approx((t, 2))
    assert result.p_value == pytest.approx(1 - t / math.sqrt(2 + t * t))
    assert result.ci_high == pytest.approx(3 + 4.30265273 * math.sqrt(2))


@pytest.mark.parametrize(
    "is_rate, control, test",
    [
        (False, [5, 5], [7, 7]),
        (False, [5], [1, 7]),
        (True, [1, 1], [1]),
        (True, [], [1]),
    ],
)
def test_undefined_statistics_are_null(spark, is_rate, control, test):
    result = run_arm_comparison(spark, is_rate, control=control, test=test)
    assert (result.control_n, result.statistic, result.p_value, result.ci_low) == (
        len(control),
        None,
        None,
        None,
    )


def test_outcome_window_includes_start_and_excludes_end(spark):
    events = [
        event("full", "registration", "2025-06-02 12:00"),
        event("full", "first_deposit", "2025-06-09 11:59:59", amount=10.0),
        event("full", "second_deposit", "2025-06-09 12:00", amount=99.0),
        event("early", "first_deposit", "2025-06-02 11:59:59", amount=99.0),
        event("young", "registration", "2025-06-03", first="2025-06-02 12:00:01"),
        *[event("mixed", "registration", arm=arm) for arm in ("control", "test")],
        *[
            event("restarted", "registration", first=day)
            for day in ("2025-06-01", "2025-06-02")
        ],
    ]
    outcomes_df = readouts.aggregate_window_outcomes(
        make_df(spark, "product_events", events), days=7
    )
    assert collect_sorted_tuples(
        readouts.filter_consistent_users(outcomes_df).drop("ab_group", "first_ts")
    ) == [
        ("early", True, False, False, False, 0.0),
        ("full", True, True, True, False, 10.0),
        ("young", False, None, None, None, None),
    ]
    assert collect_sorted_tuples(readouts.users_set_aside(outcomes_df)) == [
        ("mixed", True, False),
        ("restarted", False, True),
    ]


@pytest.mark.parametrize("size", [1, 2, 6, 101])
def test_sampled_ranks_match_brute_force_bootstrap_distribution(size):
    rng = np.random.default_rng(size)
    resamples = 40_000
    lookups = bootstrap.build_percentile_lookups(size, [25, 50, 100], resamples, rng)
    actual = (lookups["position"] * lookups["weight"]).reshape(resamples + 1, 2, 3).sum(
        axis=1
    ) / 100
    expected = np.percentile(
        rng.integers(1, size + 1, (resamples, size)), [25, 50, 100], axis=1
    ).T
    assert actual[0] == pytest.approx(
        np.percentile(np.arange(1, size + 1), [25, 50, 100])
    )
    for point in np.arange(1, size + 1, 0.25):
        assert (actual[1:] <= point).mean(axis=0) == pytest.approx(
            (expected <= point).mean(axis=0), abs=0.015
        )


def test_bootstrap_matches_brute_force_regardless_of_partitioning(spark, large_spark):
    rng = np.random.default_rng(0)
    arms = {
        "control": rng.lognormal(8, 1, 400).round(),
        "test": rng.lognormal(8.6, 0.6, 300).round(),
    }
    actual = collect_sorted_tuples(
        bootstrap.bootstrap_percentile_shift(make_units_df(spark, **arms))
    )
    assert actual == collect_sorted_tuples(
        bootstrap.bootstrap_percentile_shift(
            make_units_df(large_spark, **arms).repartition(5)
        )
    )

    control, test = (
        rng.choice(values, (10_000, len(values))) / 100 for values in arms.values()
    )
    for percentile, *observed, _, ci_low, ci_high, is_significant in actual:
        assert observed == pytest.approx(
            [np.percentile(cents, percentile) / 100 for cents in arms.values()]
        )
        shifts = np.percentile(test, percentile, axis=1) - np.percentile(
            control, percentile, axis=1
        )
        expected_ci = np.percentile(shifts, [2.5, 97.5])
        assert [ci_low, ci_high] == pytest.approx(
            expected_ci, abs=0.1 * (expected_ci[1] - expected_ci[0])
        )
        assert is_significant == (not ci_low <= 0 <= ci_high)


def test_bootstrap_histogram_matches_exhaustive_resampling(spark):
    test = [0, 0, 500, 1000]
    medians = [
        np.median(resample) / 100 for resample in product(test, repeat=len(test))
    ]
    exact_counts, edges = np.histogram(medians, bins=3)
    histogram_df = bootstrap.compute_bootstrap_histogram(
        make_units_df(spark, control=[0], test=test), 3, [50], resamples=20_000
    )
    _, lower_edges, sampled_counts = zip(
        *collect_sorted_tuples(histogram_df, "bin", "lower_edge", "resamples")
    )
    assert sum(sampled_counts) == 20_000 and lower_edges == pytest.approx(edges[:-1])
    assert np.divide(sampled_counts, 20_000) == pytest.approx(
        exact_counts / len(medians), abs=0.015
    )


def test_bootstrap_returns_nulls_when_one_arm_is_missing(spark):
    result_df = bootstrap.bootstrap_percentile_shift(
        make_units_df(spark, test=[100, 300]), percentiles=[50]
    )
    assert collect_sorted_tuples(result_df) == [(50, None, 2.0, None, None, None, None)]


def test_propensity_is_calibrated_and_no_worse_than_baseline(
    spark, data_root, tmp_path
):
    scored_df = queries.second_deposit_propensity(
        spark, f"{data_root}/sf0.1", output_dir=str(tmp_path)
    )
    users = index_by_key(scored_df, "user_id").values()
    train, holdout = (
        [user for user in users if user.split == split]
        for split in ("train", "holdout")
    )
    assert all(0 < user.probability < 1 for user in users)
    assert len({user[1:5] for user in users}) == len(
        {(*user[1:5], user.probability) for user in users}
    )
    assert np.mean([user.probability - user.label for user in train]) == pytest.approx(
        0, abs=0.002
    )

    segment_labels = defaultdict(lambda: [False, True])
    for user in train:
        segment_labels[user.ab_group, user.risk_level].append(user.label)
    segment_rates = defaultdict(
        lambda: 0.5, {key: np.mean(labels) for key, labels in segment_labels.items()}
    )

    def log_loss(predict):
        return np.mean(
            [
                -math.log(predict(user) if user.label else 1 - predict(user))
                for user in holdout
            ]
        )

    model_loss = log_loss(lambda user: user.probability)
    baseline_loss = log_loss(lambda user: segment_rates[user.ab_group, user.risk_level])
    assert model_loss <= baseline_loss + 0.01
    report = spark.read.parquet(f"{tmp_path}/reports/holdout_log_loss").first()
    assert tuple(report) == pytest.approx((len(holdout), model_loss, baseline_loss))


@pytest.mark.parametrize("training_users", [0, 3])
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, training_users):
    events = [event(user, "asset_purchase") for user in range(training_users)]
    events += [
        event("late", name, first="2025-06-11")
        for name in ("asset_purchase", "second_deposit")
    ]
    scored_df = queries.second_deposit_propensity(
        spark, write_tables(tmp_path, product_events=events)
    )
    holdout_user = scored_df.filter(F.col("user_id") == "late").first()
    assert (holdout_user.split, holdout_user.label) == ("holdout", True)
    assert holdout_user.probability == pytest.approx(
        0.001 if training_users else 0.5, rel=0.01
    )
