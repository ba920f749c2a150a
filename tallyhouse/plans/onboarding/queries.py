"""Queries on onboarding events: the pre-experiment funnel and the A/B experiment analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.experiments import (
    bootstrap,
    funnels,
    monitor,
    propensity,
    readouts,
    validity,
)
from tallyhouse.operators.experiments.events import (
    summarize_deposits,
    is_in_experiment,
    is_pre_experiment,
    is_payer,
    explode_arms,
    aggregate_user_outcomes,
)
from tallyhouse.plans.quality.audit import audit_inputs
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.tables import InputPaths, read_table
from tallyhouse.sources.workspace import materialize_if_large

EVENTS_TABLE = "product_events"


def _read_pre_experiment_events(spark: SparkSession, data: InputPaths) -> DataFrame:
    return read_table(spark, data, EVENTS_TABLE).filter(is_pre_experiment())


def _read_experiment_events(spark: SparkSession, data: InputPaths) -> DataFrame:
    return read_table(spark, data, EVENTS_TABLE).filter(is_in_experiment())


def _load_payers(spark: SparkSession, data: InputPaths) -> DataFrame:
    return explode_arms(
        aggregate_user_outcomes(_read_experiment_events(spark, data)).filter(is_payer())
    )


def new_user_trend(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count pre-experiment daily new users by segment, with a weekly mean and day-of-week effect.

    Stable acquisition with little weekly seasonality means a two-week experiment gets a representative sample.
    """
    daily_df = funnels.count_daily_new_users(_read_pre_experiment_events(spark, data))
    return funnels.with_weekly_seasonality(
        daily_df, "new_users", "first_dt", ["dimension", "segment"]
    )


def history_deposits(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Summarize pre-experiment deposits: total, per user and per paying user."""
    return summarize_deposits(
        aggregate_user_outcomes(_read_pre_experiment_events(spark, data))
    )


def first_stage_events(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each user's first event at each onboarding stage.

    Users can repeat stages and switch platforms, so the first event determines their funnel segment.
    """
    return funnels.get_first_stage_events(read_table(spark, data, EVENTS_TABLE))


def onboarding_funnel(
    spark: SparkSession, data: InputPaths, output_dir: str | None = None
) -> DataFrame:
    """Build the onboarding funnel overall and by platform, country and arm, and write event audit reports.

    Stages are counted independently because events can be missing, so step conversion can exceed 100%.
    """
    events_df = read_table(spark, data, EVENTS_TABLE)
    audit_reports = audit_inputs({EVENTS_TABLE: events_df})
    write_reports(
        spark,
        output_dir,
        **audit_reports,
        event_names=events_df.groupBy("event_name").count(),
    )
    return funnels.onboarding_funnel(events_df)


def first_risk_conversion(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compare second-deposit conversion between arms by the risk level of the user's first asset.

    Users choose the risk level after randomization, so findings are exploratory rather than causal.
    """
    return readouts.compare_conversion_by_first_risk(
        read_table(spark, data, EVENTS_TABLE)
    )


def arm_balance(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Check arm sizes for sample ratio mismatch, overall and by segment, with an exact test of a 50/50 split.

    A very small p-value indicates faulty assignment or a faulty export, making the results unreliable.
    """
    return validity.check_sample_ratio_mismatch(_read_experiment_events(spark, data))


def arm_contamination(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Find users who appear in both arms. The result should be empty for a valid experiment."""
    return validity.find_contaminated_users(_read_experiment_events(spark, data))


def experiment_readout(
    spark: SparkSession, data: InputPaths, output_dir: str | None = None
) -> DataFrame:
    """Compute lift and significance over the full observation period, and write event and arm audit reports.

    One row per metric. Users who enrolled earlier have had more time to deposit; `experiment_scorecard_7d`
    controls for this with a fixed observation window.
    """
    events_df = _read_experiment_events(spark, data)
    users_df = materialize_if_large(
        aggregate_user_outcomes(events_df), "experiment-users"
    )
    write_reports(
        spark,
        output_dir,
        **audit_inputs({EVENTS_TABLE: events_df}),
        arm_sizes=monitor.aggregate_arm_totals(users_df).select(
            "ab_group", "users", "mixed_users"
        ),
        users_in_both_arms=users_df.filter("in_control AND in_test").select("user_id"),
    )
    return readouts.build_overall_readout(users_df)


def experiment_intervals(
    spark: SparkSession, data: InputPaths, confidence: float = 0.95
) -> DataFrame:
    """Compute full-period confidence intervals for the differences between arms, to bound potential losses."""
    return readouts.compute_overall_intervals(
        aggregate_user_outcomes(_read_experiment_events(spark, data)), confidence
    )


def experiment_users_7d(
    spark: SparkSession, data: InputPaths, days: int = 7, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each experiment user's outcomes over their first `days` days, and report excluded users.

    Users with multiple arms or first-visit timestamps are excluded. Outcomes are null until the user's
    observation window is complete.
    """
    outcomes_df = readouts.aggregate_window_outcomes(
        _read_experiment_events(spark, data), days
    )
    write_reports(
        spark, output_dir, users_set_aside=readouts.users_set_aside(outcomes_df)
    )
    return readouts.filter_consistent_users(outcomes_df)


def experiment_scorecard_7d(
    spark: SparkSession, data: InputPaths, days: int = 7, output_dir: str | None = None
) -> DataFrame:
    """Build a scorecard of five metrics with confidence intervals over each user's first `days` days.

    All users have the same observation window length, making this the fairest comparison of the arms.
    Rates are percentages. Also writes reports on excluded users and window coverage.
    """
    outcomes_df = readouts.aggregate_window_outcomes(
        _read_experiment_events(spark, data), days
    )
    write_reports(
        spark,
        output_dir,
        users_set_aside=readouts.users_set_aside(outcomes_df),
        window_coverage=readouts.window_coverage(outcomes_df),
    )
    return readouts.build_window_scorecard(outcomes_df)


def experiment_daily_trend(
    spark: SparkSession, data: InputPaths, min_users: int = 10
) -> DataFrame:
    """Compute deposits per user and statistical significance for each day of the enrollment period.

    Shows whether the difference stabilizes. Stopping on the first significant day inflates false positives.
    """
    return readouts.compute_daily_trend(_read_experiment_events(spark, data), min_users)


def bootstrap_deposit_quantiles(
    spark: SparkSession,
    data: InputPaths,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Bootstrap confidence intervals for the shift in paying users' deposit quartiles between arms.

    The mean can stay flat while small payers deposit less and large ones more. Deterministic for a given seed.
    """
    return bootstrap.bootstrap_percentile_shift(
        _load_payers(spark, data), resamples=resamples, seed=seed
    )


def bootstrap_shift_histogram(
    spark: SparkSession,
    data: InputPaths,
    bins: int = 30,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Compute a histogram of each quartile's bootstrap shifts. An irregular shape implies a coarse interval."""
    return bootstrap.compute_bootstrap_histogram(
        _load_payers(spark, data), bins, resamples=resamples, seed=seed
    )


def second_deposit_propensity(
    spark: SparkSession,
    data: InputPaths,
    holdout_from: date = date(2025, 6, 11),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each first-time investor's probability of a second deposit, and report the holdout log loss.

    The model is trained on users who joined before `holdout_from`, using only arm, risk, platform and country.
    """
    investors_df = propensity.build_investor_dataset(
        read_table(spark, data, EVENTS_TABLE), holdout_from
    )
    scored_df = propensity.score_investors(
        materialize_if_large(investors_df, "investors")
    )
    write_reports(
        spark,
        output_dir,
        holdout_log_loss=propensity.compute_holdout_log_loss(scored_df),
    )
    return scored_df
