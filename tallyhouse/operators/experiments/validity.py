"""Validity checks for experiment assignment. Each check expects events from both arms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import (
    binomial_two_sided_tail,
    zero_negligible_p_value,
)
from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.core.frames import explode_segments
from tallyhouse.operators.experiments.events import arm_flag_aggs
from tallyhouse.operators.experiments.inference import ARMS


def check_sample_ratio_mismatch(events: DataFrame) -> DataFrame:
    """Test arm sizes against a 50/50 split, overall and by first-visit date, country and platform."""
    dimensions = {
        "all": F.lit("all"),
        "first_dt": "first_dt",
        "country": "country_code",
        "platform": "platform",
    }
    assignments = events.select(
        "user_id", "ab_group", "first_dt", "country_code", "platform"
    ).distinct()
    arm_sizes = (
        explode_segments(assignments, dimensions, "user_id", "ab_group")
        .groupBy("dimension", "segment", "user_id")
        .agg(*arm_flag_aggs())
        .groupBy("dimension", "segment")
        .agg(*[F.count_if(f"in_{arm}").alias(f"{arm}_users") for arm in ARMS])
    )
    control_n = F.col("control_users")
    test_n = F.col("test_users")
    return arm_sizes.withColumns(
        {
            "control_share": ratio(control_n, control_n + test_n),
            "p_value": zero_negligible_p_value(
                binomial_two_sided_tail(control_n, test_n)
            ),
        }
    )


def find_contaminated_users(events: DataFrame) -> DataFrame:
    """Return users with events in both arms."""
    event_ts_by_arm = {
        arm: F.when(F.col("ab_group") == arm, F.col("event_ts")) for arm in ARMS
    }
    users = events.groupBy("user_id").agg(
        *[F.count(ts).alias(f"{arm}_events") for arm, ts in event_ts_by_arm.items()],
        *[F.min(ts).alias(f"first_{arm}_ts") for arm, ts in event_ts_by_arm.items()],
    )
    return users.filter(F.least("control_events", "test_events") > 0)
