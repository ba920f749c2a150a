"""Estimate distinct listeners over any date range from one HyperLogLog sketch per date and content type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN

# 2^15 registers: about 32 KB per sketch at most, and a standard error of 0.6%.
SKETCH_BITS = 15


def build_daily_listener_sketches(sessions: DataFrame) -> DataFrame:
    """Return exact `sessions` and `listeners` counts and a mergeable listener `sketch` per date and content type."""
    group_cols = [BUSINESS_DATE_COLUMN, "main_content_type"]
    per_listener = sessions.groupBy(*group_cols, "puid").count()
    # Hash the id first because the sketch ignores empty strings.
    listener_hash = F.when(F.col("puid").isNotNull(), F.xxhash64("puid"))
    return per_listener.groupBy(group_cols).agg(
        F.sum("count").alias("sessions"),
        F.count("puid").alias("listeners"),
        F.hll_sketch_agg(listener_hash, SKETCH_BITS).alias("sketch"),
    )


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per week, per month and overall. `user_days` sums the daily counts."""
    period_starts = {
        "week": week_start(BUSINESS_DATE_COLUMN),
        "month": month_start(BUSINESS_DATE_COLUMN),
        "all": None,
    }
    periods = explode_records(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "period_start", "main_content_type")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("listeners").alias("user_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )
