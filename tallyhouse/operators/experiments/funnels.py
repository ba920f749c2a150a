"""Conversion funnels and daily new user counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, or_zero
from tallyhouse.functions.ratios import percent, ratio
from tallyhouse.operators.core.frames import union_and_sum, explode_segments
from tallyhouse.operators.core.ranking import first_per_group
from tallyhouse.operators.experiments.events import (
    EXPERIMENT,
    HISTORY,
    STAGES,
    is_in_experiment,
    is_pre_experiment,
    is_event,
)
from tallyhouse.sources.workspace import materialize_if_large


def stage_position(column: str, stages: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in `stages`, or null if it is not a stage."""
    return first_match(enumerate((F.col(column) == stage for stage in stages), 1))


def build_funnel(
    user_stages: DataFrame, stages: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute user counts and conversion percentages for every stage in each group.

    Expects one row per user and `stage_position` reached. Stages are counted independently, so
    conversion between stages can exceed 100 percent.
    """
    counts = [F.count_if(F.col("stage_position") == i + 1) for i in range(len(stages))]
    group_counts = user_stages.groupBy(*group_cols).agg(
        F.array(*counts).alias("counts")
    )
    index = F.col("index")
    percent_of_previous = or_zero(percent("users", F.get("counts", index - 1)))
    return group_counts.select(
        "*", F.posexplode("counts").alias("index", "users")
    ).select(
        *group_cols,
        (index + 1).alias("stage_position"),
        F.get(F.lit(list(stages)), index).alias("stage"),
        "users",
        percent("users", F.get("counts", 0)).alias("percent_of_first"),
        F.when(index > 0, percent_of_previous).alias("percent_of_previous"),
    )


def get_first_stage_events(
    events: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return the earliest event per user, stage and population (pre-experiment or experiment)."""
    attribute_cols = ["ab_group", "platform", "country_code"]
    stage_events = events.select(
        first_match(
            [(HISTORY, is_pre_experiment()), (EXPERIMENT, is_in_experiment())]
        ).alias("population"),
        "user_id",
        stage_position("event_name", stages).alias("stage_position"),
        F.col("event_name").alias("stage"),
        "event_ts",
        *attribute_cols,
    ).dropna(subset=["population", "stage_position"])
    order_by = ["event_ts", *map(F.asc_nulls_last, attribute_cols)]
    return first_per_group(
        stage_events, ["user_id", "population", "stage_position"], order_by
    )


def onboarding_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Build pre-experiment funnels (overall, by platform and by country) and experiment funnels by arm."""
    dimensions = {
        "all": F.when(is_pre_experiment(), "all"),
        "platform": F.when(is_pre_experiment(), F.col("platform")),
        "country": F.when(is_pre_experiment(), F.col("country_code")),
        "arm": "ab_group",
    }
    user_stages = explode_segments(
        get_first_stage_events(events, stages), dimensions, "stage_position"
    )
    return build_funnel(user_stages, stages, ["dimension", "segment"])


def count_daily_new_users(events: DataFrame) -> DataFrame:
    """Count distinct users per first-visit date, overall and by country and platform at funnel entry.

    Each segment has a row for every date that occurs in its dimension, with gaps filled with zero.
    """
    is_entry_event = is_event(STAGES[0])
    dimensions = {
        "all": F.lit("all"),
        "country": F.when(is_entry_event, F.col("country_code")),
        "platform": F.when(is_entry_event, F.col("platform")),
    }
    group_cols = ["dimension", "segment", "first_dt"]
    users = explode_segments(events, dimensions, "first_dt", "user_id")
    counts = users.groupBy(group_cols).agg(
        F.count_distinct("user_id").alias("new_users")
    )
    counts = materialize_if_large(counts, "new-users")
    # Safe to broadcast: three rows, each with at most one array element per calendar day.
    dates = counts.groupBy("dimension").agg(F.collect_set("first_dt").alias("dates"))
    segments = (
        counts.select("dimension", "segment")
        .distinct()
        .join(F.broadcast(dates), "dimension")
    )
    date_spine = segments.select(
        "dimension", "segment", F.explode("dates").alias("first_dt")
    )
    return union_and_sum([counts, date_spine], group_cols).fillna(0)


def with_weekly_seasonality(
    daily: DataFrame, value_col: str, date_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add a centred 7-row `rolling_mean` and a `weekday_ratio` (weekday mean / overall mean) per series."""
    series_window = Window.partitionBy(*group_cols)
    week_window = series_window.orderBy(date_col).rowsBetween(-3, 3)
    weekday_mean = F.avg(value_col).over(
        Window.partitionBy(*group_cols, F.weekday(date_col))
    )
    return daily.withColumns(
        {
            "rolling_mean": F.when(
                F.count(value_col).over(week_window) == 7,
                F.avg(value_col).over(week_window),
            ),
            "weekday_ratio": ratio(weekday_mean, F.avg(value_col).over(series_window)),
        }
    )
