"""Per-arm experiment metrics, updated incrementally as event files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.core.frames import union_and_sum
from tallyhouse.operators.experiments.events import (
    is_in_experiment,
    merge_outcomes,
    aggregate_user_outcomes,
)
from tallyhouse.operators.experiments.monitor import (
    compute_arm_metrics,
    aggregate_arm_totals,
)
from tallyhouse.sources.workspace import store
from tallyhouse.streaming import arrivals
from tallyhouse.streaming.tables import (
    BUCKET_COLUMN,
    StreamTable,
    collect_distinct_buckets,
    hash_bucket,
)


def update_experiment_monitor(
    spark: SparkSession, inbox: str, state_dir: str
) -> DataFrame:
    """Merge new events into per-user outcomes, and publish metrics for both arms after every batch.

    Arm totals are updated by subtracting the affected users' previous outcomes and adding their new ones.
    Only those users' buckets are read, so the cost of a batch scales with the amount of changed data.
    """
    events_df = arrivals.read_file_stream(spark, inbox, "product_events").filter(
        is_in_experiment()
    )
    outcomes_df = _with_bucket_column(aggregate_user_outcomes(events_df))
    users_table = StreamTable.like(outcomes_df, f"{state_dir}/users", ["user_id"])
    totals_table = StreamTable.like(
        aggregate_arm_totals(outcomes_df), f"{state_dir}/sums", ["ab_group"]
    )
    metrics_table = StreamTable.like(
        compute_arm_metrics(aggregate_arm_totals(outcomes_df)),
        f"{state_dir}/arms",
        ["ab_group"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = store(
            _with_bucket_column(aggregate_user_outcomes(batch_df)), "arrived-outcomes"
        )
        candidates_df = users_table.read(
            before=batch_id, buckets=collect_distinct_buckets(incoming_df)
        )
        join_condition = candidates_df["user_id"].eqNullSafe(incoming_df["user_id"])
        previous_df = store(
            candidates_df.join(incoming_df, join_condition, "left_semi"), "old-outcomes"
        )
        merged_df = _with_bucket_column(merge_outcomes(previous_df, incoming_df))
        totals_table.add(
            union_and_sum(
                [
                    totals_table.read(before=batch_id),
                    aggregate_arm_totals(previous_df, sign=-1),
                    aggregate_arm_totals(merged_df),
                ],
                ["ab_group"],
            ),
            batch_id,
        )
        users_table.add(merged_df, batch_id)
        metrics_table.add(compute_arm_metrics(totals_table.read()), batch_id)

    arrivals.process_available_batches(events_df, process_batch, state_dir)
    return metrics_table.read()


def _with_bucket_column(users_df: DataFrame) -> DataFrame:
    return users_df.withColumn(BUCKET_COLUMN, hash_bucket("user_id"))
