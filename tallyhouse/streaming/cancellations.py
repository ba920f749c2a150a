"""Incremental cancellation matching over a stream of invoice files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.retail import cancellations
from tallyhouse.operators.retail.cancellations import LINE_SORT_COLUMNS, MATCH_KEY
from tallyhouse.operators.retail.lines import (
    PRODUCT_CODE_PATTERN,
    is_cancellation,
    normalize_lines,
)
from tallyhouse.sources.workspace import store
from tallyhouse.streaming import arrivals
from tallyhouse.streaming.tables import (
    BUCKET_COLUMN,
    BatchTable,
    StreamTable,
    collect_distinct_buckets,
    hash_bucket,
)


def update_cancellation_ledger(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    product_pattern: str = PRODUCT_CODE_PATTERN,
) -> DataFrame:
    """Recompute the matches affected by new invoice lines, and return the ledger by item and month.

    Lines are matched by invoice date rather than arrival order, so a late line can invalidate earlier
    matches. It only affects its own match key (customer, item, quantity and price), so only those keys'
    buckets are read from the stored lines, and only those keys are rematched.
    """
    lines_df = normalize_lines(arrivals.read_file_stream(spark, inbox, "invoice_lines"))
    matchable_df = cancellations.filter_matchable_lines(lines_df, product_pattern)
    line_schema = dict(matchable_df.dtypes)
    match_schema = line_schema | {
        "purchase": matchable_df.select(LINE_SORT_COLUMNS).schema.simpleString()
    }
    lines_table = StreamTable(
        BatchTable(spark, f"{state_dir}/lines", line_schema | {BUCKET_COLUMN: "int"})
    )
    matches_table = StreamTable(
        BatchTable(spark, f"{state_dir}/matches", match_schema),
        [*MATCH_KEY, *LINE_SORT_COLUMNS],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = store(
            batch_df.withColumn(BUCKET_COLUMN, hash_bucket(*MATCH_KEY)), "new-lines"
        )
        lines_table.add(new_lines_df, batch_id)
        candidates_df = lines_table.read(
            before=batch_id + 1, buckets=collect_distinct_buckets(new_lines_df)
        ).drop(BUCKET_COLUMN)
        # A key is affected if it has both a new line and a cancellation.
        cancelled_keys_df = (
            candidates_df.filter(is_cancellation()).select(MATCH_KEY).distinct()
        )
        affected_keys_df = cancelled_keys_df.join(
            new_lines_df.select(MATCH_KEY).distinct(), MATCH_KEY
        )
        matches_table.add(
            cancellations.match_cancellations(candidates_df, keys_of=affected_keys_df),
            batch_id,
        )

    arrivals.process_available_batches(matchable_df, process_batch, state_dir)
    return cancellations.build_cancellation_ledger(matches_table.read())
