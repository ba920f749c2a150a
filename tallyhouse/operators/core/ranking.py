"""Ranks and running totals that never process an entire large group in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, or_zero
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import is_broadcastable, store

RANGE_PARTITION_COL = "_slice"

# Also cap the row count: the rows of one hot key compress so well that their files can look small.
_MAX_SINGLE_PARTITION_ROWS = 200_000


@dataclass(frozen=True)
class RangePartitions:
    """Rows with a partition id in `RANGE_PARTITION_COL`, which is always 0 unless `is_split` is true."""

    rows: DataFrame
    is_split: bool

    def one_per_task(self) -> DataFrame:
        """Repartition by id for windows over `RANGE_PARTITION_COL`. Hashing would send several ranges to one task."""
        if not self.is_split:
            return self.rows
        return self.rows.repartitionById(
            get_shuffle_partitions(self.rows.sparkSession), RANGE_PARTITION_COL
        )


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnLike]
) -> RangePartitions:
    """Assign rows to consecutive range partitions of similar size, numbered in `RANGE_PARTITION_COL`.

    A boundary may fall inside a group, so a window over (group, partition) is bounded however large the
    group is. The result is materialized because the boundaries are sampled and would differ between reads.
    Inputs that are small in both bytes and row count form a single partition.
    """
    if is_broadcastable(df) and _fits_one_task(df := store(df, "unsorted")):
        return RangePartitions(
            df.withColumn(RANGE_PARTITION_COL, F.lit(0)), is_split=False
        )
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_COL, F.spark_partition_id()
        ),
        "slices",
    )
    if _fits_one_task(partitioned_df):
        return RangePartitions(
            partitioned_df.withColumn(RANGE_PARTITION_COL, F.lit(0)), is_split=False
        )
    return RangePartitions(partitioned_df, is_split=True)


def _fits_one_task(materialized_df: DataFrame) -> bool:
    return (
        is_broadcastable(materialized_df)
        and materialized_df.count() <= _MAX_SINGLE_PARTITION_ROWS
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each group and compute running totals of non-null amounts. `order_by` must have no ties.

    Adds `position` (1-based), `group_size`, and for each amount `<amount>_running`, which includes
    the current row, and `<amount>_total`.
    """
    output_cols = {"_one": ("position", "group_size")}
    output_cols |= {name: (f"{name}_running", f"{name}_total") for name in amounts}
    partitions = assign_range_partitions(df, [*by, *order_by])

    partition_window = Window.partitionBy(*by, RANGE_PARTITION_COL)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = {}
    for amount_col, (running_col, total_col) in output_cols.items():
        sum_exprs[running_col] = F.sum(amount_col).over(running_window)
        sum_exprs[total_col] = F.sum(amount_col).over(partition_window)
    totals_df = (
        partitions.one_per_task().withColumn("_one", F.lit(1)).withColumns(sum_exprs)
    )

    if partitions.is_split:
        join_key = F.struct(*by, RANGE_PARTITION_COL).alias("_part")
        offsets_df = _compute_partition_offsets(
            partitions.rows.withColumn("_one", F.lit(1)), by, output_cols
        )
        totals_df = (
            totals_df.select("*", join_key)
            .join(F.broadcast(offsets_df.select(join_key, "_carry")), "_part", "left")
            .withColumns(
                {name: F.col(name) + or_zero(f"_carry.{name}") for name in sum_exprs}
            )
        )
    return totals_df.select(*df.columns, *sum_exprs)


def _compute_partition_offsets(
    df: DataFrame, by: Sequence[str], output_cols: dict[str, tuple[str, str]]
) -> DataFrame:
    """Compute offsets to add to the local sums of groups that span partitions (at most two rows per partition)."""
    subtotals_df = df.groupBy(*by, RANGE_PARTITION_COL).agg(
        *[F.sum(name).alias(name) for name in output_cols]
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_PARTITION_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = []
    for amount_col, (running_col, total_col) in output_cols.items():
        offset_exprs.append(F.sum(amount_col).over(preceding_window).alias(running_col))
        offset_exprs.append(
            (F.sum(amount_col).over(group_window) - F.col(amount_col)).alias(total_col)
        )
    return subtotals_df.withColumn("_carry", F.struct(*offset_exprs)).filter(
        F.col("_carry.group_size") > 0
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `position`.

    Spark applies a rank limit of up to 1,000 before the shuffle as well as after it, so a group
    shuffles at most `n` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_n_per_group(df, by, order_by, 1).drop("position")


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the top `n` rows overall, with their `position`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
