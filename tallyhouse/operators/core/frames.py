"""Helpers for combining and reshaping DataFrames without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike, as_column, explode_records


def create_literal_df(
    spark: SparkSession, records: Iterable[dict[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as labels that a report must show even without data."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs_by_label: Mapping[Any, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def union_and_sum(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Union DataFrames and sum all non-key columns per key, like a null-safe full outer join."""
    union_df = union_by_name(dfs)
    measures = [name for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in measures])


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row with all their columns."""
    union_df = union_by_name(dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def explode_segments(
    df: DataFrame, dimensions: Mapping[str, ColumnLike], *keep_cols: str
) -> DataFrame:
    """Explode each row into one row per `dimension` for which it has a non-null `segment`."""
    segments = explode_records(
        {"dimension": name, "segment": as_column(value).cast("string")}
        for name, value in dimensions.items()
    )
    return df.select(segments, *keep_cols).filter(F.col("segment").isNotNull())


def with_overall_group(df: DataFrame, column: str) -> DataFrame:
    """Emit each row with `column` set to null (the overall group), and again with its own value if non-null."""
    group_keys = F.array_distinct(F.array(F.lit(None), column))
    return df.withColumn(column, F.explode(group_keys))
