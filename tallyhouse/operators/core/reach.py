"""Exact distinct counts for overlapping groups, with a single shuffle of the entities."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero

_MAX_LABELS = 63


def count_distinct_reach(
    df: DataFrame,
    entity_col: str,
    label_col: str,
    groups: Mapping[str, Collection[str]],
    output_col: str,
) -> DataFrame:
    """For each named `group` of labels, count the distinct non-null entities that have any of its labels.

    Each entity is aggregated to a bitmask of its labels, so input rows are not duplicated per group.
    """
    labels = sorted({name for members in groups.values() for name in members})
    if len(labels) > _MAX_LABELS:
        raise ValueError(
            f"groups may use at most {_MAX_LABELS} labels, not {len(labels)}"
        )
    bits = {name: 1 << index for index, name in enumerate(labels)}
    masks = {
        group: sum(bits[name] for name in set(members))
        for group, members in groups.items()
    }

    label_bit = F.try_element_at(_to_literal_map(bits), F.col(label_col))
    non_null_df = df.filter(F.col(entity_col).isNotNull())
    mask_counts_df = (
        non_null_df.groupBy(entity_col)
        .agg(F.bit_or(label_bit).alias("seen"))
        .groupBy("seen")
        .count()
    )
    per_group_df = mask_counts_df.select(
        "*", F.explode(_to_literal_map(masks)).alias("group", "mask")
    )
    in_group = F.col("seen").bitwiseAND(F.col("mask")) != 0
    return per_group_df.groupBy("group").agg(
        sum_or_zero("count", where=in_group).alias(output_col)
    )


def _to_literal_map(mapping: Mapping[str, int]) -> Column:
    return F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry])
