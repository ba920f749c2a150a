"""Tests for the core operators against brute-force references, with and without partition splitting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.core import repeats
from tallyhouse.operators.core.components import connected_components
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.quantiles import exact_percentiles
from tallyhouse.operators.core.ranking import (
    RANGE_PARTITION_COL,
    with_running_totals,
    first_per_group,
    assign_range_partitions,
)
from tallyhouse.operators.core.reach import count_distinct_reach
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(either_spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 5 > 0, F.col("id") % 50
    )
    facts_df = either_spark.range(3000, numPartitions=6).select(
        join_key.alias("key"), "id"
    )
    lookup_df = make_df(
        either_spark,
        {"key": "bigint", "name": "string"},
        [(7, "a"), (8, "b"), (None, "c")],
    )
    expected = facts_df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup_join(facts_df, lookup_df, ["key"], how).collect(), expected)


def test_large_lookup_is_not_broadcast_and_uniform_keys_are_not_salted(large_spark):
    plan = get_executed_plan(
        lookup_join(
            large_spark.range(50_000), large_spark.range(50_000), ["id"], "inner"
        )
    )
    assert "Broadcast" not in plan and "_salt" not in plan


@pytest.mark.parametrize("heavy_key", [7, None])
def test_lookup_join_spreads_identical_rows_of_skewed_key_across_partitions(
    large_spark, heavy_key
):
    facts_df = large_spark.range(40_000, numPartitions=40).select(
        F.lit(heavy_key).cast("long").alias("key")
    )
    facts_df = facts_df.union(large_spark.range(100).toDF("key"))
    joined_df = lookup_join(
        facts_df, large_spark.range(100).selectExpr("id AS key", "id"), ["key"], "left"
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("id"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 16_000


def test_range_partitioning_splits_single_group(large_spark):
    df = large_spark.range(8000).select(F.lit("same").alias("key"), "id")
    by_partition = assign_range_partitions(df, ["key", "id"]).rows.groupBy(
        RANGE_PARTITION_COL
    )
    ranges = collect_sorted_tuples(
        by_partition.agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert len(ranges) == 8 and max(count for *_, count in ranges) < 2000
    assert all(
        previous[2] + 1 == current[1] for previous, current in zip(ranges, ranges[1:])
    )


def test_high_row_count_triggers_range_partitioning_despite_small_size(spark):
    low_cardinality_df = (
        spark.range(10**7).filter("id % 30 = 0").select((F.col("id") % 7).alias("key"))
    )
    assert assign_range_partitions(low_cardinality_df, ["key"]).is_split
    assert not assign_range_partitions(low_cardinality_df.distinct(), ["key"]).is_split


def test_each_range_maps_to_its_own_spark_partition(large_spark):
    repartitioned_df = assign_range_partitions(
        large_spark.range(8000), ["id"]
    ).one_per_task()
    assignments = collect_sorted_tuples(
        repartitioned_df.select(RANGE_PARTITION_COL, F.spark_partition_id()).distinct()
    )
    assert assignments == [(partition_id, partition_id) for partition_id in range(8)]


def test_running_totals_match_sequential_scan(either_spark):
    rng = random.Random(1)
    groups = ["big"] * 12 + [None, None, "a", "z"]
    rows = [(rng.choice(groups), rng.randint(-3, 3), row_id) for row_id in range(500)]
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[1], row[2]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group)
        running_totals = np.cumsum([amount for _, amount, _ in group_rows]).tolist()
        expected += [
            (
                *row,
                index + 1,
                len(group_rows),
                running_totals[index],
                running_totals[-1],
            )
            for index, row in enumerate(group_rows)
        ]
    df = make_df(
        either_spark, {"team": "string", "amount": "bigint", "id": "bigint"}, rows
    )
    assert_same_rows(
        with_running_totals(
            df, [F.desc("amount"), "id"], ["team"], ["amount"]
        ).collect(),
        expected,
    )


def test_exact_percentiles_interpolate_like_numpy(either_spark):
    rng = random.Random(2)
    samples = {
        "ties": [rng.choice([1.0, 1.0, 2.5, rng.random()]) for _ in range(400)],
        "one": [3.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    fractions = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p999": 0.999, "p100": 1.0}
    df = make_df(either_spark, {"name": "string", "x": "double"}, rows)
    expected = [
        (name, *np.quantile(values, list(fractions.values())).tolist())
        for name, values in samples.items()
    ]
    assert_same_rows(
        exact_percentiles(df, "x", fractions, ["name"]).collect(), expected
    )


def test_first_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    result_df = first_per_group(df, ["key"], [F.desc("id")])
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df) == [(0, 98), (1, 99)]


@pytest.mark.parametrize(
    "words, single_rows_flagged", [(1 << 19, 0), (1, 1000)], ids=["roomy", "full"]
)
def test_flag_possible_duplicates_has_no_false_negatives(
    large_spark, monkeypatch, words, single_rows_flagged
):
    monkeypatch.setattr(repeats, "_FILTER_WORDS", words)
    keys = [*range(2000), *range(1000), None, None]
    flagged = repeats.flag_possible_duplicates(
        make_df(large_spark, {"key": "bigint"}, [(key,) for key in keys]), ["key"]
    ).collect()
    assert Counter(key for key, _ in flagged) == Counter(keys)
    assert all(flag for key, flag in flagged if key is None or key < 1000)
    assert sum(flag for _, flag in flagged) == 2002 + single_rows_flagged


def test_distinct_reach_counts_each_entity_once_per_group(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "other"),
        (4, None),
        (None, "a"),
    ]
    df = make_df(spark, {"entity": "bigint", "label": "string"}, rows)
    groups = {"a": ["a"], "either": ["a", "b"], "unseen": ["c"]}
    reach_df = count_distinct_reach(df, "entity", "label", groups, "entities")
    assert collect_sorted_tuples(reach_df) == [("a", 1), ("either", 2), ("unseen", 0)]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = list(range(400))
    random.Random(3).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair),
    ]
    edges += zip(cycle, [*cycle[1:], cycle[0]])
    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
    ]
    assert Counter(map(tuple, components_df.collect())) == Counter(expected)


def test_skewed_key_is_range_partitioned_despite_small_file_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.range(400_000).selectExpr("1 AS key", "id div 400 AS time").write.parquet(
        str(tmp_path / "rows")
    )
    partitioned = assign_range_partitions(
        session.read.parquet(str(tmp_path / "rows")), ["key", "time"]
    )
    assert (
        partitioned.rows.groupBy(RANGE_PARTITION_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100_000
    )
