"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains
shrink geometrically, and the number of edges never grows.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.sources.workspace import release, store, materialize_result


def connected_components(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated `node`, with its `component` identified by the smallest node in it."""
    oriented_df = links_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = store(_drop_self_loops_and_duplicates(oriented_df), "edges")
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = _apply_step(edges, next(steps))
    leaves_df = edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    roots_df = leaves_df.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return leaves_df.unionByName(roots_df)


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _apply_step(edges: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply one step, materialize the resulting edges and release the previous ones."""
    new_edges = materialize_result(
        edges.sparkSession,
        lambda: _drop_self_loops_and_duplicates(step(edges)),
        "edges",
    )
    release(edges)
    return new_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_records([{"node": high, "other": low}, {"node": low, "other": high}])
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees_df = by_node.agg(
        F.count("*").alias("degree"), F.min("other").alias("least")
    )
    return degrees_df.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))
