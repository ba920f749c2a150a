"""Exact top-k search by inner product, with a pivot table (LAESA: Micó, Oncina and Vidal, 1994).

The index stores each vector's distances to a small, shared set of pivots. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance d between them, and
<q, x> = (|q|² + |x|² - d²) / 2 turns that into an upper bound on their score. Candidates are scored in descending
order of upper bound until every remaining bound is below the k-th best score.

The same bounds reduce shuffling. Rows with similar pivot distances form a region, whose min and max distance to
each pivot bound all its scores. A query first searches one block of its own region. The k-th score found there
becomes its score threshold (`floor`), and it is then routed only to regions whose upper bound meets that threshold.
Each Spark group, or tile, pairs one block of a region with a slice of the queries routed to it, both of bounded size.

Pruning skips most of the work on clustered data, but little on uniformly distributed high-dimensional vectors.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import prepare_executors
from tallyhouse.llm.pivot_bounds import (
    NO_SCORE,
    Points,
    Regions,
    may_overflow_int64,
    best_in_tile,
    farthest_first_traversal,
    to_padded_matrix,
    nearest_centres,
    pivot_distances,
)
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import store

# Doubles of at least this magnitude are already integral, and may overflow the long that Spark's floor returns.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# A region that spans several clusters has loose bounds, so use more regions than full blocks.
_REGIONS_PER_BLOCK = 4
_POINT_COLUMNS = ["vec_id", "vector", "distances"]


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x), returning `vec_id` and a `vector` of integer-valued doubles.

    Drops rows with a null id, a null vector, or a null or non-finite component. Fails if a scaled component
    overflows a double.
    """

    def floor_as_double(x: Column) -> Column:
        floored = F.when(
            F.abs(x) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(x).cast("double")
        ).when(F.abs(x) < inf, x)
        return floored.otherwise(
            F.raise_error("a scaled component does not fit a double")
        )

    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, floor_as_double).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Vector index backed by a materialized pivot table.

    `table` contains `vec_id`, `vector`, the `distances` to the `pivots`, a `region` and a unique `row` id.
    Each row is assigned to the region of the nearest of the `centres`, which are points in pivot-distance space.
    """

    pivots: np.ndarray
    centres: np.ndarray
    regions: Regions
    block_rows: int
    table: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 24,
        block_rows: int = 8192,
        max_regions: int = 1024,
        sample_size: int = 4096,
    ) -> "PivotIndex":
        """Build an index over all rows. The settings affect only speed and memory use, never the results.

        Pivots and centres are selected by farthest-first traversal of about `sample_size` sampled rows. There are
        a few regions per `block_rows` rows, up to `max_regions`, which limits the data collected or broadcast.
        """
        if min(pivots, block_rows, max_regions, sample_size) < 1:
            raise SettingsError(
                "an index needs a pivot, a region, a sample, and blocks of at least one row"
            )
        row_count = vectors.count()
        sample_table = (
            vectors.select("vector")
            .sample(sample_size / max(row_count, sample_size), seed=0)
            .toArrow()
        )
        sample = to_padded_matrix(sample_table["vector"])
        # A pivot with a very large norm is nearly equidistant from all other rows, so it gives no useful bound.
        sample = sample[~may_overflow_int64(sample)]
        pivot_vectors = farthest_first_traversal(sample, pivots)
        num_regions = min(
            row_count // block_rows * _REGIONS_PER_BLOCK or 1, max_regions
        )
        candidate_centres = farthest_first_traversal(
            pivot_distances(pivot_vectors, sample), num_regions + 1
        )
        centres = candidate_centres[1:] if len(sample) else candidate_centres
        table = _build_pivot_table(vectors, pivot_vectors, centres)
        return cls(
            pivot_vectors,
            centres,
            _collect_region_stats(table, len(pivot_vectors)),
            block_rows,
            table,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k rows, breaking ties by smaller id.

        Rows with the query's own id are excluded. Shorter vectors are treated as zero-padded.
        Duplicate candidates are ranked separately, and queries with the same id share one ranking.
        Scores are exact at any magnitude, and the search fails if a returned score overflows a long.
        """
        if k < 1:
            raise SettingsError("k must be at least 1")
        queries = _build_pivot_table(
            queries.select("vec_id", "vector").distinct(), self.pivots, self.centres
        )
        region_sizes = zip(self.regions.numbers.tolist(), self.regions.sizes.tolist())
        block_counts = {
            region: ceil(size / self.block_rows) for region, size in region_sizes
        }
        initial_probes = queries.withColumns(
            {"floor": F.lit(NO_SCORE), "first_block": F.lit(0)}
        )
        initial_hits = _rank_top_k(
            self._hits(initial_probes, dict.fromkeys(block_counts, 1), k), k
        )
        if len(self.centres) == 1 and sum(block_counts.values()) <= 1:
            return _check_score_overflow(initial_hits)
        initial_hits = store(initial_hits, "first-hits")
        remaining_hits = self._hits(
            self._further_visits(queries, initial_hits, k), block_counts, k
        )
        return _check_score_overflow(
            _rank_top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)
        )

    def _further_visits(
        self, queries: DataFrame, initial_hits: DataFrame, k: int
    ) -> DataFrame:
        """Return one probe row per query and `region` whose upper bound meets the query's current k-th score."""
        regions = self.regions

        @F.arrow_udf("array<int>")
        def find_candidate_regions(
            distances: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            return pa.array(
                regions.within_reach(
                    to_padded_matrix(distances), thresholds.to_numpy()
                ),
                pa.list_(pa.int32()),
            )

        kth_scores = initial_hits.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        threshold = F.coalesce("score", F.lit(NO_SCORE))
        with_threshold = lookup_join(
            queries, kth_scores, ["vec_id"], "left"
        ).withColumn("floor", threshold)
        routes = store(
            with_threshold.withColumn(
                "reached", find_candidate_regions("distances", "floor")
            ),
            "routes",
        )
        probes = routes.withColumnRenamed("region", "home").withColumn(
            "region", F.explode("reached")
        )
        return probes.withColumn(
            "first_block", (F.col("region") == F.col("home")).cast("int")
        )

    def _hits(
        self, probes: DataFrame, block_limits: Mapping[int, int], k: int
    ) -> DataFrame:
        """Return each probe's top k rows per block, from `first_block` up to its region's limit (exclusive)."""
        spark = probes.sparkSession
        grid_rows = []
        num_tiles = 0
        probe_counts = dict(probes.groupBy("region").count().collect())
        for region, size in zip(
            self.regions.numbers.tolist(), self.regions.sizes.tolist()
        ):
            if num_slices := ceil(probe_counts.get(region, 0) / self.block_rows):
                grid_rows.append(
                    (
                        region,
                        ceil(size / self.block_rows),
                        block_limits[region],
                        num_slices,
                        num_tiles,
                    )
                )
                num_tiles += block_limits[region] * num_slices
        grid_columns = ["region", "blocks", "searched", "slices", "first_tile"]
        grid = F.broadcast(
            spark.createDataFrame(
                pa.table(
                    list(np.int64(grid_rows).reshape(-1, len(grid_columns)).T),
                    grid_columns,
                )
            )
        )

        num_partitions = max(1, min(num_tiles, get_shuffle_partitions(spark)))
        active_probes = probes.join(grid, "region").filter(
            F.col("first_block") < F.col("searched")
        )
        tiled_queries = active_probes.withColumn(
            "slice", _hash_bucket("slices")
        ).withColumn("block", _explode_buckets("first_block", "searched"))
        bucketed_candidates = self.table.join(grid, "region").withColumn(
            "block", _hash_bucket("blocks")
        )
        tiled_candidates = bucketed_candidates.filter(
            F.col("block") < F.col("searched")
        ).withColumn("slice", _explode_buckets(F.lit(0), "slices"))

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return best_in_tile(
                Points.of(queries),
                Points.of(candidates),
                k,
                queries["floor"].to_numpy(),
            )[0]

        cogrouped = _group_by_tile(
            tiled_queries, num_partitions, [*_POINT_COLUMNS, "floor"]
        ).cogroup(_group_by_tile(tiled_candidates, num_partitions, _POINT_COLUMNS))
        return cogrouped.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _check_score_overflow(hits: DataFrame) -> DataFrame:
    """Fail on a null score, which marks a value below the range of a long and ranks last."""
    error_message = F.format_string(
        "the score of vectors %d and %d does not fit a long", "query_id", "vec_id"
    )
    return hits.withColumn("score", F.coalesce("score", F.raise_error(error_message)))


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(num_buckets_col))


def _explode_buckets(first: Column | str, end: str) -> Column:
    return F.explode(F.sequence(first, F.col(end) - 1))


def _group_by_tile(
    df: DataFrame, num_partitions: int, columns: list[str]
) -> GroupedData:
    """Group rows by tile. A region's tiles have similar cost, so partition them round-robin to avoid hash skew."""
    tile_id = F.col("first_tile") + F.col("slice") * F.col("searched") + F.col("block")
    tiled_df = df.select(
        tile_id.alias("tile"),
        (tile_id % num_partitions).cast("int").alias("task"),
        *columns,
    )
    return tiled_df.repartitionById(num_partitions, "task").groupBy("task", "tile")


def _build_pivot_table(
    vectors: DataFrame, pivots: np.ndarray, centres: np.ndarray
) -> DataFrame:
    prepare_executors(vectors.sparkSession)

    @F.arrow_udf("distances array<double>, region int")
    def assign_regions(vector_batch: pa.Array) -> pa.Array:
        distances = pivot_distances(
            pivots, to_padded_matrix(vector_batch, pivots.shape[1])
        )
        distance_lists = pa.FixedSizeListArray.from_arrays(
            distances.ravel(), len(pivots)
        ).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [distance_lists, nearest_centres(centres, distances)],
            ["distances", "region"],
        )

    with_regions = vectors.select(
        "vec_id", "vector", assign_regions("vector").alias("place")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return store(
        with_regions.select("vec_id", "vector", "place.*", row_id), "pivot-table"
    )


def _collect_region_stats(table: DataFrame, pivots: int) -> Regions:
    distances = [F.col("distances")[pivot] for pivot in range(pivots)]
    min_max_exprs = (F.array(*map(agg_func, distances)) for agg_func in (F.min, F.max))
    region_ids, sizes, min_distances, max_distances = (
        table.groupBy("region").agg(F.count("*"), *min_max_exprs).toArrow().columns
    )
    return Regions(
        region_ids.to_numpy(),
        sizes.to_numpy(),
        to_padded_matrix(min_distances, pivots),
        to_padded_matrix(max_distances, pivots),
    )
