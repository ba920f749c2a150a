import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import pivot_search
from tallyhouse.llm.pivot_bounds import Points, best_in_tile
from tallyhouse.llm.pivot_search import PivotIndex, quantize
from tallyhouse.llm.plain_sql import NEAREST_EMBEDDINGS_SQL
from tallyhouse.llm.queries import nearest_embeddings
from tests.helpers import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_quantized_vectors(spark, rows):
    return quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


def build_index(spark, rows, **settings):
    return PivotIndex.build(make_quantized_vectors(spark, rows), pivots=12, **settings)


def generate_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 32)).repeat(100, axis=0) + 0.05 * rng.normal(
        size=(2000, 32)
    )
    return list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )


def quantize_rows(rows):
    return [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]


def find_top_k_brute_force(rows, k, queries=None):
    vectors = quantize_rows(rows)
    for query_id, query in dict(quantize_rows(queries or rows)).items():
        scored = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_same_rows(nearest_embeddings(spark, sample).collect(), expected)


@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_tiled_search_matches_brute_force_with_ties_and_unequal_norms(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-3, 4, (150, dimensions)) * rng.choice(
        [0.01, 1, 50], (150, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -20))
    index = build_index(spark, rows, block_rows=16)
    assert_same_rows(
        index.search(index.table, 5).collect(), find_top_k_brute_force(rows, 5)
    )


@pytest.mark.parametrize(
    "magnitude", [1440, 1450, 2050, 2**25 - 9, 2**25, 2**26, 2**30]
)
def test_scores_keep_integer_precision_at_any_magnitude(magnitude):
    vectors = magnitude + np.random.default_rng(0).integers(-3, 4, (80, 4))
    pivots = np.vstack([np.zeros(4), -vectors[0], vectors[:3]])
    points = Points(
        np.arange(80), vectors, np.linalg.norm(vectors[:, None] - pivots, axis=2)
    )
    top_k, _ = best_in_tile(points, points, 5)
    expected = find_top_k_brute_force(list(enumerate((vectors / 256).tolist())), 5)
    assert [tuple(row.values()) for row in top_k.to_pylist()] == [
        (query_id, *neighbor) for query_id, _, *neighbor in expected
    ]


def test_search_skips_invalid_vectors_and_is_exact_on_edge_cases(either_spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [1e6, 1e6, 7.0]),
        (4, [1e6 + 1 / 256]),
        (5, [-2.0]),
    ]
    valid_rows.append(valid_rows[-1])
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [math.inf]),
        (None, [1.0]),
    ]
    index = build_index(either_spark, valid_rows + invalid_rows, block_rows=1)
    assert_same_rows(
        index.search(index.table, 10).collect(), find_top_k_brute_force(valid_rows, 10)
    )


@pytest.mark.parametrize("block_rows", [2, 8192])
def test_search_is_exact_for_large_magnitude_queries_and_candidates(spark, block_rows):
    rows = [(n, [n + 1 / 256, 1.0, 1.0]) for n in range(5)]
    rows += [
        (5, [2e7, 0.01, 0.01]),
        (6, [0.0, 1e30, -1e30]),
        (7, [-1e30]),
        (8, [0.0, 0.0, 0.0, 1e200]),
        (9, []),
    ]
    index = build_index(spark, rows, block_rows=block_rows)
    assert_same_rows(
        index.search(index.table, 3).collect(), find_top_k_brute_force(rows, 3)
    )


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_search_raises_when_returned_score_overflows_long(spark, component):
    index = build_index(spark, [(0, [1.0]), (1, [component])])
    with pytest.raises(PySparkException, match="does not fit a long"):
        index.search(index.table, 1).collect()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(spark, rows)
    assert index.search(index.table, 5).collect() == []


def test_search_without_queries_returns_no_rows(spark):
    index = build_index(spark, generate_clustered_vectors()[::100], block_rows=4)
    assert index.search(make_quantized_vectors(spark, []), 5).collect() == []


def test_out_of_distribution_queries_match_brute_force(spark):
    rows = generate_clustered_vectors()[::5]
    rng = np.random.default_rng(1)
    queries = list(
        enumerate(
            (
                rng.normal(size=(30, 40)) * rng.choice([0, 0.01, 1, 99], (30, 1))
            ).tolist(),
            5000,
        )
    )
    neighbors_df = build_index(spark, rows, block_rows=8, max_regions=20).search(
        make_quantized_vectors(spark, queries), 3
    )
    assert_same_rows(neighbors_df.collect(), find_top_k_brute_force(rows, 3, queries))


def test_bounds_prune_most_score_computations_on_clustered_vectors(spark):
    table = build_index(spark, generate_clustered_vectors()).table.toArrow()
    top_k, scored_count = best_in_tile(Points.of(table[::50]), Points.of(table), 5)
    assert len(top_k) == 40 * 5 and scored_count < 0.15 * 40 * 2000


def test_search_prunes_most_clustered_pairs_before_tile_scoring(spark, monkeypatch):
    rows = generate_clustered_vectors()
    pair_count = spark.sparkContext.accumulator(0)

    def best_in_tile_spy(queries, candidates, *args):
        pair_count.add(len(queries.ids) * len(candidates.ids))
        return best_in_tile(queries, candidates, *args)

    monkeypatch.setattr(pivot_search, "best_in_tile", best_in_tile_spy)
    neighbors_df = build_index(spark, rows, block_rows=64).search(
        make_quantized_vectors(spark, rows[::50]), 5
    )
    assert_same_rows(
        neighbors_df.collect(), find_top_k_brute_force(rows, 5, rows[::50])
    )
    assert 0 < pair_count.value < 0.1 * 40 * 2000
