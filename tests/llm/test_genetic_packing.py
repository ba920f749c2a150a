import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.genetic_packing import (
    GeneticSearchSettings,
    make_island_epoch_fn,
    pack_documents,
    pack_pieces,
)
from tallyhouse.llm.islands import Island, bin_count_lower_bound
from tallyhouse.llm.queries import (
    WORD_TOKENIZER,
    packed_sequences,
    word_sequence_format,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_reference_encoder,
    make_edge_case_rows,
    with_conflicting_columns,
)


def expected_pieces(documents):
    reference_encode = make_reference_encoder(WORD_TOKENIZER)
    for doc_id, text in documents:
        ids = np.array([*reference_encode(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            yield doc_id, piece_index, start, len(piece_ids), zlib.crc32(
                piece_ids.tobytes()
            )


def count_sequences(rows, capacity=2048):
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_lengths(num_bins, capacity=1000):
    """Generate triplets of lengths that fill `num_bins` bins exactly but that greedy heuristics pack poorly."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (capacity - first) // 2)
    return np.concatenate([first, second, capacity - first - second])


def test_sample_packing_is_complete_and_near_optimal(spark, sample, sample_documents):
    rows = packed_sequences(spark, sample).collect()
    documents = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    assert_same_rows([row[:5] for row in rows], expected_pieces(documents))
    assert (
        count_sequences(rows) <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_packs_edge_case_rows_and_boundary_length_documents(either_spark):
    documents = [
        *make_edge_case_rows(),
        *((size, "a " * size) for size in (2046, 2047, 2048, 4095)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(either_spark, documents))
    rows = pack_documents(
        docs_df, word_sequence_format(), GeneticSearchSettings(shard_pieces=8)
    ).collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(documents))
    count_sequences(rows)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents_df(spark, []), word_sequence_format()).collect()
        == []
    )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    greedy_bin_count, _ = island.fitness(island.first_population(1)[0])
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    assert (
        40
        <= count_sequences(pack_pieces(pieces_df, 1000).collect(), 1000)
        <= 42
        < greedy_bin_count
    )


def test_underfilled_sequences_are_repacked_across_shards(spark):
    lengths = np.random.default_rng(0).integers(1, 300, 2000)
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    rows = pack_pieces(
        pieces_df, 1000, GeneticSearchSettings(shard_pieces=100)
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_sequences(rows, 1000) <= math.ceil(lengths.sum() / 1000) + 2


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces_df = spark.range(3000).select(
        F.lit(7).alias("doc_id"), F.lit(1).alias("length")
    )
    rows = pack_pieces(
        pieces_df, 2048, GeneticSearchSettings(shard_pieces=300)
    ).collect()
    assert (
        len(rows) == 3000
        and count_sequences(rows) == 10
        and max(row.offset for row in rows) < 400
    )


@pytest.mark.parametrize("seed", range(20))
def test_crossover_and_mutation_produce_feasible_packings(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    lengths = rng.integers(1, capacity + 1, rng.integers(1, 80))
    island = Island(lengths, capacity, rng)
    child = island.cross(*island.first_population(2))
    for packing in (child, island.mutate(child)):
        loads = np.bincount(packing, lengths)
        assert 0 < loads.min() and loads.max() <= capacity
        assert (
            math.ceil(lengths.sum() / capacity)
            <= bin_count_lower_bound(lengths, capacity)
            <= len(loads)
        )


def test_elite_migrates_to_next_island_and_epoch_ignores_row_order():
    settings = GeneticSearchSettings(islands=3, generations=5)
    first_epoch = make_island_epoch_fn(1000, settings, 0)(
        pa.table(
            {"shard": [0], "island": [2], "lengths": [generate_triplet_lengths(20)]}
        )
    )
    *population, migrant = first_epoch.to_pylist()
    assert {row["island"] for row in population} == {2}
    assert migrant["island"] == 0 and migrant["packing"] == population[0]["packing"]
    evolve = make_island_epoch_fn(1000, settings, 1)
    assert evolve(pa.Table.from_pylist(population)) == evolve(
        pa.Table.from_pylist(population[::-1])
    )
