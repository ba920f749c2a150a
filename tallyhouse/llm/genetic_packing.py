"""Bin-pack documents into training sequences using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length distribution.
Several islands optimize each shard, running as separate Spark groups. Between epochs, a shuffle migrates
each island's best packings to the next island in a ring. Only lengths and bin numbers are shuffled, never
token ids. Each shard concentrates its unused capacity in one underfilled sequence, and these sequences are
pooled across shards and repacked.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.functions.columns import or_zero
from tallyhouse.llm.executors import prepare_executors
from tallyhouse.llm.islands import Island
from tallyhouse.llm.pieces import SequenceFormat, split_into_pieces
from tallyhouse.llm.tokenizing import SharedTokenizer
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import store

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]

_POPULATION_SCHEMA = "shard long, island long, lengths array<int>, packing array<int>, bins long, looseness long"


@dataclass(frozen=True)
class GeneticSearchSettings:
    """Genetic search parameters. Each epoch runs `generations` generations, each with one offspring per island."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    elites: int = 1
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_pieces, self.islands, self.population, self.epochs) < 1:
            raise SettingsError(
                "shards, islands, populations and epochs cannot be empty"
            )


def pack_documents(
    docs: DataFrame,
    layout: SequenceFormat,
    settings: GeneticSearchSettings = GeneticSearchSettings(),
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign each piece a `sequence_id` and a contiguous `offset`.

    All rows are packed, even those with a null or duplicate `doc_id`; null text yields only the end-of-document
    token. Other columns are ignored. The result is deterministic for the same input and partitioning.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, layout.tokenizer_path)
    return pack_pieces(
        split_into_pieces(docs, tokenizer, layout).select(PIECE_COLUMNS),
        layout.capacity,
        settings,
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    settings: GeneticSearchSettings = GeneticSearchSettings(),
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row. `length` must be between 1 and `capacity`."""
    row = F.struct("*").alias("row")
    items_df = pieces_df.drop("sequence_id", "offset").select(
        row, F.monotonically_increasing_id().alias("item")
    )
    # Materialize the generated ids so that they stay stable across task retries.
    packed_df = _assign_sequence_ids(store(items_df, "pieces"), capacity, settings)
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return packed_df.select(
        "row.*",
        "sequence_id",
        or_zero(F.sum("row.length").over(preceding_rows)).alias("offset"),
    )


def _assign_sequence_ids(
    items_df: DataFrame, capacity: int, settings: GeneticSearchSettings
) -> DataFrame:
    """Return each `row` and `item` id with a `sequence_id`, which is the smallest item id in its sequence."""
    num_items = items_df.count()
    num_shards = max(1, ceil(num_items / settings.shard_pieces))
    packed_df = store(
        _pack_by_shard(items_df, num_shards, capacity, settings), "sequences"
    )
    underfilled_df = packed_df.filter("is_loosest").select("row", "item")
    # The item count must halve for the recursion to terminate. Use the repacking only if it needs fewer sequences.
    if num_shards > 1 and 2 * underfilled_df.count() <= num_items:
        repacked_df = _assign_sequence_ids(underfilled_df, capacity, settings)
        if (
            repacked_df.filter(F.col("item") == F.col("sequence_id")).count()
            < num_shards
        ):
            return (
                packed_df.filter(~F.col("is_loosest"))
                .drop("is_loosest")
                .unionByName(repacked_df)
            )
    return packed_df.drop("is_loosest")


def _pack_by_shard(
    items_df: DataFrame, num_shards: int, capacity: int, settings: GeneticSearchSettings
) -> DataFrame:
    """Pack each shard independently, adding `sequence_id` and an `is_loosest` flag for its least-filled sequence."""
    sharded_df = items_df.withColumn("shard", F.pmod(F.xxhash64("item"), num_shards))
    sorted_items = F.sort_array(
        F.collect_list(
            F.struct("item", F.col("row.length").cast("int").alias("length"))
        )
    )
    best_df = _find_best_packings(
        sharded_df.groupBy("shard").agg(sorted_items["length"].alias("lengths")),
        capacity,
        settings,
    )
    bins_df = best_df.select("shard", F.posexplode("packing").alias("slot", "bin"))
    slots_df = sharded_df.withColumn(
        "slot", F.row_number().over(Window.partitionBy("shard").orderBy("item")) - 1
    )

    bin_window = Window.partitionBy("shard", "bin")
    shard_window = Window.partitionBy("shard")
    binned_df = slots_df.join(bins_df, ["shard", "slot"]).repartition("shard")
    sequences_df = binned_df.withColumns(
        {
            "sequence_id": F.min("item").over(bin_window),
            "load": F.sum("row.length").over(bin_window),
        }
    )
    is_least_filled = (
        F.col("bin") == F.min(F.struct("load", "bin")).over(shard_window)["bin"]
    )
    return sequences_df.select(
        "row", "item", "sequence_id", is_least_filled.alias("is_loosest")
    )


def _find_best_packings(
    shards_df: DataFrame, capacity: int, settings: GeneticSearchSettings
) -> DataFrame:
    """Run the genetic search on each shard's `lengths` and return the best `packing` across its islands."""
    prepare_executors(shards_df.sparkSession)
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1))).alias(
        "island"
    )
    population_df = shards_df.select("shard", island_ids, "lengths")
    # The search is expensive relative to its data size, so AQE must not coalesce these partitions.
    num_partitions = get_shuffle_partitions(shards_df.sparkSession)
    for epoch in range(settings.epochs):
        by_island = population_df.repartition(
            num_partitions, "shard", "island"
        ).groupBy("shard", "island")
        population_df = by_island.applyInArrow(
            make_island_epoch_fn(capacity, settings, epoch), _POPULATION_SCHEMA
        )
    best_packing = F.min_by("packing", F.struct("bins", "looseness", "packing"))
    return population_df.groupBy("shard").agg(best_packing.alias("packing"))


def make_island_epoch_fn(capacity: int, settings: GeneticSearchSettings, epoch: int):
    """Build a function that runs one epoch on an island, returning survivors and elite copies for the next island."""

    def evolve_island(population_table: pa.Table) -> pa.Table:
        shard_id = population_table["shard"][0].as_py()
        island_id = population_table["island"][0].as_py()
        lengths = population_table["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([settings.seed, shard_id, island_id, epoch]),
        )
        if epoch == 0:
            population = island.first_population(settings.population)
        else:
            # Row order after a shuffle is nondeterministic. Sort so that task retries produce the same offspring.
            population = sorted(
                (row.values.to_numpy() for row in population_table["packing"]),
                key=np.ndarray.tobytes,
            )
        survivors = island.evolve(population, settings.population, settings.generations)
        elites = survivors[: settings.elites]
        packings = survivors + elites
        bin_counts, looseness = zip(*map(island.fitness, packings))
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % settings.islands] * len(elites),
                "lengths": [lengths] * len(packings),
                "packing": packings,
                "bins": bin_counts,
                "looseness": looseness,
            }
        )

    return evolve_island
