"""Near-duplicate detection by SimHash (Charikar, 2002) with covering LSH (Pagh, 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks such that any r bits are all excluded by at least one
mask. Fingerprints within the radius are therefore guaranteed to share a (mask, masked value) bucket.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively by applying the
same construction to the bits their mask excludes, which preserves the guarantee. Each bucket emits at most
one edge per member, and connected components merges the edges into groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import map_text_batches, prepare_executors
from tallyhouse.operators.core.components import connected_components
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.sources.workspace import store, materialize_result

_FINGERPRINT_BITS = 64
_HASHES_PER_BATCH = 50_000


@dataclass(frozen=True)
class SimHashSettings:
    """Texts match if their fingerprints differ in at most `radius` bits. `bucket_limit` affects only the plan."""

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_limit: int = 1024

    def __post_init__(self):
        if min(self.shingle_words, self.bucket_limit) < 1 or not 0 <= self.radius <= 5:
            raise SettingsError(
                "shingles and buckets cannot be empty, and the radius must be from 0 to 5"
            )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed 64-bit SimHash: the bits that are set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
    bit_votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend `base_mask`, such that any `radius` other bits are excluded by at least one.

    Each bit outside `base_mask` is assigned a non-zero vector in GF(2)^(radius + 1). The mask for a vector v
    sets the bits whose vectors have an odd dot product with v, and any `radius` vectors are orthogonal to some v.
    """
    # Unit vectors come first so that every mask adds a bit as long as more than `radius` bits are unset.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    unset_bits = [bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1]
    masks = set()
    for v in vectors:
        added_bits = (
            bit
            for i, bit in enumerate(unset_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        masks.add(
            base_mask
            | sum(
                1 << bit if bit < _FINGERPRINT_BITS - 1 else -1 << bit
                for bit in added_bits
            )
        )
    return sorted(masks)


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and its `component_id`.

    `component_id` is the smallest id in the row's connected component. Null and empty texts have fingerprint 0
    and are matched like any other. Rows with a null id are matched too, but never supply the component id.
    Duplicate rows are preserved; other columns are ignored.
    """
    fingerprint_col = _compute_fingerprints(docs.sparkSession, settings).alias(
        "fingerprint"
    )
    fingerprints = store(docs.select("doc_id", fingerprint_col), "fingerprints")
    grouped = _with_group_representatives(fingerprints, F.col("doc_id"), settings)
    return grouped.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    spark, doc_id = docs.sparkSession, F.col("doc_id")
    # The text hash distinguishes rows with duplicate or null ids.
    key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text")
    ).alias("key")

    def find_duplicate_keys() -> DataFrame:
        hashed = store(
            docs.select(
                key, _compute_fingerprints(spark, settings).alias("fingerprint")
            ),
            "fingerprints",
        )
        members = _with_group_representatives(hashed, F.col("key"), settings).filter(
            F.col("leader").isNotNull()
        )
        key_counts = members.groupBy(
            "key", (F.col("key") == F.col("leader")).alias("leads")
        ).count()
        return key_counts.filter(~F.col("leads") | (F.col("count") > 1))

    duplicate_keys = materialize_result(spark, find_duplicate_keys, "surplus-documents")
    keyed = docs.select(key, F.struct("*").alias("row"))
    deduped = lookup_join(keyed, duplicate_keys.select("key"), ["key"], "anti")
    duplicate_representatives = duplicate_keys.filter("leads").select("key")
    if not duplicate_representatives.isEmpty():
        deduped = deduped.union(
            lookup_join(
                keyed, duplicate_representatives, ["key"], "semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _compute_fingerprints(spark: SparkSession, settings: SimHashSettings) -> Column:
    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                fingerprint(text, settings.shingle_words, settings.seed)
                for text in encoded_texts
            ]
        )

    return map_text_batches(spark, fingerprint_batch, F.col("text"), "long")


def _with_group_representatives(
    df: DataFrame, id_col: Column, settings: SimHashSettings
) -> DataFrame:
    """Add the minimum `id_col` in each row's group as `leader`, which is null for singleton groups."""
    counts = df.groupBy("fingerprint").agg(
        F.min(id_col).alias("first"), F.count("*").alias("copies")
    )
    distinct = store(counts, "distinct-fingerprints")
    components = connected_components(
        find_near_duplicate_edges(distinct, settings), "left", "right"
    )
    labeled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labeled.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    members = store(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup_join(members, representatives, ["component"], "inner")
    return lookup_join(
        df, assignments.select("fingerprint", "leader"), ["fingerprint"], "left"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct `fingerprint` values.

    The edges give the same connected components as the full set of pairs within the radius.
    """
    prepare_executors(fingerprints.sparkSession)
    radius = settings.radius
    bucket_keys = ["mask", "visible"]
    # A mask with `radius` or fewer unset bits cannot be refined, so its buckets must never count as oversized.
    limit = max(settings.bucket_limit, 1 << radius)
    root_bucket = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    entries = _refine_buckets(root_bucket, [0], radius)
    buckets = []
    while True:
        bucket_sizes = entries.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
        candidates = store(
            lookup_join(entries, bucket_sizes, bucket_keys, "inner"), "shared-buckets"
        )
        within_limit, oversized = candidates.filter(
            F.col("count") <= limit
        ), candidates.filter(F.col("count") > limit)
        buckets.append(
            within_limit.groupBy(*bucket_keys).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        # Different masks can refine to the same mask, so deduplicate to avoid inflating bucket sizes.
        entries = _refine_buckets(oversized, masks, radius).distinct()

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_edges(batch["members"], radius) for batch in batches)

    return (
        union_by_name(buckets)
        .select("members")
        .mapInArrow(generate_edges, "left long, right long")
    )


def _refine_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each entry into one sub-bucket per covering mask derived from its current mask."""
    covering_masks = F.lit([build_covering_masks(radius, mask) for mask in masks]).cast(
        "array<array<long>>"
    )
    masks_by_parent = F.map_from_arrays(
        F.lit(masks).cast("array<long>"), covering_masks
    )
    exploded = entries.select(
        "fingerprint", F.explode(masks_by_parent[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn(
        "visible", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket, and link each to the minimum of its component."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    remaining_in_bucket = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    )
    values, node_ids = np.unique(members, return_inverse=True)
    parent = np.arange(len(values))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + offset]).view(np.uint64)
            )
            <= radius
        ]
        _union_pairs(parent, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(parent != np.arange(len(values)))
    return pa.record_batch(
        [values[non_roots], values[_find_roots(parent, non_roots)]],
        names=["left", "right"],
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = grandparents
    return grandparents


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs with vectorized union-find, attaching the larger root to the smaller until all are connected."""
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
