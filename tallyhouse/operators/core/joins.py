"""Skew-resistant joins between a fact table and a lookup table."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import is_broadcastable, materialize_if_large

# Fraction of fact rows sampled to detect skewed keys. This only affects partitioning; every row is joined.
_SKEW_SAMPLE_FRACTION = 0.02


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a lookup table with at most one row per key.

    The lookup is broadcast if its estimated or materialized size is small enough. Otherwise both sides are
    shuffled, and each skewed key is salted across a number of tasks that scales with its share of the rows.
    Skew is detected on `fact_df`, or on `probe` if given, which should have the same keys and be cheaper to read.
    """
    lookup_df = materialize_if_large(lookup_df, "lookup")
    if is_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)

    skewed_keys = _find_skewed_keys(fact_df if probe is None else probe, on)
    if not skewed_keys:
        return fact_df.join(lookup_df, list(on), how)

    key_hash = F.xxhash64(*on)
    num_salts = first_match(
        (
            (count, key_hash.isin(hashes))
            for count, hashes in sorted(skewed_keys.items())
        ),
        1,
    )
    # Salting by input partition also spreads rows that are exact duplicates.
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def has_skewed_key(fact_df: DataFrame, on: Sequence[str]) -> Column:
    """Return a non-null boolean column that is true for keys with too large a share of the rows for one task."""
    hashes = [key for keys in _find_skewed_keys(fact_df, on).values() for key in keys]
    return F.xxhash64(*on).isin(hashes) if hashes else F.lit(False)


def _find_skewed_keys(fact_df: DataFrame, on: Sequence[str]) -> dict[int, list[int]]:
    """Return hashes of keys exceeding a quarter of an average partition, grouped by salt count (a power of two).

    There are at most four such keys per shuffle partition, which bounds the rows collected to the driver.
    """
    max_skewed_keys = 4 * get_shuffle_partitions(fact_df.sparkSession)
    sample_df = fact_df.select(F.xxhash64(*on).alias("key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(max_skewed_keys + 1)
    )
    sample_size = counts.pop(None, 0)
    skewed_keys = defaultdict(list)
    for key_hash, count in counts.items():
        if (num_salts := ceil(count * max_skewed_keys / sample_size)) > 1:
            skewed_keys[1 << (num_salts - 1).bit_length()].append(key_hash)
    return skewed_keys
