"""Distinguish rows with possibly duplicated keys from rows with definitely unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import or_false
from tallyhouse.sources.workspace import is_broadcastable, store

MAYBE_DUPLICATE_COL = "_may_repeat"

# A 4 MB Bloom filter. With two million duplicate keys, the false positive rate is about 1%.
_FILTER_WORDS = 1 << 19
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def flag_possible_duplicates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `MAYBE_DUPLICATE_COL`, which is false only if the row's key is unique. Null keys compare equal.

    Only the keys are shuffled. Duplicate keys are broadcast as a bounded-size Bloom filter, which gives more
    false positives as it fills, but no false negatives. Small tables skip this pass and have every row flagged.
    """
    if is_broadcastable(df):
        return df.withColumn(MAYBE_DUPLICATE_COL, F.lit(True))

    def with_bloom_bits(keyed_df: DataFrame) -> DataFrame:
        bloom_cols = {
            "_word": F.pmod("_hash", _FILTER_WORDS),
            "_bits": F.expr(_BLOOM_MASK_EXPR),
        }
        return keyed_df.withColumn("_hash", F.xxhash64(*by)).withColumns(bloom_cols)

    duplicate_keys_df = (
        df.groupBy(*by).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    bloom_df = store(
        with_bloom_bits(duplicate_keys_df)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set")),
        "repeats",
    )
    joined_df = with_bloom_bits(df).join(F.broadcast(bloom_df), "_word", "left")
    return joined_df.select(
        *df.columns,
        or_false(F.expr("(_set & _bits) = _bits")).alias(MAYBE_DUPLICATE_COL),
    )
