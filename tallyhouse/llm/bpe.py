"""Byte-level byte-pair encoding and decoding (Sennrich et al., 2016; Radford et al., 2019).

Each word is a doubly linked list of symbols. Candidate merges are held in a priority queue ordered by rank
and position. Entries invalidated by an earlier merge are skipped when popped, so a word of n bytes takes
O(n log n) steps. Decoding concatenates the vocabulary's strings. Both are map-only and need no shuffle.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import (
    map_text_batches,
    prepare_executors,
    slice_by_size,
    get_text_buffers,
)
from tallyhouse.llm.tokenizing import ID_TYPE, SharedTokenizer

Merges = Mapping[tuple[int, int], tuple[int, int]]
"""Maps each mergeable pair of token ids to its (rank, merged token id)."""

_REMOVED_SYMBOL = -1


def byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table. Visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges until none remain, lowest rank first, breaking ties by leftmost position."""
    candidates = enumerate(map(merges.get, zip(symbols, symbols[1:])), 1)
    queue = [(merge, position) for position, merge in candidates if merge]
    heapify(queue)
    # The sentinels at both ends never merge, which avoids bounds checks.
    nodes = [_REMOVED_SYMBOL, *symbols, _REMOVED_SYMBOL]
    prev_index = list(range(-1, len(nodes) - 1))
    next_index = list(range(1, len(nodes) + 1))
    while queue:
        merge, left = heappop(queue)
        right = next_index[left]
        if merges.get((nodes[left], nodes[right])) != merge:
            continue
        nodes[left] = merged_id = merge[1]
        nodes[right] = _REMOVED_SYMBOL
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if merge := merges.get((nodes[prev_index[left]], merged_id)):
            heappush(queue, (merge, prev_index[left]))
        if merge := merges.get((merged_id, nodes[successor])):
            heappush(queue, (merge, left))
    return [symbol for symbol in nodes if symbol != _REMOVED_SYMBOL]


class MergeEncoder:
    """Encodes a text chunk using `merge_symbols`. Special token strings map directly to their ids."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = {char: vocabulary[char] for char in byte_alphabet()}
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokenize with `tokenizers` so that letter and digit classes match its Unicode version.
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, text: str) -> list[int]:
        ids = []
        for segment in self._special.split(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
                continue
            for word, _ in self._split_words(segment):
                ids += merge_symbols(
                    [self._byte_ids[char] for char in word], self._merges
                )
        return ids


class Decoder:
    """Decodes lists of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = get_text_buffers(self._strings.take(lookup_ids))
        ends = token_offsets[
            np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip([0, *ends], ends)
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_worker_decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _load_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    tokenizer = SharedTokenizer.load(spark, path)
    config = json.loads(tokenizer.definition.value)
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_level = (
        tokenizer.in_chunks and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    if (
        not is_byte_level
        or "merges" not in model
        or any(model.get(option) for option in unsupported_options)
    ):
        raise SettingsError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full `text` into `ids`. Null text yields no tokens. All rows and other columns are preserved."""
    tokenizer = _load_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.StringArray) -> pa.ListArray:
        return tokenizer.encoder(MergeEncoder)(texts)

    return docs.withColumn(
        "ids",
        map_text_batches(docs.sparkSession, encode_batch, F.col("text"), "array<int>"),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into `text`, including special tokens. A null list decodes to an empty string."""
    tokenizer = _load_tokenizer(df.sparkSession, tokenizer_path)
    prepare_executors(df.sparkSession)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _get_worker_decoder(tokenizer.definition.value)
        for id_lists in batches:
            yield from map(
                decoder, slice_by_size(id_lists, pc.list_value_length(id_lists))
            )

    return df.withColumn("text", decode_batches("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, to validate a tokenizer on a corpus.

    Returns each row's `doc_id`, `n_tokens`, `id_bytes` (the ids as little-endian unsigned 32-bit
    integers) and `decoded` text.
    """
    tokenizer = _load_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.StringArray) -> pa.StructArray:
        ids = tokenizer.encoder(MergeEncoder)(texts)
        flat_ids = ids.values.to_numpy().astype(ID_TYPE)
        offsets = ids.offsets.to_pylist()
        id_bytes = pa.array(
            [flat_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
        )
        decoded = _get_worker_decoder(tokenizer.definition.value)(ids)
        return pa.StructArray.from_arrays([id_bytes, decoded], ["id_bytes", "decoded"])

    result = map_text_batches(
        docs.sparkSession,
        round_trip_batch,
        F.col("text"),
        "id_bytes binary, decoded string",
    )
    n_tokens = (F.length("trip.id_bytes") / ID_TYPE.itemsize).cast("long")
    return docs.select("doc_id", result.alias("trip")).select(
        "doc_id", n_tokens.alias("n_tokens"), "trip.*"
    )
