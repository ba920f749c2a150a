"""Write a corpus as matrices of token ids that a trainer can load without further preprocessing.

Documents are split only if they exceed the row capacity, and packed by best-fit decreasing with a segment
tree over the free space (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Token ids are
shuffled once, as 16-bit integers where the vocabulary allows, into shards of bounded size.

The output is a Parquet table with one record per block of matrix rows, so Spark's commit protocol covers
it on any file system. `Block.from_record` deserializes a record into arrays.

| Column | Content |
|---|---|
| `shard`, `block` | The block's key |
| `input_ids` | A `.npy` matrix of rows x capacity, padded with the EOS token id |
| `position_ids` | A `.npy` matrix of the same shape; positions reset to 0 in each segment |
| `cu_seqlens` | Cumulative segment lengths over the flattened matrix, from 0 to its size |
| `doc_ids`, `pieces` | The source of each segment. A row's padding is a segment with piece index -1 |
"""

import io
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.executors import lengths_to_offsets, prepare_executors
from tallyhouse.llm.pieces import SequenceFormat, split_into_pieces
from tallyhouse.llm.tokenizing import ID_TYPE, SharedTokenizer
from tallyhouse.session import get_shuffle_partitions

PADDING = -1

# Readers load thousands of Parquet records per batch, so keep each block to a few hundred kB.
_BLOCK_TOKENS = 1 << 16

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "pieces": pa.list_(pa.int32()),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "shard": pa.int64(),
        "block": pa.int32(),
        "row": pa.int32(),
    }
    | dict.fromkeys(
        ["offset", "length", "ids_crc32", "first_position", "last_position"], pa.int64()
    )
)


class FreeSpaceTree:
    """Segment tree that indexes open bins by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `length` and return its id and free space, or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_space = free_space if self._bins[free_space] else 0
        while node and self._most[node] != max_space:
            self._most[node] = max_space
            max_space = max(max_space, self._most[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's indices into `lengths`. Takes O(log capacity) per item."""
    tree, bins = FreeSpaceTree(capacity), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, free_space = tree.take_tightest(lengths[item]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        tree.add(bin_id, free_space - lengths[item])
    return bins


@dataclass(frozen=True)
class Block:
    """Rows of packed token ids, with the segment boundaries needed for variable-length attention."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    doc_ids: Sequence[int | None]
    pieces: Sequence[int]

    @classmethod
    def from_segments(
        cls, segments: Sequence[tuple[int | None, int, np.ndarray]], capacity: int
    ) -> "Block":
        """Build a block from (doc_id, piece, token_ids) segments, which must fill whole rows."""
        doc_ids, pieces, token_ids = zip(*segments)
        position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity))
        positions = np.concatenate(
            [position_range[: len(segment)] for segment in token_ids]
        )
        matrices = np.concatenate(token_ids).reshape(-1, capacity), positions.reshape(
            -1, capacity
        )
        return cls(
            *matrices,
            lengths_to_offsets(np.array([len(segment) for segment in token_ids])),
            doc_ids,
            pieces,
        )

    @classmethod
    def from_record(cls, record: Mapping) -> "Block":
        matrices = (
            np.load(io.BytesIO(record[name])) for name in ("input_ids", "position_ids")
        )
        return cls(
            *matrices,
            np.array(record["cu_seqlens"], np.int32),
            record["doc_ids"],
            record["pieces"],
        )

    def to_record(self) -> dict:
        return vars(self) | {
            "input_ids": _to_npy_bytes(self.input_ids),
            "position_ids": _to_npy_bytes(self.position_ids),
        }

    def segments(self) -> Iterator[tuple[int | None, int, int, int]]:
        """Yield (doc_id, piece, start, end) per non-padding segment, with offsets into the flattened matrix."""
        offsets = self.cu_seqlens.tolist()
        return (
            segment
            for segment in zip(self.doc_ids, self.pieces, offsets, offsets[1:])
            if segment[1] != PADDING
        )


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def pack_matrices(
    docs: DataFrame, seq_format: SequenceFormat, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize documents and pack all tokens into blocks. Each task packs about `shard_bytes` of text at a time.

    A null or empty text produces only the EOS token. Rows with null or duplicate `doc_id`s are packed like
    any other, and other columns are ignored.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, seq_format.tokenizer_path)
    id_dtype = (
        "<u2" if max(tokenizer.largest_id, seq_format.end_id) < 1 << 16 else "<u4"
    )
    # Add a fixed per-row overhead so that shards of very short texts stay bounded in size.
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(200).cast("long"))
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / shard_bytes)

    def pack_shard(pieces: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]
        return _build_blocks(pieces.sort_by(sort_keys), seq_format, id_dtype)

    pieces = split_into_pieces(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenizer,
        seq_format,
        id_dtype,
    )
    return (
        _repartition_by_shard(pieces, num_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, from_arrow_schema(_BLOCK_SCHEMA))
    )


def _repartition_by_shard(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Hash each piece to a `shard`, and distribute the shards round-robin across partitions.

    The shard does not depend on row order within a partition. The hash is salted with the input partition id,
    so identical pieces are kept together only within one input partition, whose size is also bounded.
    """
    shard_hash = F.xxhash64("doc_id", "piece", "ids_crc32", F.spark_partition_id())
    num_partitions = min(num_shards, get_shuffle_partitions(pieces.sparkSession))
    return pieces.withColumn(
        "shard", F.pmod(shard_hash, num_shards).cast("int")
    ).repartitionById(num_partitions, "shard")


def _build_blocks(
    pieces: pa.Table, seq_format: SequenceFormat, id_dtype: str
) -> pa.Table:
    token_ids = [np.frombuffer(value.as_buffer(), id_dtype) for value in pieces["ids"]]
    segments = list(
        zip(pieces["doc_id"].to_pylist(), pieces["piece"].to_pylist(), token_ids)
    )
    lengths = pieces["length"].to_pylist()
    padding = np.full(seq_format.capacity, seq_format.end_id, id_dtype)

    def pad_row(items: list[int]) -> Iterator[tuple]:
        yield from (segments[item] for item in items)
        if (num_tokens := sum(lengths[item] for item in items)) < seq_format.capacity:
            yield None, PADDING, padding[num_tokens:]

    bins = best_fit_decreasing(lengths, seq_format.capacity)
    rows_per_block = ceil(_BLOCK_TOKENS / seq_format.capacity)
    records = []
    for block_id, start in enumerate(range(0, len(bins), rows_per_block)):
        block_segments = [
            segment
            for items in bins[start : start + rows_per_block]
            for segment in pad_row(items)
        ]
        key = {"shard": pieces["shard"][0].as_py(), "block": block_id}
        records.append(
            key | Block.from_segments(block_segments, seq_format.capacity).to_record()
        )
    return pa.Table.from_pylist(records, _BLOCK_SCHEMA)


def write_matrices(docs: DataFrame, seq_format: SequenceFormat, path: str) -> DataFrame:
    """Write the output of `pack_matrices` to a new directory, and return the blocks read back from it."""
    options = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 16 << 20,
    }
    pack_matrices(docs, seq_format).write.options(**options).parquet(path)
    return read_matrices(docs.sparkSession, path)


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)


def build_segment_index(blocks: DataFrame) -> DataFrame:
    """Return the matrix location, checksum and position id range of every document piece."""
    prepare_executors(blocks.sparkSession)

    def index_block(record: dict) -> Iterator[tuple]:
        block = Block.from_record(record)
        token_ids = block.input_ids.ravel().astype(ID_TYPE)
        positions = block.position_ids.ravel()
        for doc_id, piece, start, end in block.segments():
            location = (
                record["shard"],
                record["block"],
                *divmod(start, block.input_ids.shape[1]),
            )
            summary = (
                zlib.crc32(token_ids[start:end]),
                int(positions[start]),
                int(positions[end - 1]),
            )
            yield doc_id, piece, *location, end - start, *summary

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for record in batch.to_struct_array()
                for row in index_block(record.as_py())
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SEGMENT_SCHEMA))
            )

    return blocks.select(_BLOCK_SCHEMA.names).mapInArrow(
        index_batches, from_arrow_schema(_SEGMENT_SCHEMA)
    )
