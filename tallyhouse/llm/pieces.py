"""Tokenize documents and split them into pieces that each fit in one training sequence."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import map_text_batches
from tallyhouse.llm.tokenizing import ID_TYPE, SharedTokenizer

_PIECES_TYPE = (
    "array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: binary>>"
)
_PIECE_ARROW_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence settings: the path to a `tokenizers` file, the end-of-document token id and the length in tokens."""

    tokenizer_path: str
    end_id: int
    capacity: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.end_id < 0:
            raise SettingsError(
                "the capacity must be positive and the closing id not negative"
            )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    sequence_format: SequenceFormat,
    id_type: str | None = None,
) -> DataFrame:
    """Return one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32` and `ids`.

    Each text is tokenized in full and terminated with `end_id`, so a null or empty text has one token.
    Only documents that exceed the capacity are split, into full-length pieces and a remainder. `ids` holds
    the token ids serialized as the NumPy dtype `id_type`, or null if no dtype is given.
    """
    capacity = sequence_format.capacity
    end_id = sequence_format.end_id

    def build_piece(ids: np.ndarray, start: int) -> tuple:
        piece_ids = ids[start : start + capacity]
        id_bytes = piece_ids.astype(id_type).tobytes() if id_type else None
        return start // capacity, start, len(piece_ids), zlib.crc32(piece_ids), id_bytes

    def tokenize_and_split(texts: pa.StringArray) -> pa.ListArray:
        encoded = tokenizer.encoder()(texts)
        end_offsets = encoded.offsets.to_numpy()[1:]
        terminated_ids = np.insert(
            encoded.values.to_numpy().astype(ID_TYPE), end_offsets, end_id
        )
        ids_per_doc = np.split(
            terminated_ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
        )
        pieces_per_doc = [
            [build_piece(ids, start) for start in range(0, len(ids), capacity)]
            for ids in ids_per_doc
        ]
        return pa.array(pieces_per_doc, pa.list_(_PIECE_ARROW_TYPE))

    pieces = map_text_batches(
        docs.sparkSession, tokenize_and_split, F.col("text"), _PIECES_TYPE
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )
