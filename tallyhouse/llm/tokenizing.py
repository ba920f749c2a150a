"""Cached tokenization that encodes each distinct word once per worker instead of once per occurrence.

Texts are split into chunks at boundaries where the tokenizer itself would split. Only cache misses are
encoded; the token ids of all other chunks are gathered with Arrow.
"""

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import get_text_buffers

ID_TYPE = np.dtype("<u4")

_ID_LIST = pa.list_(pa.int32())

ChunkEncoder = Callable[[str], list[int]]

# The cache uses about 40 bytes per chunk. When full it evicts the newer half, as the older has the most common chunks.
_CACHED_CHUNKS = 800_000
_MAX_CACHED_CHUNK_LENGTH = 48
_CACHE_PARTS = 256

_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_PUNCTUATION = '.,!?;:#$%&*+=()"-'
_SPECIAL_TOKEN_STARTS = ("<", "[")

# Pre-tokenizer and normalizer steps that need no context across whitespace or word-to-punctuation boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _byte_class(*byte_groups: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in byte_groups for byte in group])


_IS_LETTER = _byte_class(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_class(_PUNCTUATION.encode())
_IS_WHITESPACE = _byte_class(b" \n")
# UTF-8 lead bytes that cannot start whitespace; multi-byte whitespace starts with C2, E1, E2 or E3.
# Special token prefixes are excluded too: whitespace before a special token is treated as the end of a text.
_IS_VISIBLE = _byte_class(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
_IS_VISIBLE &= ~_byte_class(*map(str.encode, _SPECIAL_TOKEN_STARTS))
_SPLIT_BETWEEN = (
    _IS_LETTER[:, None] & _IS_PUNCTUATION
    | np.equal(range(256), ord("\n"))[:, None] & _IS_VISIBLE
)
_SPLIT_BEFORE = _IS_WHITESPACE[:, None] & _IS_VISIBLE


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def supports_chunking(config: dict) -> bool:
    """Return whether splitting a text at `chunk_bounds` is known to leave its token ids unchanged."""
    for token in config["added_tokens"]:
        content = token["content"]
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        delimiters = set(content) & set(string.whitespace + _PUNCTUATION)
        if needs_context or delimiters or not content.startswith(_SPECIAL_TOKEN_STARTS):
            return False
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if pre_tokenizer.get("type") == "ByteLevel":
        return (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not steps
        )
    all_steps_local = all(step in _LOCAL_NORMALIZERS for step in steps)
    return all_steps_local and pre_tokenizer.get("pretokenizers") == _WORD_SPLITTERS


def chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Texts are split before the last space or newline preceding a word, after it too if it is a newline, and
    between a letter and following punctuation.
    """
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(byte_pairs)] = _SPLIT_BEFORE.take(byte_pairs)
    # Do not split before a text's final whitespace byte: the following word belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1 : len(byte_pairs) + 1] |= _SPLIT_BETWEEN.take(byte_pairs)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


class CachedEncoder:
    """Encodes texts as lists of token ids, caching the ids per chunk."""

    def __init__(self, encode_chunk: ChunkEncoder, in_chunks: bool):
        self._encode_chunk = encode_chunk
        self._in_chunks = in_chunks
        self._known = pa.schema({"chunk": pa.string(), "ids": _ID_LIST}).empty_table()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        data, text_offsets = get_text_buffers(texts)
        chunk_offsets = (
            chunk_bounds(data, text_offsets)
            if self._in_chunks
            else np.unique(text_offsets)
        )
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _look_up(self, chunks: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding any cache misses.

        The hash table is built on `chunks`, the smaller side, and probed with the cache entries.
        """
        indices = pc.index_in(self._known["chunk"], chunks)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        new_ids = pa.array(
            map(self._encode_chunk, chunks.take(misses).to_numpy(zero_copy_only=False)),
            _ID_LIST,
        )
        self._remember(pa.table({"chunk": chunks.take(misses), "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, entries: pa.Table) -> None:
        retained = (
            self._known
            if len(self._known) < _CACHED_CHUNKS
            else self._known[: _CACHED_CHUNKS // 2]
        )
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["chunk"]), _MAX_CACHED_CHUNK_LENGTH)
        )
        self._known = pa.concat_tables([retained, cacheable])
        if self._known["ids"].num_chunks > _CACHE_PARTS:
            self._known = self._known.combine_chunks()


class LibraryChunkEncoder:
    """A `ChunkEncoder` for any Hugging Face `tokenizers` file, with truncation and padding disabled.

    Plain ASCII words known not to be split by the pre-tokenizer go directly to the model, at a third of the cost.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        fast_path_chars = (
            f" {string.ascii_letters}"
            if supports_chunking(json.loads(config_json))
            else ""
        )
        self._spelling = {
            ord(char): self._as_the_model_sees(char) for char in fast_path_chars
        }

    def __call__(self, chunk: str) -> list[int]:
        if self._spelling and _PLAIN_WORD.fullmatch(chunk):
            return [
                token.id
                for token in self._model.tokenize(chunk.translate(self._spelling))
            ]
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def _as_the_model_sees(self, char: str) -> str:
        if self._tokenizer.normalizer:
            char = self._tokenizer.normalizer.normalize_str(char)
        return "".join(
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(char)
        )


_worker_encoder_cache: dict[tuple[str, Callable], CachedEncoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file read on the driver and broadcast to executors. Its size is bounded by the vocabulary."""

    definition: Broadcast
    digest: str
    in_chunks: bool
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        largest_id = max([*ids, *(token["id"] for token in config["added_tokens"])])
        digest = sha256(config_json.encode()).hexdigest()
        return cls(
            spark.sparkContext.broadcast(config_json),
            digest,
            supports_chunking(config),
            largest_id,
        )

    def encoder(
        self, kind: Callable[[str], ChunkEncoder] = LibraryChunkEncoder
    ) -> CachedEncoder:
        """Return this worker's encoder. It is reused across tasks, and only the most recent one is cached."""
        key = (self.digest, kind)
        if key not in _worker_encoder_cache:
            _worker_encoder_cache.clear()
            _worker_encoder_cache[key] = CachedEncoder(
                kind(self.definition.value), self.in_chunks
            )
        return _worker_encoder_cache[key]
