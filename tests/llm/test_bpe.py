import json
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.errors import SettingsError
from tallyhouse.llm import bpe, tokenizing
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip
from tallyhouse.llm.tokenizing import (
    CachedEncoder,
    LibraryChunkEncoder,
    supports_chunking,
    resolve_tokenizer_path,
)
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    make_documents_df,
    make_reference_encoder,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*"aZs'.,!-<|1 \n\t\r  　\x1ć̸=Σé😀", "the", "'re", "  ", "<|endoftext|>"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize(
    "name, kind",
    [
        (BYTE_TOKENIZER, bpe.MergeEncoder),
        (BYTE_TOKENIZER, LibraryChunkEncoder),
        (WORD_TOKENIZER, LibraryChunkEncoder),
    ],
)
def test_cached_chunk_encoding_matches_full_text_encoding(name, kind):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    reference_encode = make_reference_encoder(name)
    assert supports_chunking(json.loads(tokenizer_json))
    encoder = CachedEncoder(kind(tokenizer_json), in_chunks=True)

    @settings(max_examples=500, deadline=None, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    @example(["\n\n", "a", "\n\n<|endoftext|>"])
    def assert_matches_reference(texts):
        assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()
    all_short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("s'. \n\u00a0", repeat=length)
    ]
    assert encoder(pa.array(all_short_texts)).to_pylist() == list(
        map(reference_encode, all_short_texts)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", 100)
    monkeypatch.setattr(tokenizing, "_CACHE_PARTS", 2)
    encoder = CachedEncoder(lambda chunk: list(chunk.encode()), in_chunks=True)
    for text in (generate_text(seed % 9, 30) for seed in range(40)):
        assert encoder(pa.array([text])).to_pylist() == [list(text.encode())]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_config)
    texts = ["one, two\nthree", ""]
    encoder = CachedEncoder(
        LibraryChunkEncoder(tokenizer_json), supports_chunking(tokenizer_config)
    )
    assert encoder(pa.array(texts)).to_pylist() == [
        Tokenizer.from_str(tokenizer_json).encode(text).ids for text in texts
    ]


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [123]
    assert bpe.merge_symbols([1, 1, 1], merges) == [11, 1]
    assert bpe.merge_symbols([1, 1, 2], merges) == [1, 12]
    assert bpe.merge_symbols([], merges) == []
    assert bpe.merge_symbols([1] * 200_001, merges) == [11] * 100_000 + [1]


def test_edge_case_rows_match_reference_encoding_and_round_trip(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    reference_encode = make_reference_encoder(BYTE_TOKENIZER)
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    decoded_df = bpe.decode(bpe.encode(docs_df, path), path)
    assert decoded_df.columns == docs_df.columns
    rows = [(row.doc_id, row.text, tuple(row.ids)) for row in decoded_df.collect()]
    assert_same_rows(
        rows,
        [
            (doc_id, text or "", tuple(reference_encode(text)))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_decoding_unknown_ids_and_truncated_characters_matches_reference(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    truncated_ids = make_reference_encoder(BYTE_TOKENIZER)("a😀")[:-1]
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([64, 60_000, None, -1, 65],), (None,)], "ids array<int>"
    )
    assert [row.text for row in bpe.decode(ids_df, path).collect()] == [
        Tokenizer.from_file(path).decode(truncated_ids),
        "ab",
        "",
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        bpe.round_trip(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER)).first().decoded
        == "a�b"
    )


def test_empty_input_returns_no_rows_and_word_tokenizer_is_rejected(spark):
    assert (
        bpe.round_trip(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(SettingsError):
        bpe.encode(make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query_matches_reference_hashes_without_shuffle(
    spark, sample, sample_documents
):
    reference_encode = make_reference_encoder(BYTE_TOKENIZER)
    expected = []
    for doc_id, row in sample_documents.items():
        ids = reference_encode(row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = token_round_trip(spark, sample)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result_df.collect(), expected)
