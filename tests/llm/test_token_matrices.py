import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.pieces import SequenceFormat
from tallyhouse.llm.queries import (
    BYTE_TOKENIZER,
    BYTE_TOKENIZER_END_ID,
    token_matrix_index,
)
from tallyhouse.llm.token_matrices import (
    PADDING,
    Block,
    best_fit_decreasing,
    pack_matrices,
    build_segment_index,
)
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_reference_encoder,
    make_edge_case_rows,
    with_conflicting_columns,
)


def expected_pieces(texts, capacity, end_id):
    encode = make_reference_encoder(BYTE_TOKENIZER)
    for doc_id, text in texts:
        ids = (*encode(text), end_id)
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, ids[start : start + capacity]


def extract_stored_pieces(records, capacity, end_id):
    """Yield each non-padding piece, asserting that position IDs reset per segment and no segment spans rows."""
    for block in map(Block.from_record, records):
        assert (
            block.input_ids.shape == block.position_ids.shape
            and block.input_ids.shape[1] == capacity
        )
        assert set(range(0, block.input_ids.size + 1, capacity)) <= set(
            block.cu_seqlens
        )
        boundaries = block.cu_seqlens[1:-1]
        ids, positions = (
            np.split(values.ravel(), boundaries)
            for values in (block.input_ids, block.position_ids)
        )
        for doc_id, piece, token_ids, position_ids in zip(
            block.doc_ids, block.pieces, ids, positions, strict=True
        ):
            assert position_ids.tolist() == list(range(len(token_ids)))
            if piece == PADDING:
                assert set(token_ids) == {end_id}
            else:
                yield doc_id, piece, tuple(token_ids.tolist())


@pytest.mark.parametrize("seed", range(20))
def test_segment_tree_bin_packing_matches_linear_search(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 8, 64, 100])
    lengths = [rng.randint(1, capacity) for _ in range(200)]
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(bins, [])) == list(range(200))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


@pytest.mark.parametrize(
    "end_id, id_type", [(BYTE_TOKENIZER_END_ID, np.uint16), (70_000, np.uint32)]
)
def test_packing_preserves_all_tokens_of_edge_case_rows(spark, end_id, id_type):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    records = pack_matrices(
        docs_df,
        SequenceFormat(resolve_tokenizer_path(BYTE_TOKENIZER), end_id, 100),
        10_000,
    ).collect()
    assert (
        len({record.shard for record in records}) > 1
        and Block.from_record(records[0]).input_ids.dtype == id_type
    )
    assert_same_rows(
        extract_stored_pieces(records, 100, end_id),
        expected_pieces(make_edge_case_rows(), 100, end_id),
    )


def test_empty_input_returns_no_blocks(spark):
    blocks_df = pack_matrices(
        make_documents_df(spark, []),
        SequenceFormat(resolve_tokenizer_path(BYTE_TOKENIZER), 0),
    )
    assert build_segment_index(blocks_df).collect() == []


def test_output_is_readable_without_spark_and_matches_segment_index(
    spark, sample, sample_documents, tmp_path
):
    index = token_matrix_index(spark, sample, output_dir=str(tmp_path)).collect()
    records = pq.read_table(tmp_path / "token_matrices").to_pylist()
    texts = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    expected = list(expected_pieces(texts, 2048, BYTE_TOKENIZER_END_ID))
    assert_same_rows(
        extract_stored_pieces(records, 2048, BYTE_TOKENIZER_END_ID), expected
    )

    matrices = {
        (record["shard"], record["block"]): Block.from_record(record).input_ids
        for record in records
    }
    segments = [
        matrices[row.shard, row.block][row.row, row.offset :][: row.length]
        for row in index
    ]
    assert_same_rows(
        [
            (row.doc_id, row.piece, tuple(ids.tolist()))
            for row, ids in zip(index, segments)
        ],
        expected,
    )
    assert [row.ids_crc32 for row in index] == [
        zlib.crc32(ids.astype("<u4")) for ids in segments
    ]
    assert sum(map(len, segments)) > 0.99 * sum(
        matrix.size for matrix in matrices.values()
    )
