"""Test that corpus operators that shuffle return the same rows after shuffle file loss."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.genetic_packing import GeneticSearchSettings, pack_documents
from tallyhouse.llm.pivot_search import PivotIndex, quantize
from tallyhouse.llm.token_matrices import pack_matrices, build_segment_index
from tests.helpers import collect_sorted_tuples
from tests.losses import run_with_shuffle_file_loss


def packing_in_many_shards(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample)
    return pack_documents(
        docs_df,
        queries.word_sequence_format(),
        GeneticSearchSettings(shard_pieces=64, generations=5),
    )


def matrices_in_many_shards(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample)
    return build_segment_index(
        pack_matrices(docs_df, queries.word_sequence_format(), shard_bytes=20_000)
    )


def search_in_many_tiles(spark, sample):
    index = PivotIndex.build(
        quantize(queries.read_corpus_table(spark, sample, "embeddings")), block_rows=50
    )
    return index.search(index.table, 5)


JOBS = [
    packing_in_many_shards,
    matrices_in_many_shards,
    search_in_many_tiles,
    queries.documents_without_boilerplate,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicates,
]


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_file_loss_does_not_change_results(spark, sample, job):
    assert run_with_shuffle_file_loss(spark, job, sample) == collect_sorted_tuples(
        job(spark, sample)
    )
