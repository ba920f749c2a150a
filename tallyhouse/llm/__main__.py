"""Command-line entry point for the corpus jobs: `python -m tallyhouse.llm --help`."""

import sys

from tallyhouse import cli
from tallyhouse.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.derive_archives,
        queries.document_languages,
        queries.document_quality,
        queries.documents_without_boilerplate,
        queries.near_duplicates,
        queries.pseudonymized_documents,
        queries.token_round_trip,
        queries.packed_sequences,
        queries.token_matrix_index,
        queries.nearest_embeddings,
    )
}

if __name__ == "__main__":
    sys.exit(cli.main(jobs=JOBS))
