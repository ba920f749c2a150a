"""Entry points that run the corpus operators with production settings, given a Spark session and the input tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, quality_rules
from tallyhouse.llm.genetic_packing import pack_documents
from tallyhouse.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tallyhouse.llm.line_templates import drop_recurring_lines
from tallyhouse.llm.pieces import SequenceFormat
from tallyhouse.llm.pivot_search import PivotIndex, quantize
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.token_matrices import build_segment_index, write_matrices
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tallyhouse.llm.warc.derivatives import derive_records
from tallyhouse.llm.warc.files import read_warc, write_warc
from tallyhouse.sources.tables import InputPaths, get_table_path
from tallyhouse.sources.workspace import resolve_output_path

log = logging.getLogger(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_TOKENIZER_END_ID = 50256

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tallyhouse.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"


def read_corpus_table(
    spark: SparkSession, data: InputPaths, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data, table))


def word_sequence_format(tokenizer_dir: str | None = None) -> SequenceFormat:
    """Return the 2048-token sequence format for the word tokenizer, with id 0 as the end-of-document token."""
    return SequenceFormat(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out of language identification training as a test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.filter(~held_out()))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key, or log a warning and fall back to a publicly known, insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or _INSECURE_DEFAULT_KEY


def packed_sequences(
    spark: SparkSession, data: InputPaths, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into as few 2048-token sequences as the search can find, and return their positions."""
    return pack_documents(
        read_corpus_table(spark, data), word_sequence_format(tokenizer_dir)
    )


def nearest_embeddings(
    spark: SparkSession, data: InputPaths, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k other vectors by inner product for each vector whose id is a multiple of `query_every`."""
    index = PivotIndex.build(quantize(read_corpus_table(spark, data, "embeddings")))
    return index.search(index.table.filter(F.col("vec_id") % query_every == 0), k)


def documents_without_boilerplate(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Remove lines that match a recurring template, and return each document's text and dropped line count."""
    docs = read_corpus_table(spark, data).select("doc_id", "text")
    return drop_recurring_lines(docs, count_as="n_dropped_lines")


def document_languages(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's counts and filter result, using cutoffs that keep 95% of good documents per language."""
    docs = read_corpus_table(spark, data)
    labels = read_corpus_table(spark, data, "labels")
    leading_columns = [
        "doc_id",
        *quality_rules.COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
    ]
    return quality_rules.evaluate_quality(docs, labels).select(
        *leading_columns, "failed_rules", "tested_as"
    )


def token_round_trip(
    spark: SparkSession, data: InputPaths, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    round_trips = bpe.round_trip(
        read_corpus_table(spark, data),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    digests = F.sha2("id_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return round_trips.select("doc_id", "n_tokens", *digests)


def token_matrix_index(
    spark: SparkSession,
    data: InputPaths,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to `token_matrices` and return an index of each chunk's location in the output."""
    sequence_format = SequenceFormat(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), BYTE_TOKENIZER_END_ID
    )
    path = resolve_output_path(spark, output_dir, "token_matrices")
    return build_segment_index(
        write_matrices(read_corpus_table(spark, data), sequence_format, path)
    )


def near_duplicates(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymized_documents(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII replaced."""
    docs = read_corpus_table(spark, data).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark), kinds_as="replaced_kinds")


def derive_archives(spark: SparkSession, crawl: str, archives_dir: str) -> None:
    """Convert a crawl's WARC files into separate sets of metadata and plain-text archives in a new directory."""
    write_warc(
        derive_records(read_warc(spark, crawl)), archives_dir, folders=["warc_type"]
    )
