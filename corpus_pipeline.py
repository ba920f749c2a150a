"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns. `docs` is the only table that a stage reads.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.tallyhouse.pseudonyms.secret=KEY \
        corpus_pipeline.py TABLES OUTPUT [--stages-dir FOLDER]
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.genetic_packing import pack_documents
from tallyhouse.llm.language_id import filter_identified_documents
from tallyhouse.llm.line_templates import drop_recurring_lines
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.saved_stages import load_or_compute_stage
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import release, materialize_result


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not identified as a single language from `lang`."""
    return filter_identified_documents(docs, queries.train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring lines only in their first document, so each near-duplicate group retains one intact copy."""
    return _refresh_n_chars(drop_recurring_lines(docs, keep_first=True))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def pii_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. No rows are dropped."""
    return _refresh_n_chars(pseudonymize(docs, queries.get_pseudonym_key(spark)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 2048-token sequence."""
    return pack_documents(docs, queries.word_sequence_format())


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("pii_pseudonyms", pii_pseudonyms),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result before releasing the previous one."""
    source_df = docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        if previous_df is not source_df:
            release(previous_df)
    return docs


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each result in `stages_dir` and skip stages that have already completed."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute_stage(
            docs, partial(stage, spark, docs, sf_dir), f"{stages_dir}/{name}"
        )
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current `text`."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--stages-dir",
        help="keep each stage's result here, so that a failed run can be resumed",
    )
    options = parser.parse_args()
    apply_stages = (
        partial(resume, stages_dir=options.stages_dir) if options.stages_dir else run
    )
    apply_stages(build_session("corpus pipeline"), options.tables).write.parquet(
        options.output
    )
