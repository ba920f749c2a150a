"""Checkpoints of pipeline stages that persist across Spark applications, so a failed run can resume."""

from collections.abc import Callable
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import glob_paths, write_file
from tallyhouse.sources.workspace import scope

_COMPLETION_MARKER = "/_FINISHED"


def load_or_compute_stage(
    docs: DataFrame, compute: Callable[[], DataFrame], checkpoint_dir: str
) -> DataFrame:
    """Load the stage result for `docs` from `checkpoint_dir`, or run `compute` and save it if there is none.

    `docs` must be read from files. Checkpoints are keyed by the paths, sizes and modification times of those files,
    so changed input is recomputed. Code and config changes are not detected and require a new directory. Each attempt
    writes to its own subdirectory; incomplete attempts are ignored, and nothing is overwritten or deleted.
    """
    spark = docs.sparkSession
    attempts_dir = f"{checkpoint_dir}/input-{_fingerprint_input_files(docs)}"
    if marker_paths := glob_paths(spark, f"{attempts_dir}/*{_COMPLETION_MARKER}"):
        return spark.read.parquet(marker_paths[0].removesuffix(_COMPLETION_MARKER))
    path = f"{attempts_dir}/attempt-{uuid4().hex}"
    with scope(spark):
        compute().write.parquet(path)
    write_file(spark, path + _COMPLETION_MARKER, b"")
    return spark.read.parquet(path)


def _fingerprint_input_files(docs: DataFrame) -> str:
    metadata_columns = [
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    ]
    file_hashes = docs.select(F.xxhash64(*metadata_columns).alias("file")).distinct()
    (combined_hash,) = file_hashes.agg(F.bit_xor("file")).first()
    return sha256(f"{combined_hash} {docs.schema.json()}".encode()).hexdigest()[:16]
