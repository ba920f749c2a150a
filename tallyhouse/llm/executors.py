"""Helpers for running Python on executors: code distribution and size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.session import set_default_conf
from tallyhouse.sources.folders import ScratchFolder, qualify_path, write_file
from tallyhouse.sources.workspace import get_shared_folder

# Vectorized text processing uses tens of bytes of memory per byte of input.
MAX_BATCH_BYTES = 1 << 20

_initialized_app_ids: set[str] = set()
_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at `MAX_BATCH_BYTES` unless a limit is already set.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap and in Python.
    """
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES
    )
    _ship_code(spark)


def _ship_code(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later."""
    package_dir = Path(tallyhouse.__file__).parent
    with _lock:
        # If the package is not a directory, it came from an archive that spark-submit already distributed.
        if (
            spark.sparkContext.applicationId in _initialized_app_ids
            or not package_dir.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{ScratchFolder.until_exit(spark, get_shared_folder(spark)).path}/tallyhouse-code.zip"
        write_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _initialized_app_ids.add(spark.sparkContext.applicationId)


def slice_by_size(
    values: pa.Array, sizes: pa.Array, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total size is at most `limit` plus the size of one element."""
    element_sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(element_sizes) - element_sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[pa.StringArray], pa.Array],
    text: Column,
    result_type: str,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF, producing one result per row.

    `batch_fn` receives complete, non-null, valid UTF-8 strings in batches of about 1 MB.
    """
    prepare_executors(spark)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(texts, pc.binary_length(texts)):
                yield batch_fn(batch_slice.cast(pa.string()))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return process_batches.asNondeterministic()(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def get_text_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets that delimit each string."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
