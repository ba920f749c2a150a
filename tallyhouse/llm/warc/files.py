"""Read and write WARC files with Spark's text source, using the record delimiter as the line separator.

The text source streams its input, supports every file system, decompresses gzip and commits output safely.
Uncompressed files are splittable; each gzip file is read by one task, which suits crawls with many files.
"""

import gzip
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import MAX_BATCH_BYTES, prepare_executors
from tallyhouse.llm.warc.records import BLANK_LINE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import glob_paths, rename_file

_BLANK_LINE_BYTES = BLANK_LINE.encode()
_RECORD_PREFIX = b"WARC/1."
_SEPARATOR = _BLANK_LINE_BYTES + _RECORD_PREFIX
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})")
# Limit the lookahead per record so that an incorrect Content-Length cannot exhaust memory.
_MAX_REASSEMBLED_BYTES = 128 << 20
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_GZIP_LEVEL = 6

_RECORD_SCHEMA = pa.schema({"record": pa.binary()})
_SPLIT_KEY_FIELDS = {"file": pa.string(), "split": pa.int64()}
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"size": pa.int64(), "spans": pa.list_(pa.list_(pa.int64()))}
)
_BOUNDARY_SPANS_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"seams": pa.list_(pa.list_(pa.int64()))}
)
_BOUNDARY_PART_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"seam": pa.int64(), "offset": pa.int64(), "part": pa.binary()}
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip WARC files under `path` into a binary `record` column.

    Malformed records are returned as is. A record whose block embeds another archive is read as several
    parts and reassembled using its Content-Length. An input split of a plain file may end inside such a
    record, so a first pass finds the spans that cross split boundaries, and only their parts are shuffled.
    """
    prepare_executors(spark)
    parts_df = spark.read.text(path, lineSep=_SEPARATOR.decode()).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("part"),
    )
    is_gzip = F.col("file").endswith(".gz")
    plain_df = _pin_input_splits(parts_df.where(~is_gzip))
    boundary_spans = _find_boundary_spans(plain_df)

    def reassemble_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split_key, rows in _iter_row_groups(batches, "file", "split"):
            for span_id, group in groupby(
                _locate_parts(rows, boundary_spans.get(split_key, ())), itemgetter(0)
            ):
                if span_id is None:
                    yield from zip(_reassemble_records(part for _, _, part in group))

    def extract_boundary_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split_key, rows in _iter_row_groups(batches, "file", "split"):
            yield from (
                split_key + row
                for row in _locate_parts(rows, boundary_spans.get(split_key, ()))
                if row[0] is not None
            )

    def reassemble_across_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in _iter_row_groups(batches, "file", "seam"):
            yield from zip(_reassemble_records(row["part"] for row in rows))

    records_df = _map_partitions_in_arrow(
        plain_df.union(parts_df.where(is_gzip)),
        reassemble_within_splits,
        _RECORD_SCHEMA,
    )
    if not boundary_spans:
        return records_df
    boundary_df = _map_partitions_in_arrow(
        plain_df, extract_boundary_parts, _BOUNDARY_PART_SCHEMA
    ).repartition("file", "seam")
    sorted_df = boundary_df.sortWithinPartitions("file", "seam", "split", "offset")
    return records_df.union(
        _map_partitions_in_arrow(sorted_df, reassemble_across_splits, _RECORD_SCHEMA)
    )


def write_warc(
    records_df: DataFrame,
    path: str,
    compression: str = "gzip",
    folders: Sequence[str] = (),
) -> None:
    """Write each non-null `record` to a new directory, partitioned by the `folders` columns.

    Each partition produces one archive. "gzip" compression writes a `.warc.gz` file with one gzip member
    per record, which archive tools need to seek to a record; "none" writes a plain `.warc` file.
    """
    if compression not in _SUFFIXES:
        raise SettingsError(
            f"the compression of an archive is one of {', '.join(_SUFFIXES)}"
        )
    spark = records_df.sparkSession
    record = F.col("record").cast("binary")
    line, line_sep = (
        (_gzip_lines(spark, record), "\0")
        if compression == "gzip"
        else (record, BLANK_LINE)
    )
    lines_df = records_df.where(record.isNotNull()).select(
        line.cast("string").alias("record"), *folders
    )
    lines_df.write.partitionBy(*folders).text(
        path, compression="none", lineSep=line_sep
    )

    part_files = glob_paths(spark, f"{path}/{'*/' * len(folders)}part-*.txt")
    renames = {
        file: file.removesuffix(".txt") + _SUFFIXES[compression] for file in part_files
    }
    run_concurrently(
        spark, [partial(rename_file, spark, *paths) for paths in renames.items()]
    )


def _gzip_lines(spark: SparkSession, record: Column) -> Column:
    prepare_executors(spark)

    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(map(_gzip_line, records.to_pylist()), pa.binary())

    return compress(record)


def _gzip_line(record: bytes) -> bytes:
    """Compress a record to a gzip member, omitting the final zero byte that the writer adds as the line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for 16 MB or more, in which
    case an empty member is appended.
    """
    member = gzip.compress(record + _BLANK_LINE_BYTES, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _pin_input_splits(df: DataFrame) -> DataFrame:
    """Keep input splits stable across actions. Spark would otherwise recompute them from the current core count."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _iter_row_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )


def _map_partitions_in_arrow(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition, batching its output tuples by the total length of their last column."""

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*results))), schema=schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for result in func(batches):
            results.append(result)
            size += len(result[-1])
            if size > MAX_BATCH_BYTES:
                yield to_record_batch(results)
                results, size = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def _find_boundary_spans(parts_df: DataFrame) -> dict[tuple[str, int], list[list[int]]]:
    """Map each (file, split) to the id, start and end of the boundary spans that overlap it (at most two).

    A part shorter than its declared size starts a span covering the parts that could complete it. Overlapping
    spans are merged, so no record crosses the edge of a span. A boundary span overlaps more than one split.
    """

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split_key, rows in _iter_row_groups(batches, "file", "split"):
            spans, end = [], 0
            for row in rows:
                record = _ensure_record_prefix(row["part"])
                start = end
                end = end + len(row["part"]) + len(_SEPARATOR)
                if (
                    0
                    < (missing_bytes := _declared_record_size(record) - len(record))
                    < _MAX_REASSEMBLED_BYTES
                ):
                    _add_span(spans, start, end + missing_bytes)
            yield *split_key, end, spans

    def find_crossing_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file, splits in _iter_row_groups(batches, "file"):
            spans, split_start = [], 0
            for split in splits:
                for start, end in split["spans"]:
                    _add_span(spans, split_start + start, split_start + end)
                split_end = split_start + split["size"]
                if boundary_spans := [
                    [start, start - split_start, end - split_start]
                    for start, end in spans
                    if start < split_start or end > split_end
                ]:
                    yield file, split["split"], boundary_spans
                spans, split_start = [
                    span for span in spans if span[1] > split_end
                ], split_end

    summary_df = (
        _map_partitions_in_arrow(parts_df, summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .repartition("file")
        .sortWithinPartitions("file", "split")
    )
    return {
        (file, split): spans
        for file, split, spans in _map_partitions_in_arrow(
            summary_df, find_crossing_spans, _BOUNDARY_SPANS_SCHEMA
        ).collect()
    }


def _add_span(spans: list[list[int]], start: int, end: int) -> None:
    if spans and start < spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], end)
    else:
        spans.append([start, end])


def _locate_parts(
    rows: Iterable[dict], boundary_spans: Sequence[list[int]]
) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield (boundary span id or None, offset, part) for each part of a split."""
    offset = 0
    for row in rows:
        yield next(
            (
                span_id
                for span_id, start, end in boundary_spans
                if start <= offset < end
            ),
            None,
        ), offset, row["part"]
        offset += len(row["part"]) + len(_SEPARATOR)


def _ensure_record_prefix(part: bytes) -> bytes:
    return part if part.startswith(_RECORD_PREFIX) else _RECORD_PREFIX + part


def _declared_record_size(record: bytes) -> int:
    header_end = record.find(_BLANK_LINE_BYTES)
    length_match = _CONTENT_LENGTH.search(record, 0, max(header_end, 0))
    return (
        header_end + len(_BLANK_LINE_BYTES) + int(length_match[1])
        if length_match
        else len(record)
    )


def _reassemble_records(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Yield records from delimited parts, joining parts only if they match the declared size exactly."""
    parts, lookahead = iter(parts), deque()
    while lookahead or (lookahead := deque(islice(parts, 1))):
        record = _ensure_record_prefix(lookahead.popleft())
        declared_size = _declared_record_size(record)
        consumed = []
        missing_bytes = declared_size - len(record)
        while 0 < missing_bytes < _MAX_REASSEMBLED_BYTES and (
            lookahead or (lookahead := deque(islice(parts, 1)))
        ):
            consumed.append(lookahead.popleft())
            missing_bytes -= len(_SEPARATOR) + len(consumed[-1])
        candidate = _SEPARATOR.join([record, *consumed])
        # The last record of a file still has its trailing blank lines.
        if missing_bytes <= 0 and not candidate[declared_size:].strip():
            yield candidate[:declared_size]
        else:
            lookahead.extendleft(reversed(consumed))
            yield record
