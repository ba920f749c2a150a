"""Read and write UTF-8 CSV per RFC 4180: quotes are escaped by doubling, and quoted fields may span lines.

A first pass over the physical lines detects each file's header, line separator and any multiline records.
Files without multiline records are parsed in splits, regardless of size. Each multiline file is read by a
single task unless it exceeds `ONE_TASK_BYTES`, in which case records are reassembled using a running quote
count. Reassembly requires shuffles, and falls back to one task per file if the quoting is malformed.
"""

import csv
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import DataCheckError, MissingDataError
from tallyhouse.functions.columns import first_match, quoted
from tallyhouse.operators.core.frames import union_by_name
from tallyhouse.operators.core.ranking import with_running_totals, top_n_per_group
from tallyhouse.sources.schemas import Schema, to_ddl
from tallyhouse.sources.workspace import store

ONE_TASK_BYTES = 1 << 30

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_INFERRED_TYPES = ("bigint", "double", "string")

_FILE_PATH_COLUMN = "_metadata.file_path"
_FIELD_PATTERN = r"""(?:(?:"[^"]*+")++|[^",\r]*+)"""


@dataclass(frozen=True)
class _CsvLayout:
    """Detected layout of a CSV file. `line_end` is None if all records are single-line (LF or CRLF)."""

    header: tuple[str, ...]
    line_end: str | None
    needs_joining: bool = False


def _build_reader(
    spark: SparkSession, header: bool, line_end: str | None
) -> DataFrameReader:
    reader = spark.read.options(**_CSV_OPTIONS, header=header, mode="PERMISSIVE")
    # Set lineSep explicitly: auto-detection can mistake a line break inside a field for the separator.
    return reader.options(multiLine=True, lineSep=line_end) if line_end else reader


def _read_physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `value` with its `file`, sort key (`place`) and a flag for an `odd` quote count."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Gzip files are not splittable, so reassembling their records would not parallelize the read.
    max_single_task_bytes = F.greatest(
        "_metadata.file_block_length", F.lit(ONE_TASK_BYTES)
    )
    return spark.read.text(path, lineSep="\n").select(
        line,
        F.col(_FILE_PATH_COLUMN).alias("file"),
        (F.col("_metadata.file_size") > max_single_task_bytes).alias("is_large"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        (quote_count % 2 == 1).alias("odd"),
    )


def _detect_layouts(
    spark: SparkSession, path: str, has_header: bool
) -> dict[_CsvLayout, list[str]]:
    """Group non-empty files by detected layout. Collects one row per file to the driver."""
    line = F.col("value")
    lines = _read_physical_lines(spark, path)
    is_multiline = F.col("odd") | F.rtrim(line, F.lit("\r")).contains("\r")
    # Only the first line per group is needed, plus the second odd-quote line, which closes the record the first opened.
    flagged_df = lines.filter(~line.isin("", "\r")).withColumn("is_cut", is_multiline)
    sample_df = top_n_per_group(flagged_df, ["file", "odd", "is_cut"], ["place"], 2)
    sample_df = sample_df.filter(F.col("odd") | (F.col("position") == 1))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("place", "value", "odd", "is_cut", "is_large"))
    )

    layouts = defaultdict(list)
    for file_path, (first_row, *other_rows) in (
        sample_df.groupBy("file").agg(sorted_lines).collect()
    ):
        if "\r" in "".join(first_row.value.rstrip("\r").split('"')[::2]):
            raise DataCheckError(
                f"{file_path} ends its lines with a bare carriage return"
            )
        record_end = (
            next((row for row in other_rows if row.odd), first_row)
            if first_row.odd
            else first_row
        )
        line_end = "\r\n" if record_end.value.endswith("\r") else "\n"
        has_multiline_records = first_row.is_cut or any(
            row.is_cut for row in other_rows
        )
        header = tuple(next(csv.reader([first_row.value]))) if has_header else ()
        if has_header and (
            first_row.odd or len({name.lower() for name in header}) < len(header)
        ):
            raise DataCheckError(
                f"the header of {file_path} spans lines or names a column twice"
            )
        layout = (
            _CsvLayout(header, line_end, first_row.is_large)
            if has_multiline_records
            else _CsvLayout(header, None)
        )
        layouts[layout].append(file_path)
    return dict(sorted(layouts.items(), key=lambda entry: min(entry[1])))


def _reassemble_records(lines: DataFrame, layout: _CsvLayout) -> DataFrame | None:
    """Reassemble lines into one `record` per data row, or return None if quotes or line endings are malformed.

    A line ends inside a quoted field if and only if the cumulative quote count at its end is odd.
    """
    line = F.col("value")
    running_odd_count = F.col("odd_running")
    indicator_cols = {
        "odd": F.col("odd").cast("int"),
        "filled": (~line.isin("", "\r")).cast("int"),
    }
    running_totals_df = with_running_totals(
        lines.withColumns(indicator_cols), ["place"], ["file"], list(indicator_cols)
    )
    body_df = running_totals_df.filter(
        F.col("filled_running") > int(bool(layout.header))
    )
    body_df = store(
        body_df.select("file", "position", line, *indicator_cols, running_odd_count),
        "csv-lines",
    )

    starts_in_quotes = (running_odd_count - F.col("odd")) % 2 == 1
    ends_in_quotes = running_odd_count % 2 == 1
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), line, F.when(ends_in_quotes, '"')
    )
    line_end_pattern = r"\r?" if layout.line_end == "\r\n" else ""
    if not body_df.filter(
        ~balanced_line.rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+{line_end_pattern}\z"
        )
    ).isEmpty():
        return None
    grouped_fragments = body_df.filter(starts_in_quotes | ends_in_quotes).groupBy(
        "file", F.ceil(running_odd_count / 2)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", line)))["value"]
    multiline_df = grouped_fragments.agg(
        F.array_join(sorted_lines, "\n").alias("value")
    )
    single_line_df = body_df.filter(
        ~starts_in_quotes & ~ends_in_quotes & (F.col("filled") == 1)
    )
    return union_by_name(
        df.select(F.rtrim(line, F.lit("\r")).alias("record"))
        for df in (single_line_df, multiline_df)
    )


def _read_by_layout(
    spark: SparkSession,
    path: str,
    layouts: dict[_CsvLayout, list[str]],
    schema: str | None = None,
) -> DataFrame:
    def read_layout(layout: _CsvLayout) -> DataFrame:
        column_names = [
            name or f"_c{index}" for index, name in enumerate(layout.header)
        ]
        read_schema = schema or StructType(
            [StructField(name, StringType()) for name in column_names]
        )
        if layout.needs_joining:
            records_df = _reassemble_records(
                _read_physical_lines(spark, path).filter(
                    F.col("file").isin(layouts[layout])
                ),
                layout,
            )
            if records_df is not None:
                parsed_record = F.from_csv(
                    "record", schema or read_schema.toDDL(), _CSV_OPTIONS
                )
                return records_df.select(F.inline(F.array(parsed_record)))
        df = (
            _build_reader(spark, bool(layout.header), layout.line_end)
            .schema(read_schema)
            .csv(path)
        )
        return (
            df
            if len(layouts) == 1
            else df.filter(F.col(_FILE_PATH_COLUMN).isin(layouts[layout]))
        )

    return union_by_name(map(read_layout, layouts))


def read_typed_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read headerless CSV files in the schema's column order. Empty and unparsable fields become null."""
    layouts = _detect_layouts(spark, path, has_header=False) or {
        _CsvLayout((), None): []
    }
    return _read_by_layout(spark, path, layouts, to_ddl(schema))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as string columns. All files must have the same columns, in any order."""
    layouts = _detect_layouts(spark, path, has_header=True)
    column_sets = [set(layout.header) for layout in layouts]
    if not column_sets:
        raise MissingDataError(f"{path} has no header line")
    if mismatched_cols := set.union(*column_sets) - set.intersection(*column_sets):
        raise MissingDataError(
            f"only some files of {path} have a column for {', '.join(sorted(mismatched_cols))}"
        )
    return _read_by_layout(spark, path, layouts)


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    timestamps: Collection[str] = (),
    dates: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with headers, casting the `timestamps` and `dates` columns and inferring the other types.

    Inference scans every row. Spark's built-in inference would misread IDs such as `12d` as numbers.
    """
    raw_df = store(read_text_csv(spark, path), "csv-text")
    explicit_types = dict.fromkeys(timestamps, "timestamp_ntz") | dict.fromkeys(
        dates, "date"
    )
    column_types = explicit_types | _infer_types(
        raw_df, [name for name in raw_df.columns if name not in explicit_types]
    )
    return raw_df.select(
        *[
            quoted(name).try_cast(column_types[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def _infer_types(text: DataFrame, columns: list[str]) -> dict[str, str]:
    if not columns:
        return {}
    max_type_indices = text.agg(
        *[F.max(_required_type_index(quoted(name))) for name in columns]
    ).first()
    return {
        name: "string" if type_index is None else _INFERRED_TYPES[type_index]
        for name, type_index in zip(columns, max_type_indices)
    }


def _required_type_index(value: Column) -> Column:
    is_integer = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return first_match(
        enumerate([is_integer, value.rlike(_NUMBER_PATTERN), value.isNotNull()])
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a directory of CSV part files, overwriting existing output. File name order matches row order."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, header=header)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as CSV with a header and read it back for validation."""
    write_csv(df, path)
    reader = _build_reader(df.sparkSession, header=True, line_end="\n")
    # Use a null sentinel that is never written, so "" stays an empty string and only unquoted empty fields are null.
    return reader.option("nullValue", "\0").schema(df.schema).csv(path)
