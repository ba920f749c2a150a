"""Ingestion of extracts from external systems, using either schema inference or a declared input schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SettingsError
from tallyhouse.operators.core.frames import union_by_name, union_with_labels
from tallyhouse.operators.profiling import profile_columns, profile_nulls
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_inferred_csv, read_text_csv
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.tables import (
    conform_to_schema,
    get_table_path,
    normalize_column_names,
)
from tallyhouse.sources.workspace import scope, write_table

TIMESTAMP_COLUMNS = ("first_ts", "event_ts", "session_start", "session_end", "event_dt")
DATE_COLUMNS = ("first_dt", "dt")


def load_extracts(
    spark: SparkSession,
    extracts: Mapping[str, str],
    tables_dir: str,
    timestamps: tuple[str, ...] = TIMESTAMP_COLUMNS,
    dates: tuple[str, ...] = DATE_COLUMNS,
) -> DataFrame:
    """Load each named CSV extract into a typed Parquet table and return a profile of the loaded columns."""

    def load_extract(table: str) -> DataFrame:
        with scope(spark):
            typed_df = read_inferred_csv(spark, extracts[table], timestamps, dates)
            return profile_columns(
                write_table(typed_df, get_table_path(tables_dir, table))
            )

    profiles = run_concurrently(
        spark, [partial(load_extract, table) for table in extracts]
    )
    return union_with_labels(dict(zip(extracts, profiles)), "table_name")


def import_table(
    spark: SparkSession,
    table: str,
    sources: tuple[str, ...],
    tables_dir: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import source files into a declared input table and return its null profile.

    Paths ending in `.parquet` are read as Parquet, and all others as CSV with a header. Columns missing
    from some sources are filled with nulls, and values that cannot be cast to the declared type become null.
    """
    if table not in INPUT_SCHEMAS:
        raise SettingsError(f"{table} is not one of {', '.join(INPUT_SCHEMAS)}")

    def read_source(path: str) -> DataFrame:
        df = (
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else read_text_csv(spark, path)
        )
        return normalize_column_names(
            df.withColumnsRenamed(dict(renames or {})), INPUT_SCHEMAS[table]
        )

    conformed_df = conform_to_schema(
        union_by_name(map(read_source, sources)), INPUT_SCHEMAS[table]
    )
    return profile_nulls(write_table(conformed_df, get_table_path(tables_dir, table)))
