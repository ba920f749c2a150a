"""Parquet input tables, read with their declared schemas."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingDataError, SettingsError
from tallyhouse.sources.schemas import INPUT_SCHEMAS, Schema, to_ddl

InputPaths = str | Mapping[str, str]
"""A directory containing `<table>.parquet` for each table, or a mapping from table name to path."""

# Exports that passed through a DataFrame library store nullable IDs as floats, with NaN for null.
_LOOSELY_TYPED_TABLES = {"invoice_lines"}


def get_table_path(input_paths: InputPaths, table: str) -> str:
    if not isinstance(input_paths, Mapping):
        return f"{input_paths}/{table}.parquet"
    if table not in input_paths:
        raise SettingsError(f"no path was given for the table {table}")
    return input_paths[table]


def read_table(spark: SparkSession, input_paths: InputPaths, table: str) -> DataFrame:
    """Read an input table with its declared schema, raising if a column is missing."""
    path = get_table_path(input_paths, table)
    schema = INPUT_SCHEMAS[table]
    raw_df = spark.read.parquet(path)
    if raw_df.dtypes == list(schema.items()):
        return raw_df
    if table in _LOOSELY_TYPED_TABLES:
        return conform_to_schema(raw_df, schema)
    require_columns(raw_df, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def require_columns(df: DataFrame, schema: Schema) -> None:
    """Raise if any schema column is missing, since the Parquet reader would fill it with nulls."""
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in schema if name.lower() not in actual_columns
    ]:
        raise MissingDataError(
            f"no column for {', '.join(missing_columns)} among {', '.join(df.columns)}"
        )


def read_tables(
    spark: SparkSession, input_paths: InputPaths, *tables: str
) -> dict[str, DataFrame]:
    return {table: read_table(spark, input_paths, table) for table in tables}


def read_saved_result(
    spark: SparkSession, input_paths: InputPaths, job: str
) -> DataFrame | None:
    """Read an upstream job's result if given an explicit path, else return None. Directories are never searched."""
    return (
        spark.read.parquet(input_paths[job])
        if isinstance(input_paths, Mapping) and job in input_paths
        else None
    )


def normalize_column_names(df: DataFrame, schema: Schema) -> DataFrame:
    """Rename columns to their schema names, matching without regard to case, spaces or punctuation."""

    def normalize(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    canonical_names = {normalize(name): name for name in schema}
    return df.toDF(*[canonical_names.get(normalize(name), name) for name in df.columns])


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns and cast them to their declared types. Values that fail to cast become null."""
    df = normalize_column_names(df, schema)
    require_columns(df, schema)
    actual_types = dict(df.dtypes)
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    }
    return df.select(*schema).withColumns(casts)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).selectExpr(
        *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )
