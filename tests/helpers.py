"""Helpers for building small input tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing fields are null; dates and timestamps may be ISO strings."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def build_column(name, dtype):
        values = [record.get(name) for record in records]
        if dtype in PARSERS:
            values = [
                PARSERS[dtype](value) if isinstance(value, str) else value
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def make_df(spark, schema, rows):
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=sort_key)


def index_by_key(df, *key_columns):
    rows = df.collect()
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not a key"
    return rows_by_key


def sort_key(row):
    """Order by non-float values first so rounding errors cannot change the order. Nulls sort last."""
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        (index, round(value, 5))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return [
        (value is None, type(value).__name__, value) for value in exact_values
    ], rounded_floats


def same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(same_value, actual_row, expected_row)
        ), (actual_row, expected_row)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_queries_concurrently(queries, spark, data_dir):
    """Return a (columns, rows) future per query. Running them serially would leave most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_invoice_line(
    invoice,
    code="10001",
    quantity=1,
    at="2011-03-01",
    price=1.0,
    customer=1,
    **overrides,
):
    return {
        "invoice": str(invoice),
        "stock_code": code,
        "description": "MUG",
        "quantity": quantity,
        "invoice_date": at,
        "price": price,
        "customer_id": customer,
        "country": "Utopia",
    } | overrides


def make_audition(
    record_id, day="2024-09-02", hours=1.0, title="t1", user="u1", **overrides
):
    return {
        "audition_id": record_id,
        "puid": user,
        "msk_business_dt_str": day,
        "adult_content_flg": False,
        "kids_content_flg": False,
        "hours": hours,
        "hours_sessions_long": hours,
        "main_content_id": title,
        "usage_geo_id_name": "North",
        "usage_country_name": "Utopia",
    } | overrides


def make_title(title_id="t1", name="A Tale", content_type="Audiobook"):
    return {
        "main_content_id": title_id,
        "main_content_name": name,
        "main_content_type": content_type,
    }


def make_product_event(
    user, name, at="2025-06-02 12:00", arm="test", first="2025-06-02 12:00", **overrides
):
    return {
        "user_id": str(user),
        "country_code": "BR",
        "platform": "web",
        "first_ts": first,
        "first_dt": first[:10],
        "event_ts": at,
        "event_name": name,
        "ab_group": arm,
    } | overrides


def make_visit(user, at, channel="search"):
    return {"user_id": user, "session_start": at, "channel": channel}
