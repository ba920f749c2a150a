"""Jobs that compose operators over stored tables.

Each domain's `queries` module defines functions that take `(spark, data)` and return a DataFrame. Its `sql`
directory contains equivalent SQL queries, which the tests run on DuckDB as an independent check.
"""
