"""Readers and writers for input tables, CSV files, date-partitioned tables and intermediate results."""
