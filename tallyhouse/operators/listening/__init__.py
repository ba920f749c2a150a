"""Daily marts, data quality checks and dashboard queries for a listening service's session log."""
