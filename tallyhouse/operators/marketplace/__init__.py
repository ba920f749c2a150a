"""Data preparation, KPIs and significance tests for marketplace users, events and orders."""
