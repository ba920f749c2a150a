"""Listening log jobs: raw layer ingestion, daily marts and the dashboard."""
