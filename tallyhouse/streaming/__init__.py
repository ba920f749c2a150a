"""Streaming jobs that incrementally update tables as Parquet files arrive in an inbox directory.

Each run processes the files added since the previous run and then stops, so it can be scheduled at any
frequency. Late data is never dropped, and replaying a batch after a crash is idempotent. Each job
stores its checkpoint and its tables under a single `state_dir`.
"""
