"""Tests that mart updates on a large listening log limit shuffle volume and still produce exact results."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.operators.listening.sessions import parse_business_date
from tallyhouse.plans.plain_sql import build_statement
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.marts import update_marts
from tests.helpers import (
    make_audition,
    make_df,
    make_title,
    collect_sorted_tuples,
    write_tables,
)


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by `action`. Files are polled because Spark may delete them early."""
    disk_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def iter_shuffle_file_sizes():
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield file, file.stat().st_size

    initial_sizes = dict(iter_shuffle_file_sizes())
    observed_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.05).not_done:
            observed_sizes.update(iter_shuffle_file_sizes())
        observed_sizes.update(iter_shuffle_file_sizes())
    future.result()
    return sum(
        size for file, size in observed_sizes.items() if file not in initial_sizes
    )


def test_update_shuffles_less_than_one_and_a_half_times_its_input(spark, tmp_path):
    session = spark.newSession()
    input_dir = str(tmp_path / "inbox")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    catalog_path = f"{write_tables(tmp_path, content_catalog=[make_title()])}/content_catalog.parquet"
    log_df = make_df(session, "auditions", [make_audition(0)]).withColumn(
        "audition_id", F.expr("explode(sequence(1L, 60000L))")
    )
    log_df.withColumn("puid", F.expr("md5(string(audition_id % 50000))")).write.parquet(
        input_dir
    )
    baseline_writer = (
        session.read.parquet(input_dir)
        .repartition("audition_id")
        .write.format("noop")
        .mode("overwrite")
    )
    run_update = partial(
        update_marts, session, input_dir, catalog_path, str(tmp_path / "state")
    )

    assert (
        0
        < measure_shuffle_bytes(session, run_update)
        < 1.5 * measure_shuffle_bytes(session, baseline_writer.save)
    )
    assert (
        collect_sorted_tuples(run_update(), "total_minutes", "sessions", "unique_users")
        == [(3_600_000, 60_000, 50_000)] * 3
    )
