"""Helpers for creating and configuring the Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These defaults do not affect results; settings passed to spark-submit take precedence.
PREFERRED_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_ACTIONS = 8

_settings_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. The master and resources come from spark-submit or `settings`."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    sc = SparkContext.getOrCreate(conf)
    spark = SparkSession(sc)
    for key, value in PREFERRED_SQL_SETTINGS.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def set_default_conf(spark: SparkSession, key: str, value: int | str) -> None:
    """Set a config value for the rest of the session, unless it is already set.

    Unlike `unless_configured`, this is safe with concurrent queries, which can fail if a key is unset mid-run.
    """
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured, and unset them on exit."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to improve core utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_session_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
