"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table survives the loss of any executor, can be read column by column, and has a true size
that Spark uses to choose joins. Each application works in a folder of its own, which is removed
when the application ends. Loops and streams free their tables sooner, with `scope` and `release`.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.session import is_local, run_concurrently
from tallyhouse.sources.folders import ScratchFolder

Key = TypeVar("Key")

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

default_local_folder: str | None = None
"""Fallback for local sessions with no checkpoint directory. If unset, the warehouse directory is used."""

_application_folders: dict[str, ScratchFolder] = {}
_scope_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scope_folder", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise TallyhouseError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    return (
        checkpoint_dir
        or default_local_folder
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def _get_current_folder(spark: SparkSession) -> ScratchFolder:
    if folder := _scope_folder.get():
        return folder
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = ScratchFolder.until_exit(
                spark, get_shared_folder(spark)
            )
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current `scope` directory, falling back to the application directory."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized within the block when it exits."""
    folder = ScratchFolder(spark, _get_current_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def clear(spark: SparkSession) -> None:
    """Delete this application's intermediate tables between jobs. Unsaved results become unreadable."""
    with _lock:
        folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, or a scratch path if no directory is given."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize a DataFrame to Parquet and read it back. No-op if it is already materialized."""
    return (
        rows
        if rows in _materialized_folders
        else _materialize_in(_get_current_folder(rows.sparkSession), rows, label)
    )


def _materialize_in(parent: ScratchFolder, rows: DataFrame, label: str) -> DataFrame:
    folder = ScratchFolder(rows.sparkSession, parent.path, label)
    materialized_df = write_table(rows, folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    parent = _get_current_folder(spark)
    with scope(spark):
        return _materialize_in(parent, compute(), label)


def release(rows: DataFrame) -> None:
    """Delete a materialized table that will not be read again."""
    _materialized_folders.pop(rows).remove()


def materialize_all(dfs: Mapping[Key, DataFrame], label: str) -> dict[Key, DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(
            dfs,
            run_concurrently(spark, [partial(store, df, label) for df in dfs.values()]),
        )
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`, so one task may hold them.

    The size is the one Spark plans with: that of the files read, with no credit for filters or
    grouping. A threshold of -1 makes nothing small.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute than to write."""
    return rows if is_broadcastable(rows) else store(rows, label)
