"""Helpers for reading an inbox directory as a file stream and processing it in micro-batches."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, unless_configured
from tallyhouse.sources.schemas import INPUT_SCHEMAS, to_ddl
from tallyhouse.sources.tables import require_columns
from tallyhouse.sources.workspace import scope

# Split a backlog into batches of this size to bound the work reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30

# By default Spark ignores files over a week older than the newest one, such as files restored from an archive.
_MAX_FILE_AGE = "36500d"

# There is no watermark, so state is never evicted. The default state store would keep all of it on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Recursively read the Parquet files under `inbox` as a stream with the table's declared schema.

    The last file by name must have every declared column, since a missing one would be read as nulls.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(inbox)
        .inputFiles()
    )
    if files:
        require_columns(spark.read.parquet(unquote(max(files))), INPUT_SCHEMAS[table])
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
        .options(
            maxBytesPerTrigger=MAX_BATCH_BYTES,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .parquet(inbox)
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with one shuffle partition per core in local mode.

    Each shuffle partition opens its own state store, and the default of 200 would overload a single process.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_SETTINGS | local_settings if is_local(spark) else _STATE_SETTINGS


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
) -> None:
    """Call `process_batch` with each new micro-batch and its ID, blocking until all are processed.

    For a streaming aggregation, a batch contains only the updated groups. After a crash the last batch is
    replayed with the same ID, so `process_batch` must be idempotent. Its intermediate tables are deleted
    after each batch.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_in_scope)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
    )
    with unless_configured(
        stream_df.sparkSession, _get_state_store_settings(stream_df.sparkSession)
    ):
        query = writer.start()
    query.awaitTermination()
