"""Parquet tables for streaming jobs, partitioned by batch ID so that replays are idempotent overwrites."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.core.ranking import first_per_group
from tallyhouse.sources.folders import exists, list_partition_values
from tallyhouse.sources.schemas import Schema, to_ddl
from tallyhouse.sources.tables import empty_table

BUCKET_COLUMN = "bucket"

_BATCH_COLUMN = "batch"
_NUM_HASH_BUCKETS = 1 << 16
# Data skipping works per row group, so small row groups minimize reads outside the requested buckets.
_ROW_GROUP_BYTES = 1 << 20
# Beyond this many buckets, the IN filter takes more time to plan than it saves.
_MAX_FILTER_BUCKETS = _NUM_HASH_BUCKETS // 16


def hash_bucket(*key_columns: str) -> Column:
    """Hash the key columns into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*key_columns), _NUM_HASH_BUCKETS).cast("int")


def collect_distinct_buckets(df: DataFrame) -> set[int]:
    """Collect the distinct bucket IDs to the driver, one row per bucket."""
    return {bucket for (bucket,) in df.select(BUCKET_COLUMN).distinct().collect()}


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: Schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if BUCKET_COLUMN in self.schema:
            writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(self._folder(batch_id))

    def batches(self) -> list[int]:
        """Return the committed batch IDs in order. Only the last batch can have been partially written."""
        batch_ids = sorted(
            map(int, list_partition_values(self.spark, self.path, _BATCH_COLUMN))
        )
        if batch_ids and not exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = {**self.schema, _BATCH_COLUMN: "bigint"}
        if not batch_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table in which each batch writes a delta. With a `key`, writes act as upserts.

    Compaction is tiered: every fourth batch merges the previous three into its partition, every sixteenth the
    previous fifteen, and so on. After n batches, a read opens O(log n) partitions and each row has been written
    O(log n) times. Superseded partitions are not read once their replacement is committed, and may be archived.

    If `BUCKET_COLUMN` is present, rows are sorted by it so that Parquet readers can skip unrequested buckets.
    """

    folders: BatchTable
    key: Sequence[str] = ()
    merge_every: int = 4

    @classmethod
    def like(cls, df: DataFrame, path: str, key: Sequence[str] = ()) -> "StreamTable":
        """Create a table with the schema of a batch or streaming DataFrame."""
        return cls(BatchTable(df.sparkSession, path, dict(df.dtypes)), key)

    def add(self, df: DataFrame, batch_id: int) -> None:
        batches_to_compact = self._live_folders(
            before=batch_id, first=self._first_held(batch_id)
        )
        if batches_to_compact:
            batch_df = df.select(
                *self.folders.schema, F.lit(batch_id).alias(_BATCH_COLUMN)
            )
            df = self._current(
                batch_df.unionByName(self.folders.read(batches_to_compact))
            )
        if BUCKET_COLUMN in df.columns:
            # Salt with the input partition ID so range partitioning can split a skewed bucket, even if its rows are equal.
            repartitioned_df = df.withColumn(
                "_origin", F.spark_partition_id()
            ).repartitionByRange(BUCKET_COLUMN, "_origin")
            df = repartitioned_df.sortWithinPartitions(BUCKET_COLUMN)
        self.folders.write(df, batch_id)

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch `before`. Rows outside `buckets` may be pruned."""
        df = self.folders.read(self._live_folders(before))
        if buckets is not None and len(buckets) <= _MAX_FILTER_BUCKETS:
            df = df.filter(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets)))})"
                if buckets
                else "false"
            )
        return self._current(df)

    def _first_held(self, batch_id: int) -> int:
        """Return the earliest batch ID covered by this batch's partition."""
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return batch_id + 1 - span

    def _live_folders(self, before: int | None, first: int = 0) -> list[int]:
        live_batch_ids = []
        for batch_id in reversed(self.folders.batches()):
            if batch_id >= first and (before is None or batch_id < before):
                live_batch_ids.append(batch_id)
                before = self._first_held(batch_id)
        return live_batch_ids

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = (
            first_per_group(df, self.key, [F.desc(_BATCH_COLUMN)]) if self.key else df
        )
        return latest_df.drop(_BATCH_COLUMN)
