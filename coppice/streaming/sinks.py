"""Helpers for starting checkpointed streaming queries, and idempotent sinks for their output."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coppice.plans.joins import join_on_equal
from coppice.session import preferring
from coppice.sources.folders import current_version_path, hadoop_path, publish_version

_STATE_STORE = "spark.sql.streaming.stateStore"

# State retained for arbitrarily late data does not fit on the heap, so store it on disk with RocksDB.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Retain this many snapshots so that in-flight reads of superseded versions can finish.
KEPT_SNAPSHOTS = 10


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from any existing checkpoint.

    With an ``interval`` such as "1 minute" it runs until stopped; otherwise it processes available data and stops.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with preferring(spark, STATE_SETTINGS):
        return writer.start()


def append_batch_idempotent(
    df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch as its own partition, committed by a single rename. Replayed batches are skipped."""
    target_path, fs = hadoop_path(df.sparkSession, f"{folder}/batch={batch_id}")
    if not fs.exists(target_path):
        staging_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if not fs.rename(hadoop_path(df.sparkSession, staging_path)[0], target_path):
            raise OSError(f"could not move batch {batch_id} into {folder}")


class SnapshotTable:
    """An aggregate table that is rewritten after each micro-batch. Readers always see a complete snapshot.

    Writes contain totals rather than increments, so replaying a batch after a crash is idempotent. Only the
    latest ``KEPT_SNAPSHOTS`` of the snapshots written by this instance are retained.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._written: deque[str] = deque()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        spark = df.sparkSession
        self._written.append(publish_version(spark, self.folder, df.write.parquet))
        if len(self._written) > KEPT_SNAPSHOTS:
            oldest_path, fs = hadoop_path(spark, self._written.popleft())
            fs.delete(oldest_path, True)
        return spark.read.schema(df.schema).parquet(self._written[-1])

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by ``key`` and return the new snapshot."""
        version_path = current_version_path(updates_df.sparkSession, self.folder)
        if version_path is None:
            return self.replace(updates_df)
        existing_df = updates_df.sparkSession.read.schema(updates_df.schema).parquet(
            version_path
        )
        unchanged_df = join_on_equal(
            existing_df, updates_df.select(*key), key, "left_anti"
        )
        return self.replace(unchanged_df.unionByName(updates_df).hint("rebalance"))
