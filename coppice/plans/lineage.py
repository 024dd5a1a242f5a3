"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from coppice.session import is_local, preferring
from coppice.sources.folders import hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so clean them up without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder, until it ends; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coppice-")
        _remove_at_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/coppice/{prefix}-{uuid.uuid4().hex}"


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so downstream reads of wide rows benefit from column pruning.

    The files are kept until the application exits, so they use stronger compression than the default.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    materialized_df = _write_table(rows, path, compression="zstd")
    _remove_at_exit(rows.sparkSession, path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose files are deleted when the ``with`` block exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_table(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        path, fs = hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost blocks are recomputed.

    A DataFrame that the caller has already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    path, fs = hadoop_path(spark, temp_dir)
    fs.deleteOnExit(path)
