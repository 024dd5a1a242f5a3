"""Versioned output folders.

Each write creates a new numbered version in the folder, and a commit marker written last makes it current.
A rerun therefore replaces the previous output atomically for subsequent readers, a failed run leaves the
previous version current, and existing data is never deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


def hadoop_path(spark: SparkSession, path: str):
    """Return a Hadoop ``Path`` and its ``FileSystem``, resolved with the session's Hadoop configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    jvm_path, fs = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Write a new version of the folder with ``write_fn``, commit it and return its path."""
    versions = _list_versions(spark, folder)
    next_version = (
        int(_VERSION_PATTERN.fullmatch(versions[-1])[1]) + 1 if versions else 1
    )
    version_path = f"{folder}/v{next_version:010d}-{uuid.uuid4().hex[:8]}"
    write_fn(version_path)
    write_text(spark, f"{version_path}/{_COMMIT_MARKER}", "")
    return version_path


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None if nothing has been published."""
    for version in reversed(_list_versions(spark, folder)):
        marker_path, fs = hadoop_path(spark, f"{folder}/{version}/{_COMMIT_MARKER}")
        if fs.exists(marker_path):
            return f"{folder}/{version}"
    return None


def publish_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a table as Parquet and return a DataFrame that reads the published files."""
    spark = df.sparkSession
    version_path = publish_version(
        spark, folder, df.write.partitionBy(*partition_by).parquet
    )
    return spark.read.schema(df.schema).parquet(version_path).to(df.schema.toNullable())


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    jvm_path, fs = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jvm_path))
    return sorted(name for name in names if _VERSION_PATTERN.fullmatch(name))
