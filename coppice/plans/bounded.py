"""Collect and broadcast helpers that enforce size limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 * 2**20
MAX_COLLECTED_BYTES = 128 * 2**20


def is_broadcastable(n_rows: int, n_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return n_rows <= MAX_SMALL_ROWS and n_bytes <= MAX_SMALL_BYTES


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a small DataFrame as an Arrow table, or return None if it is too large."""
    return _collect_within_limits(df, MAX_SMALL_ROWS, MAX_SMALL_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the DataFrame if it is small; otherwise return it unchanged for a shuffle join."""
    table = collect_if_small(df)
    return df if table is None else broadcast(from_arrow(df.sparkSession, table))


def collect_or_raise(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect data that a model needs in full, such as its classes. Raises ValueError if it is too large."""
    table = _collect_within_limits(df, limit, MAX_COLLECTED_BYTES)
    if table is None:
        raise ValueError(
            f"too many {description}: at most {limit:,} in {MAX_COLLECTED_BYTES >> 20} MB are supported"
        )
    return table


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, handling empty tables whose columns have no chunks after filtering."""
    return spark.createDataFrame(
        table if table.num_rows else table.schema.empty_table()
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory tuples via Arrow, so reading it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def _collect_within_limits(
    df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table | None:
    """Check the size and collect in one job. If over a limit, send no values to the driver and return None."""
    cols = [f"c{i}" for i in range(len(df.columns))]
    size_exprs = (
        (
            "8"
            if isinstance(field.dataType, NumericType)
            else f"8 + nvl(octet_length(string({name})), 0)"
        )
        for name, field in zip(cols, df.schema)
    )
    head = (
        df.toDF(*cols)
        .limit(max_rows + 1)
        .coalesce(1)
        .selectExpr("*", "spark_partition_id() as whole")
    )
    window = "over (partition by whole)"
    fits_sql = f"count(*) {window} <= {max_rows} and sum({' + '.join(size_exprs)}) {window} <= {max_bytes} as fits"
    table = (
        head.selectExpr("*", fits_sql)
        .selectExpr("fits", *(f"if(fits, {name}, null)" for name in cols))
        .toArrow()
    )
    return (
        table.drop_columns("fits").rename_columns(df.columns)
        if all(table["fits"][:1].to_pylist())
        else None
    )
