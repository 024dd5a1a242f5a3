"""Helpers for comparing tables and creating small test data directories."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coppice.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {table_name} as from read_parquet('{files}', can_have_nan = true)"
                )
        return connection.sql(query).to_arrow_table()


def read_sample(table_name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{data_folder(scale)}/{table_name}.parquet")


def add_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that rows match in any order, treating NaNs as equal and comparing doubles within a tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return (
            math.isnan(actual)
            and math.isnan(expected)
            or math.isclose(actual, expected, rel_tol=1e-13, abs_tol=tolerance)
        )
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float columns first, so floating-point error does not reorder rows."""

    def exact_key(value):
        if isinstance(value, datetime):
            return str(value.timestamp())
        return "" if value is None or isinstance(value, float) else repr(value)

    def float_key(value):
        if not isinstance(value, float):
            return (0, 0.0)
        return (2, 0.0) if math.isnan(value) else (1, round(value, 7))

    return tuple(map(exact_key, row)), tuple(map(float_key, row))
