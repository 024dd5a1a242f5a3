from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from coppice.session import build_session
from coppice.sources.tables import SCHEMAS
from tests.support import add_file, read_sample, settings

NON_NULL_COLUMNS = {
    "bean_scans": ["scan_id", "scanned_at"],
    "bean_labels": ["scan_id", "labelled_at"],
    "bean_csv_lines": ["line_id", "file_id", "line_no", "line_text"],
    "credit_accounts": ["account_id"],
    "score_requests": ["request_id", "received_at"],
    "holdout_scores": ["score_id", "run_id", "scored_at"],
    "split_rules": ["rule_id", "feature", "min_instances", "min_gain"],
    "tree_nodes": ["model_name", "tree_no", "node_no", "prediction"],
    "plot_surveys": ["survey_id"],
    "embeddings": ["vec_id"],
}
TABLES_ALLOWING_DUPLICATES = (
    "bean_scans",
    "score_requests",
    "holdout_scores",
    "plot_surveys",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone far from UTC, since results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs span multiple shuffle partitions, as large tables do."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 7,
        },
    ):
        yield


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory) -> str:
    """Write the smallest sample tables as two shuffled files each, with extra nulls and a heavily duplicated row."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(1)
    for name in SCHEMAS:
        table = read_sample(name)
        rows_by_key = {
            tuple(row[column] for column in NON_NULL_COLUMNS[name]): row
            for row in table.to_pylist()
        }
        rows = [
            {
                column: (
                    None
                    if column not in NON_NULL_COLUMNS[name] and rng.random() < 0.02
                    else value
                )
                for column, value in row.items()
            }
            for row in rows_by_key.values()
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20) + [rows[7]] * (len(rows) // 2)
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            add_file(data_dir, name, pa.Table.from_pylist(file_rows, table.schema))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty except for the stored models and split rules."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = read_sample(name)
        add_file(
            data_dir,
            name,
            table if name in ("tree_nodes", "split_rules") else table.slice(0, 0),
        )
    return str(data_dir)
