"""Feature lists, schemas and readers for the jobs' input Parquet tables.

The tables cover three learning problems: classifying bean varieties by shape, predicting credit card
defaults, and diagnosing bean plots. Each table is a file or folder named ``<table>.parquet`` in a data folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.csv_files import read_csv
from coppice.sources.folders import current_version_path, hadoop_path

MEASURES = (
    "area",
    "perimeter",
    "major_axis",
    "minor_axis",
    "aspect_ratio",
    "eccentricity",
    "convex_area",
    "equiv_diameter",
    "extent",
    "solidity",
    "roundness",
    "compactness",
    "shape_factor_1",
    "shape_factor_2",
    "shape_factor_3",
    "shape_factor_4",
)
_PIXEL_COUNTS = ("area", "convex_area")

_MONTHS = range(1, 7)
ACCOUNT_CONTINUOUS = (
    "credit_limit",
    *(f"bill_{n}" for n in _MONTHS),
    *(f"paid_{n}" for n in _MONTHS),
)
ACCOUNT_ORDERED = ("age", "education", *(f"delay_{n}" for n in _MONTHS))
ACCOUNT_TEXT = ("marital_status", "card_tier", "occupation", "district", "branch")
ACCOUNT_NUMERIC = ACCOUNT_CONTINUOUS + ACCOUNT_ORDERED
ACCOUNT_FEATURES = ACCOUNT_NUMERIC + ACCOUNT_TEXT

PLOT_NUMERIC = ("rainfall", "soil_ph", "plant_height", "growth_stage")
PLOT_TEXT = ("leaf_sign", "prior_crop", "soil", "watering")


def _fields(columns: Sequence[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in columns)


SCHEMAS = {
    "bean_scans": "scan_id bigint, lot_id bigint, scanner string, scanned_at timestamp, "
    + ", ".join(
        f"{name} {'bigint' if name in _PIXEL_COUNTS else 'double'}" for name in MEASURES
    ),
    "bean_labels": "scan_id bigint, variety string, labelled_at timestamp",
    "bean_csv_lines": "line_id bigint, file_id bigint, line_no bigint, line_text string",
    "credit_accounts": f"account_id bigint, {_fields(ACCOUNT_CONTINUOUS, 'bigint')}, "
    f"{_fields(ACCOUNT_ORDERED, 'int')}, {_fields(ACCOUNT_TEXT, 'string')}, "
    "next_payment double, defaulted int",
    "score_requests": "request_id bigint, scanner string, sent_at timestamp, received_at timestamp, "
    "payload string",
    "holdout_scores": "score_id bigint, run_id bigint, scored_at timestamp, label int, prediction int, "
    "probability array<double>",
    "split_rules": "rule_id bigint, feature string, threshold double, categories array<string>, "
    "min_instances int, min_gain double",
    "tree_nodes": "model_name string, tree_no int, node_no bigint, feature string, threshold double, "
    "categories array<string>, prediction string",
    "plot_surveys": "survey_id bigint, rainfall double, soil_ph double, plant_height double, growth_stage int, "
    f"{_fields(PLOT_TEXT, 'string')}, diagnosis string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder using the schema stored in its files.

    With an explicit schema, a missing column would silently read as null and be used for scoring.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of an output folder, detecting whether it is Parquet or CSV."""
    version_path = current_version_path(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"no table has been published in {folder}")
    jvm_path, fs = hadoop_path(spark, version_path)
    file_names = (status.getPath().getName() for status in fs.listStatus(jvm_path))
    is_csv = next(
        (name for name in file_names if not name.startswith(("_", "."))), ""
    ).endswith(".csv")
    return read_csv(spark, folder) if is_csv else spark.read.parquet(version_path)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Read a table from the data folder as a stream that picks up new files."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # A plain path must be a folder, so use a glob pattern to also support single-file tables.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
