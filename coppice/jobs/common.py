"""Shared input and output helpers for jobs."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from coppice.operators.labelling import (
    assemble_vectors,
    attach_labels,
    project_features,
)
from coppice.operators.missing import fill_missing
from coppice.operators.sampling import with_subset
from coppice.plans.balance import spread
from coppice.plans.copies import count_copies, expand_copies, number_copies
from coppice.plans.joins import hot_keys
from coppice.plans.lineage import get_checkpoint_dir
from coppice.sources.csv_files import LabelledCsvParser, read_exports, write_exports
from coppice.sources.folders import publish_version, write_text
from coppice.sources.tables import MEASURES, read_table
from coppice.trees.model import TreeModel

log = logging.getLogger("coppice")

BEAN_CSV = LabelledCsvParser(MEASURES, "variety")
OUTCOMES = (0, 1)

# Unique row keys for ``load_numbered_scans`` and ``split_exports``; ``copy_no`` distinguishes duplicates.
SCAN_KEY = ("scan_id", "copy_no")
RECORD_KEY = ("file_id", "line_hash", "copy_no")


def load_labelled_scans(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Load ``scan_id``, the given columns and ``label`` for scans with a known variety, keeping duplicates."""
    scans_df = read_table(spark, data_dir, "bean_scans").select("scan_id", *columns)
    return attach_labels(
        scans_df, load_known_labels(spark, data_dir), "scan_id", "label", "inner"
    )


def load_numbered_scans(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Load the rows of ``load_labelled_scans`` with a ``copy_no`` so duplicates are sampled independently."""
    scans_df = read_table(spark, data_dir, "bean_scans").select("scan_id", *columns)
    labelled_df = count_copies(scans_df, ["scan_id"]).join(
        load_known_labels(spark, data_dir), "scan_id"
    )
    return expand_copies(labelled_df, deal_out=bool(hot_keys(scans_df, ["scan_id"])))


def load_distinct_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scans and their measures, deduplicated by ``scan_id``."""
    return (
        read_table(spark, data_dir, "bean_scans")
        .select("scan_id", *MEASURES)
        .dropDuplicates(["scan_id"])
    )


def load_aligned_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measures and ``variety`` from a full outer join of scans and labels, dropping the join key."""
    scans_df = read_table(spark, data_dir, "bean_scans").select("scan_id", *MEASURES)
    joined_df = attach_labels(
        scans_df,
        read_table(spark, data_dir, "bean_labels"),
        "scan_id",
        "variety",
        "full",
    )
    return spread(joined_df.selectExpr(*MEASURES, "label as variety"))


def load_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ``scan_id`` with its variety as ``label``, dropping rows with nulls."""
    return project_features(
        read_table(spark, data_dir, "bean_labels").select("scan_id", "variety").dropna()
    )


def load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts with a known outcome."""
    return read_table(spark, data_dir, "credit_accounts").filter(
        col("defaulted").isin(*OUTCOMES)
    )


def load_stored_model(spark: SparkSession, data_dir: str, model_name: str) -> TreeModel:
    """Load a model by name from the ``tree_nodes`` table."""
    nodes_df = read_table(spark, data_dir, "tree_nodes")
    return TreeModel.from_nodes(
        nodes_df.filter(col("model_name") == model_name).drop("model_name")
    )


def load_export_lines(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Reconstruct the original CSV exports from the logged lines and read them back."""
    lines_df = read_table(spark, data_dir, "bean_csv_lines")
    return read_exports(
        spark,
        publish_version(
            spark, f"{output_dir}/exports", lambda path: write_exports(lines_df, path)
        ),
    )


def split_exports(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Parse the exports into ``label`` and ``features`` and assign a 70/30 train/test ``subset``.

    Missing values are filled with 0.
    """
    lines_df = load_export_lines(spark, data_dir, output_dir).filter(
        BEAN_CSV.is_record()
    )
    numbered_df = number_copies(lines_df).withColumn("line_hash", xxhash64("line_text"))
    records_df = project_features(BEAN_CSV.parse(numbered_df).drop("line_text"))
    return with_subset(
        assemble_vectors(fill_missing(records_df, ["label"]), MEASURES), RECORD_KEY
    )


def resolve_output_folder(
    spark: SparkSession, data_dir: str, job_name: str, output: str | None
) -> str:
    """Return a batch job's output folder. Defaults to one per job and data folder, which reruns overwrite."""
    return (
        output
        or f"{get_checkpoint_dir(spark)}/coppice/{job_name}/{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    )


def resolve_stream_folder(
    spark: SparkSession, job_name: str, output: str | None
) -> str:
    """Return a streaming job's output folder. Defaults to a new one; pass a previous run's folder to resume."""
    output_dir = (
        output
        or f"{get_checkpoint_dir(spark)}/coppice/{job_name}/{uuid.uuid4().hex[:12]}"
    )
    log.info("%s keeps its tables and state in %s", job_name, output_dir)
    return output_dir


def publish_report(spark: SparkSession, output_dir: str, **summary: object) -> None:
    """Log the run summary and publish it as JSON under ``report`` in the job's output folder."""
    report_json = json.dumps(summary, ensure_ascii=False)
    version_dir = publish_version(
        spark,
        f"{output_dir}/report",
        lambda path: write_text(spark, f"{path}/report.json", report_json + "\n"),
    )
    log.info("%s: %s", version_dir, report_json)
