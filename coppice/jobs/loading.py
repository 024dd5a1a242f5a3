"""Jobs that join features with labels and handle CSV import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.jobs.common import (
    BEAN_CSV,
    load_aligned_scans,
    load_export_lines,
    load_labelled_scans,
    resolve_output_folder,
    publish_report,
    split_exports,
)
from coppice.operators import labelling
from coppice.operators.classes import row_counts
from coppice.operators.encoding import fit_label_index, with_label_index
from coppice.plans.balance import spread
from coppice.plans.lineage import cached
from coppice.sources.csv_files import read_csv, write_csv
from coppice.sources.folders import publish_version, publish_table
from coppice.sources.records import parse_payloads
from coppice.sources.tables import MEASURES, read_table


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scans to their variety as ``label``, which is null for unlabelled scans."""
    scans = read_table(spark, data_dir, "bean_scans").select("scan_id", *MEASURES)
    return labelling.attach_labels(
        scans, read_table(spark, data_dir, "bean_labels"), "scan_id", "variety"
    )


def label_coverage_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled, null-label and unmatched scans per lot to show how many are excluded from training."""
    scans = read_table(spark, data_dir, "bean_scans")
    labels = read_table(spark, data_dir, "bean_labels")
    return labelling.label_coverage(scans, labels, "scan_id", "variety", ["lot_id"])


def preview_labelled_vectors(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the label and imputed feature vector of the first ``count`` labelled scans by ID.

    The IDs are collected first to keep the measures of all other scans out of the join.
    """
    scans = load_labelled_scans(spark, data_dir)
    preview_ids = [
        row.scan_id
        for row in labelling.take_ordered(
            scans.select("scan_id"), ["scan_id"], count
        ).collect()
    ]
    preview_scans = labelling.take_ordered(
        scans.filter(col("scan_id").isin(preview_ids)), ["scan_id"], count
    )
    return labelling.assemble_vectors(preview_scans, MEASURES)


def stage_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full outer join of scans and labels to CSV and read it back.

    The files have a header, ``variety`` as the last column and no ID. A rerun replaces the previous export.
    """
    scans = load_aligned_scans(spark, data_dir)
    output_dir = resolve_output_folder(spark, data_dir, "stage_labelled_csv", output)
    version_path = publish_version(
        spark, f"{output_dir}/csv", lambda path: write_csv(scans, path)
    )
    return read_csv(spark, version_path, scans.schema, multi_line=True)


def load_labelled_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into the typed ``records`` table and write malformed lines to ``quarantine``."""
    output_dir = resolve_output_folder(spark, data_dir, "load_labelled_csv", output)
    lines = load_export_lines(spark, data_dir, output_dir)
    publish_table(BEAN_CSV.rejects(lines), f"{output_dir}/quarantine")
    return publish_table(BEAN_CSV.records(lines), f"{output_dir}/records")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's schema to show where non-numeric values turn a measure into a string column."""
    return BEAN_CSV.infer_types(
        spread(read_table(spark, data_dir, "bean_csv_lines")), ["file_id"]
    )


def prepare_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV records to ``sets`` as train and test vectors, fitting the label index on the training set."""
    output_dir = resolve_output_folder(spark, data_dir, "prepare_training_sets", output)
    with cached(
        split_exports(spark, data_dir, output_dir).select("subset", "label", "features")
    ) as records:
        mapping = fit_label_index(records.filter("subset = 'train'"), "label")
        indexed = with_label_index(records, "label", mapping).select(
            "subset", "label", "label_index", "features"
        )
        dataset = publish_table(indexed, f"{output_dir}/sets", partition_by=["subset"])
    subset_counts = dict(row_counts(dataset, ["subset"]).collect())
    publish_report(
        spark,
        output_dir,
        n_train=subset_counts.get("train", 0),
        n_test=subset_counts.get("test", 0),
    )
    return dataset


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's payload status (ok, incomplete or malformed) and missing features."""
    requests = spread(
        read_table(spark, data_dir, "score_requests").select("request_id", "payload")
    )
    return (
        parse_payloads(requests, MEASURES)
        .select("request_id", "status", "missing_features")
        .distinct()
    )
