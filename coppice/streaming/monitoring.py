"""Update metrics and best thresholds incrementally from stateful counts, without rereading earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.columns import quote
from coppice.functions.impurity import validate_criterion
from coppice.operators.metrics import confusion, weighted_metrics
from coppice.operators.thresholds import (
    best_candidates,
    score_feature_thresholds,
    value_counts,
)
from coppice.plans.bounded import MAX_SMALL_ROWS
from coppice.plans.joins import join_on_equal
from coppice.plans.lineage import cached
from coppice.streaming.arrivals import deduplicate_stream
from coppice.streaming.sinks import SnapshotTable, start


def start_running_metrics(
    scored_df: DataFrame,
    key: str,
    by: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-group ``confusion`` and ``metrics`` tables in the folder, deduplicating on ``key``.

    Metrics are recomputed only for the groups updated by a micro-batch, however late its rows arrive.
    """
    counts_df = confusion(
        deduplicate_stream(scored_df.select(key, *by, "label", "prediction"), key),
        by=by,
    )
    confusion_table = SnapshotTable(f"{folder}/confusion")
    metrics_table = SnapshotTable(f"{folder}/metrics")

    def upsert_metrics(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            confusion_df = confusion_table.upsert(
                updates_df, [*by, "label", "prediction"]
            )
            affected_df = join_on_equal(
                confusion_df, updates_df.select(*by), by, "left_semi"
            )
            with cached(weighted_metrics(affected_df, by)) as metrics_df:
                metrics_table.upsert(metrics_df, by)

    return start(
        scored_df.sparkSession,
        counts_df.writeStream.outputMode("update").foreachBatch(upsert_metrics),
        folder,
        interval,
    )


def start_best_thresholds(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: Sequence,
    folder: str,
    criterion: str = "gini",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a ``thresholds`` table in the folder with each feature's best threshold over all rows so far.

    The state holds one count per distinct value and class, which suits ordinal features.
    """
    validate_criterion(criterion)
    table = SnapshotTable(f"{folder}/thresholds")

    def write_thresholds(counts_df: DataFrame, batch_id: int) -> None:
        with cached(counts_df):
            scored_df = score_feature_thresholds(
                counts_df,
                features,
                criterion,
                small=counts_df.count() <= MAX_SMALL_ROWS,
            )
            table.replace(best_candidates(scored_df, ["feature"], ["threshold"]))

    valid_df = df.filter(col(quote(label)).isin(list(classes)))
    writer = (
        value_counts(valid_df, features, label)
        .writeStream.outputMode("complete")
        .foreachBatch(write_thresholds)
    )
    return start(df.sparkSession, writer, folder, interval)
