"""Classify a stream of requests.

Each request has a ``request_id`` and a JSON ``payload``. Seen IDs are kept in state without expiry, so a request
is counted once however late it is redelivered. An in-memory model scores requests before deduplication, so only
the results are shuffled. A larger model is joined to each micro-batch of new requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.columns import quote
from coppice.functions.dates import utc_day
from coppice.operators.classes import row_counts
from coppice.plans.lineage import cached
from coppice.sources.records import parse_payloads
from coppice.streaming.arrivals import deduplicate_stream
from coppice.streaming.sinks import SnapshotTable, append_batch_idempotent, start
from coppice.trees.model import TreeModel
from coppice.trees.scoring import predict


def score_requests(
    requests_df: DataFrame, model: TreeModel, features: Sequence[str]
) -> DataFrame:
    """Validate and classify requests from a batch or streaming DataFrame.

    Adds the ``parse_payloads`` columns, plus ``prediction`` and ``votes``, which are null unless the status is
    "ok". An absent feature invalidates the request; it is not scored as an ordinary missing value.
    """
    if requests_df.isStreaming and model.held is None:
        raise ValueError(
            "a model that is not held in memory must score a stream batch by batch, as in start_scoring"
        )
    parsed_df = parse_payloads(requests_df, features)
    result_exprs = (
        f"if(status = 'ok', {name}, null) as {name}" for name in ("prediction", "votes")
    )
    return predict(parsed_df, model).selectExpr(
        *map(quote, parsed_df.columns), *result_exprs
    )


def start_scoring(
    requests_df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request's result exactly once to the ``answers`` table in the folder.

    The ``outcome=scored`` partition holds predictions, and ``outcome=quarantined`` holds invalid requests with
    their payloads. A single sink commits both, so they stay consistent across restarts.
    """

    def build_results(df: DataFrame) -> DataFrame:
        return score_requests(df, model, features).selectExpr(
            "request_id",
            "prediction",
            "votes",
            "status",
            "missing_features",
            "if(status = 'ok', null, payload) as payload",
            "if(status = 'ok', 'scored', 'quarantined') as outcome",
        )

    requests_df = requests_df.select("request_id", "payload")
    table_path = f"{folder}/answers"
    if model.held is None:
        writer = deduplicate_stream(requests_df, "request_id").writeStream.foreachBatch(
            lambda df, batch_id: append_batch_idempotent(
                build_results(df), table_path, batch_id, ["outcome"]
            )
        )
    else:
        writer = deduplicate_stream(
            build_results(requests_df), "request_id"
        ).writeStream.format("parquet")
        writer = writer.partitionBy("outcome").option("path", table_path)
    return start(requests_df.sparkSession, writer, folder, interval)


def start_prediction_counts(
    requests_df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    by: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a ``counts`` table in the folder: ``n_requests`` per UTC day of ``sent_at``, group and prediction."""
    dated_df = requests_df.filter("sent_at is not null").withColumn(
        "sent_day", utc_day("sent_at")
    )
    dated_df = dated_df.select("request_id", "payload", "sent_day", *by)
    key_cols = ["sent_day", *by, "prediction"]
    table = SnapshotTable(f"{folder}/counts")

    def get_predictions(df: DataFrame) -> DataFrame:
        return (
            score_requests(df, model, features)
            .filter("status = 'ok'")
            .select("request_id", *key_cols)
        )

    def upsert_counts(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            table.upsert(updates_df.withColumnRenamed("n_rows", "n_requests"), key_cols)

    def accumulate_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = row_counts(get_predictions(batch_df), key_cols)
        append_batch_idempotent(counts_df, f"{folder}/batches", batch_id)
        all_counts_df = batch_df.sparkSession.read.schema(counts_df.schema).parquet(
            f"{folder}/batches"
        )
        table.replace(
            all_counts_df.groupBy(*key_cols).agg(expr("sum(n_rows) as n_requests"))
        )

    if model.held is None:
        writer = deduplicate_stream(dated_df, "request_id").writeStream.foreachBatch(
            accumulate_counts
        )
    else:
        counts_df = row_counts(
            deduplicate_stream(get_predictions(dated_df), "request_id"), key_cols
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert_counts)
    return start(requests_df.sparkSession, writer, folder, interval)
