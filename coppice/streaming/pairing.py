"""Build a training table incrementally by joining a feature stream to a stream of delayed labels."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coppice.functions.columns import expand_struct_once, quote
from coppice.streaming.arrivals import deduplicate_stream, deduplicate_within_batch
from coppice.streaming.sinks import start

# Consecutive IDs tend to arrive together, so each block of this many keys shares one state entry.
KEYS_PER_BLOCK = 1024

_MICROSECOND = timedelta(microseconds=1)
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def join_with_labels(
    features_df: DataFrame,
    labels_df: DataFrame,
    key: str,
    feature_time: str,
    label_time: str,
    max_gap: timedelta,
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Join deduplicated feature rows to labels on an integer key, where event times differ by at most ``max_gap``.

    Each key is expected to have one label, and either side may arrive first. By default unmatched rows stay in state
    indefinitely, and a matched pair is reduced to a single bit. If no row lags its stream by more than a known
    delay, pass it as ``max_lateness`` to set a watermark and evict older state.
    """
    if max_lateness is None:
        return _join_without_watermark(
            features_df, labels_df, key, feature_time, label_time, max_gap
        )
    delay = f"{max_lateness // _MICROSECOND} microseconds"
    features_df = deduplicate_stream(features_df, key, (feature_time, delay))
    labels_df = labels_df.withWatermark(label_time, delay)
    feature_ts = quote(feature_time)
    label_ts = quote(label_time)
    # Spark uses the interval to decide when to evict state. Day arithmetic follows daylight saving changes, so
    # the interval is padded by a day and the exact check uses microseconds.
    bound = f"interval {max_gap.days + 2} days"
    join_condition = (
        f"{quote(key)} = _label_key and {label_ts} >= {feature_ts} - {bound} and {label_ts} <= {feature_ts} + {bound}"
        f" and abs(unix_micros({label_ts}) - unix_micros({feature_ts})) <= {max_gap // _MICROSECOND}"
    )
    renamed_labels_df = labels_df.withColumnRenamed(key, "_label_key")
    return features_df.join(renamed_labels_df, expr(join_condition)).drop("_label_key")


def start_training_table(
    pairs_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each feature-label pair exactly once to the ``pairs`` table in the folder."""
    writer = pairs_df.writeStream.format("parquet").option("path", f"{folder}/pairs")
    return start(pairs_df.sparkSession, writer, folder, interval)


def _join_without_watermark(
    features_df: DataFrame,
    labels_df: DataFrame,
    key: str,
    feature_time: str,
    label_time: str,
    max_gap: timedelta,
) -> DataFrame:
    def to_events(df: DataFrame, time_col: str, is_label: bool) -> DataFrame:
        return df.dropna(subset=[quote(key), quote(time_col)]).select(
            col(quote(key)).cast("long").alias("key"),
            lit(is_label).alias("is_label"),
            unix_micros(quote(time_col)).alias("time"),
            to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("row"),
        )

    events_df = to_events(
        deduplicate_within_batch(features_df, key), feature_time, False
    ).union(to_events(labels_df, label_time, True))
    blocks = events_df.withColumn(
        "block", expr(f"key - pmod(key, {KEYS_PER_BLOCK})")
    ).groupBy("block")
    output_schema = "row string, label_row string, gap long"
    state_schema = "paired binary, waiting binary"
    matched_df = blocks.applyInPandasWithState(
        _match_block_with_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return matched_df.where(col("gap") <= max_gap // _MICROSECOND).select(
        expand_struct_once(
            from_json("row", features_df.schema, _JSON_TIMESTAMP_OPTIONS)
        ),
        expand_struct_once(
            from_json("label_row", labels_df.drop(key).schema, _JSON_TIMESTAMP_OPTIONS)
        ),
    )


def _match_block_with_state(
    block: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Match features to labels in one key block. State holds a bitmap of matched keys and the unmatched rows."""
    is_matched = np.zeros(KEYS_PER_BLOCK, bool)
    pending = None
    if state.exists:
        is_matched = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
        pending = pa.ipc.deserialize_pandas(state.get[1])
    for batch in batches:
        pending = pd.concat(
            [pending, batch[~is_matched[batch.key - block[0]]]]
        ).drop_duplicates(["key", "is_label"])
    pairs = pending[~pending.is_label].merge(
        pending[pending.is_label], on="key", suffixes=("", "_of_label")
    )
    is_matched[pairs.key - block[0]] = True
    unmatched_buffer = pa.ipc.serialize_pandas(
        pending[~is_matched[pending.key - block[0]]], preserve_index=False
    )
    state.update((np.packbits(is_matched).tobytes(), unmatched_buffer.to_pybytes()))
    yield pd.DataFrame(
        {
            "row": pairs.row,
            "label_row": pairs.row_of_label,
            "gap": (pairs.time_of_label - pairs.time).abs(),
        }
    )
