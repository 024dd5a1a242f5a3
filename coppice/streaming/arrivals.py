"""Deduplicate streaming records that may be delivered more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, key: str, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Keep the first row for each key. Rows with the same key must be exact duplicates.

    Keys stay in state indefinitely unless ``watermark`` gives an event-time column and a delay after which no
    duplicate can arrive.
    """
    batch_deduped_df = deduplicate_within_batch(df, key)
    if watermark is None:
        return batch_deduped_df.dropDuplicates([key])
    return batch_deduped_df.withWatermark(*watermark).dropDuplicates(
        [key, watermark[0]]
    )


def deduplicate_within_batch(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, so a heavily duplicated key does not skew a later shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
