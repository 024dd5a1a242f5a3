"""Number duplicate rows so that each copy can be sampled independently.

A window function would send all duplicates of a row to one task. Instead, duplicates are counted, which
aggregates them before the shuffle, and then exploded back into numbered rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.functions.columns import quote
from coppice.plans.joins import hot_keys

COPIES_PER_RUN = 10_000


def count_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key and add the row count as ``copies``. Rows with the same key must be identical."""
    non_key_cols = [quote(name) for name in df.columns if name not in key]
    return df.groupBy(*map(quote, key)).agg(
        *(expr(f"first({name}) as {name}") for name in non_key_cols),
        expr("count(*) as copies"),
    )


def expand_copies(counts: DataFrame, deal_out: bool = True) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy_no``.

    Copies are first split into chunks. ``deal_out`` repartitions the chunks, which is only needed for hot keys.
    """
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN}L)) as _first"
    )
    if deal_out:
        chunks = chunks.repartition(
            int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    copy_no_sql = f"explode(sequence(_first, least(_first + {COPIES_PER_RUN}, copies) - 1)) as copy_no"
    return chunks.selectExpr("*", copy_no_sql).drop("copies", "_first")


def number_copies(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a zero-based index within each group of identical rows."""
    return expand_copies(
        count_copies(df, df.columns), deal_out=bool(hot_keys(df, df.columns))
    )
