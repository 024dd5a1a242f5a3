"""Shared handling of ids, text and derived columns for all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    to_json,
    xxhash64,
)

from coppice.functions.columns import expand_struct_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, for operators that reference rows by id.

    Duplicates are resolved by content hash, so the result does not depend on partitioning or row order. When ids
    are already unique, as expected, only the id column is shuffled to verify this.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    row_structs = valid_df.select(col(key).alias("key"), F.struct("*").alias("row"))
    return (
        row_structs.groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any columns with the same names."""
    fields = expand_struct_once(struct)
    return df.drop(*df.select(fields).columns).select("*", fields)
