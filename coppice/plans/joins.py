"""Skew-resistant and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from coppice.functions.columns import quote, get_column_type
from coppice.plans.balance import has_small_input
from coppice.plans.bounded import from_arrow
from coppice.plans.lineage import cached

# A key is hot if its row count exceeds both HOT_KEY_ROWS and the total row count divided by MAX_TASKS.
HOT_KEY_ROWS = 200_000
MAX_TASKS = 100_000

# Target number of keys, from both sides combined, that each task sorts in an anti join.
KEYS_PER_TASK = 1_000_000

_SAMPLED_ROWS_PER_HOT_KEY = 50


def join_on_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = expr(
        " and ".join(f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    match_null: bool = False,
) -> DataFrame:
    """Left or inner join to ``lookup_df``, which can be any size but must have at most one row per key.

    Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows are duplicates.
    Hot keys are therefore detected by sampling and salted: their rows are spread across tasks in proportion to
    the key's frequency, and the matching lookup row is replicated for each salt.
    """
    join_fn = join_on_equal if match_null else DataFrame.join
    hot_key_table = hot_keys(rows, [key])
    if not hot_key_table:
        return join_fn(rows, lookup_df, [key], how)

    salt_counts = broadcast(from_arrow(rows.sparkSession, hot_key_table))
    salted_df, replicated_df = (
        side.join(
            salt_counts, expr(f"{_key_hash_sql(rows, [key])} = _key_hash"), "left"
        )
        .withColumn("_salt", expr(salt_sql))
        .drop(*salt_counts.columns)
        for side, salt_sql in [
            (rows, "spark_partition_id() % nvl(_n_salts, 1)"),
            (lookup_df, "explode(sequence(0, nvl(_n_salts, 1) - 1))"),
        ]
    )
    return join_fn(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def find_unmatched_entries(
    lookup_df: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    """Anti join ``lookup_df``, which must have at most one row per key, against ``rows``.

    Keys compress so well that adaptive query execution would coalesce many millions of them into one task, so
    the partition count for large inputs is based on row count. Keys are first deduplicated per source partition,
    which spreads hot keys across tasks.
    """
    keys = rows.select(quote(key))
    if has_small_input(keys) and has_small_input(lookup_df):
        return lookup_df.join(keys.distinct(), key, "left_anti")

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, 1 + (keys.count() + lookup_df.count()) // KEYS_PER_TASK
    )
    salted_keys = keys.filter(f"{quote(key)} is not null").withColumn(
        "_salt", spark_partition_id()
    )
    deduped_keys = (
        salted_keys.repartition(n_partitions, quote(key), "_salt")
        .distinct()
        .drop("_salt")
    )
    lookup_df, deduped_keys = (
        side.repartition(n_partitions, quote(key)) for side in (lookup_df, deduped_keys)
    )
    return lookup_df.join(deduped_keys.hint("merge"), key, "left_anti")


def hot_keys(rows: DataFrame, key: Sequence[str]) -> pa.Table | None:
    """Return the hash and salt count of each hot key (at most ``MAX_TASKS`` keys), or None for a small input."""
    if has_small_input(rows):
        return None
    hashes = rows.selectExpr(f"{_key_hash_sql(rows, key)} as _key_hash")
    sample = hashes.sample(min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
    with cached(sample):
        min_count = max(_SAMPLED_ROWS_PER_HOT_KEY, sample.count() / MAX_TASKS)
        hot_key_counts = (
            sample.groupBy("_key_hash").count().filter(col("count") >= min_count)
        )
        return hot_key_counts.selectExpr(
            "_key_hash", f"int(ceil(4 * count / {min_count})) as _n_salts"
        ).toArrow()


def _key_hash_sql(rows: DataFrame, key: Sequence[str]) -> str:
    """Build SQL that hashes the key using its column types in ``rows``, so both join sides hash consistently."""
    return f"xxhash64({', '.join(f'try_cast({quote(name)} as {get_column_type(rows, name)})' for name in key)})"
