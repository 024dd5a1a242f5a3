"""Ensemble voting over arrays that hold each tree's predicted class index, in tree order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr

from coppice.trees.arrays import to_list_array, to_matrix, take_unchecked

ABSTAIN = -1


def with_vote_counts(
    df: DataFrame, tree_votes: Column, n_trees: int, n_classes: int
) -> DataFrame:
    """Add a ``_count`` struct with the predicted ``class_no``, its ``votes``, and per-class counts in ``tally``.

    If ``tree_votes`` comes from a UDF, Spark chains the two UDFs and sends only the result back to the JVM.
    """
    if n_trees == 1:
        counts_sql = f"transform(sequence(0, {n_classes - 1}), class_no -> int(class_no = _ballot))"
        fields_sql = f"nullif(_ballot, {ABSTAIN}) as class_no, int(_ballot != {ABSTAIN}) as votes, {counts_sql} as tally"
        exploded_df = df.withColumn("_ballot", explode(tree_votes))
        return exploded_df.withColumn("_count", expr(f"struct({fields_sql})")).drop(
            "_ballot"
        )

    def count_votes(vote_lists: pa.Array) -> pa.Array:
        winner, vote_counts = _plurality_vote(to_matrix(vote_lists, n_trees), n_classes)
        fields = [
            pa.array(winner, mask=winner == ABSTAIN),
            vote_counts.max(axis=1),
            to_list_array(vote_counts),
        ]
        return pa.StructArray.from_arrays(fields, ["class_no", "votes", "tally"])

    return df.withColumn(
        "_count",
        arrow_udf(count_votes, "class_no int, votes int, tally array<int>")(tree_votes),
    )


def prefix_predictions(
    tree_votes: Column, n_trees: int, n_classes: int, prefix_sizes: Sequence[int]
) -> Column:
    """Return the class predicted by the first n trees for each n in ``prefix_sizes``, or ``ABSTAIN`` when n is 0."""

    def predict_prefixes(vote_lists: pa.Array) -> pa.Array:
        votes = np.pad(
            to_matrix(vote_lists, n_trees), ((0, 0), (1, 0)), constant_values=ABSTAIN
        )
        return to_list_array(
            np.column_stack(
                [_plurality_vote(votes[:, : n + 1], n_classes)[0] for n in prefix_sizes]
            )
        )

    return arrow_udf(predict_prefixes, "array<int>")(tree_votes)


def _plurality_vote(votes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the winning class and per-class vote counts for each row, breaking ties by tree order."""
    rows = np.arange(len(votes))
    flat_indices = rows[:, None] * (n_classes + 1) + (votes - ABSTAIN)
    counts = (
        np.bincount(flat_indices.ravel(), minlength=len(rows) * (n_classes + 1))
        .astype(np.int32)
        .reshape(len(rows), -1)
    )
    counts[:, 0] = 0
    return (
        votes[rows, take_unchecked(counts.ravel(), flat_indices).argmax(axis=1)],
        counts[:, 1:],
    )
