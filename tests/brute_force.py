"""A decision tree in plain Python that tries every split of every node, to check the real one against."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence

from coppice.trees.growth import TreeLimits

NODE_FIELDS = [
    "node_no",
    "feature",
    "threshold",
    "categories",
    "gain",
    "n_rows",
    "prediction",
]
SCHEMA = "id bigint, smooth double, `coarse value` int, spiky double, twin double, void double, colour string, label string"
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NUMERIC_FEATURES = ["smooth", "coarse value", "spiky", "twin", "void"]


def make_edge_case_rows(count: int, seed: int = 0, classes: str = "abc") -> list[dict]:
    """Learnable rows with nulls, NaN, infinities, both zeros, a hot value, a twin column and an empty one."""
    chance, rows = random.Random(seed), []
    for number in range(count):
        kind = chance.randrange(len(classes))
        smooth = (
            chance.choice(NON_FINITE_VALUES)
            if chance.random() < 0.06
            else chance.gauss(kind, 1)
        )
        rows.append(
            {
                "id": number,
                "smooth": smooth,
                "coarse value": chance.choice([None, *range(kind, kind + 6)]),
                "spiky": (
                    chance.choice([0.0, -0.0])
                    if chance.random() < 0.3 + kind / 5
                    else chance.gauss(0, 9)
                ),
                "twin": smooth,
                "void": None,
                "colour": chance.choice(
                    [None, "", "red", "Red", "grün", ["blue", "it's", "red "][kind % 3]]
                ),
                "label": classes[kind] if chance.random() > 0.02 else None,
            }
        )
    return rows


def impurity(labels: Sequence, criterion: str) -> float:
    shares = [count / len(labels) for count in Counter(labels).values()]
    return (
        1 - sum(p * p for p in shares)
        if criterion == "gini"
        else -sum(p * math.log2(p) for p in shares)
    )


def gain(left: Sequence, right: Sequence, criterion: str) -> float:
    n_rows = len(left) + len(right)
    sides = len(left) * impurity(left, criterion) + len(right) * impurity(
        right, criterion
    )
    decrease = impurity([*left, *right], criterion) - sides / n_rows
    return (
        decrease
        if criterion == "gini"
        else decrease / impurity([0] * len(left) + [1] * len(right), "entropy")
    )


def goes_left(value, threshold: float | None, categories: Sequence | None) -> bool:
    if value is None:
        return False
    return value <= threshold if threshold is not None else value in (categories or ())


def candidate_splits(
    rows: Sequence[dict], feature: str, classes: Sequence
) -> Iterator[tuple]:
    values = sorted(
        {
            row[feature]
            for row in rows
            if row[feature] is not None and row[feature] == row[feature]
        }
    )
    if not values or not isinstance(values[0], str):
        yield from ((float(value), None) for value in values)
    elif len(classes) > 2:
        for mask in range(1, 2 ** len(values)):
            yield None, [value for bit, value in enumerate(values) if mask >> bit & 1]
    else:
        outcomes = {
            value: [
                row["label"] == classes[-1] for row in rows if row[feature] == value
            ]
            for value in values
        }
        values.sort(key=lambda value: sum(outcomes[value]) / len(outcomes[value]))
        yield from (
            (None, sorted(values[: length + 1])) for length in range(len(values))
        )


def best_split(
    rows: Sequence[dict],
    features: Sequence[str],
    limits: TreeLimits,
    classes: Sequence = (),
) -> tuple | None:
    best, best_gain = None, limits.min_info_gain
    for feature in features:
        for threshold, categories in candidate_splits(rows, feature, classes):
            left = [
                row["label"]
                for row in rows
                if goes_left(row[feature], threshold, categories)
            ]
            right = [
                row["label"]
                for row in rows
                if not goes_left(row[feature], threshold, categories)
            ]
            if min(len(left), len(right)) >= limits.min_child_instances:
                found = gain(left, right, limits.criterion)
                if round(found, 9) > best_gain:
                    best = (feature, threshold, categories, found)
                    best_gain = round(found, 9)
    return best


def tree(
    rows: Sequence[dict],
    features: Sequence[str],
    limits: TreeLimits,
    classes: Sequence = (),
    root: int = 1,
) -> list[tuple]:
    """The nodes, as tuples of ``NODE_FIELDS``."""
    labelled = [row for row in rows if row["label"] is not None]
    classes = classes or sorted({row["label"] for row in labelled})
    nodes = []
    waiting = [(root, labelled)] if labelled else []
    while waiting:
        node_no, own = waiting.pop()
        counts = Counter(row["label"] for row in own)
        is_open = (
            node_no.bit_length() <= limits.max_depth
            and len(own) > limits.min_instances_per_node
        )
        split = best_split(own, features, limits, classes) if is_open else None
        nodes.append(
            (
                node_no,
                *(split or [None] * 4),
                len(own),
                min(counts, key=lambda name: (-counts[name], name)),
            )
        )
        for side in (0, 1) if split else ():
            waiting.append(
                (
                    2 * node_no + side,
                    [
                        row
                        for row in own
                        if goes_left(row[split[0]], *split[1:3]) != side
                    ],
                )
            )
    return nodes


def leaves(row: dict, nodes: Sequence[dict]) -> list[dict]:
    """The leaf that a row reaches in each tree of a node table, in tree order."""
    by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    reached = []
    for tree_no in sorted({node["tree_no"] for node in nodes}):
        node = by_key[tree_no, 1]
        while node["feature"] is not None:
            side = not goes_left(
                row[node["feature"]], node["threshold"], node["categories"]
            )
            node = by_key[tree_no, 2 * node["node_no"] + side]
        reached.append(node)
    return reached


def plurality_vote(votes: Sequence) -> tuple:
    """The winner and its votes; the first of the tied wins."""
    winner = max(votes, key=votes.count, default=None)
    return winner, votes.count(winner)
