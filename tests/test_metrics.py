"""Compare metrics with hand-computed values, brute-force pairwise AUC and MLlib's evaluator."""

import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from coppice.operators.metrics import (
    WEIGHTED_METRICS,
    approximate_roc_auc,
    confusion,
    roc_auc,
    weighted_metrics,
)
from coppice.plans.bounded import create_local_dataframe
from tests.support import assert_same_rows


def test_unpredicted_class_contributes_zero_to_weighted_metrics(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (None, 0), (1, None)]
    actual = weighted_metrics(
        confusion(create_local_dataframe(spark, pairs, "label int, prediction int"))
    )
    assert_same_rows(actual, [(6, 3, 0.5, 0.416667, 0.5, 0.452381)], 1e-6)


def test_weighted_metrics_match_mllib(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(4), rng.randrange(1, 6)) for _ in range(300)]
    scored = create_local_dataframe(spark, pairs, "label double, prediction double")
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        for name in metric_names
    ]
    assert_same_rows(
        weighted_metrics(confusion(scored)).select(*WEIGHTED_METRICS), [expected]
    )


@pytest.mark.parametrize(
    "compute, tolerance", [(roc_auc, 1e-12), (approximate_roc_auc, 0.002)]
)
def test_auc_equals_fraction_of_concordant_pairs(
    spark, many_slices, compute, tolerance
):
    rng = random.Random(6)
    samplers = {
        "spread": lambda label: rng.betavariate(2 + label, 3),
        "tied": lambda label: rng.randrange(3 + label) / 4,
        None: lambda label: 0.3 + 1e-7 * (rng.random() + label / 2),
        "beyond one": lambda label: rng.gauss(5 + label, 1),
    }
    rows = [
        (run, label, sample(label))
        for run, sample in samplers.items()
        for label in rng.choices([0, 1, 2], k=150)
    ]
    expected = [("one class", 1, 0, None)]
    for run in samplers:
        positives = [
            score for row_run, label, score in rows if row_run == run and label == 1
        ]
        negatives = [
            score for row_run, label, score in rows if row_run == run and label != 1
        ]
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        expected.append(
            (
                run,
                len(positives),
                len(negatives),
                u_statistic / len(positives) / len(negatives),
            )
        )

    rows += [
        ("one class", 1, 0.5),
        ("one class", 0, math.nan),
        ("unlabelled", None, 0.5),
        ("tied", 1, None),
    ]
    scored = create_local_dataframe(spark, rows, "run string, label int, p double")
    assert_same_rows(compute(scored, "label", "p", ["run"]), expected, tolerance)
