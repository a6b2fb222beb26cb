"""Tests for classification metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from factorloom.operators.classification import (
    classification_metrics,
    confusion_counts,
    discrimination_metrics,
)
from tests.helpers import NAN, make_dataframe, collect_rows


def test_accuracy_macro_f1_and_weighted_f1(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (None, 1), (1, None)]
    metrics = classification_metrics(
        confusion_counts(make_dataframe(spark, pairs, "label int, prediction int"))
    ).first()
    assert tuple(metrics) == pytest.approx((6, 0.666667, 0.472222, 0.611111), abs=1e-6)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark, either_plan):
    rows = [
        (1, 1.0, False),
        (1, 2.0, False),
        (1, 2.0, True),
        (1, 3.0, True),
        (1, NAN, True),
        (2, 1.0, True),
    ]
    metrics_df = discrimination_metrics(
        make_dataframe(spark, rows, "g int, score double, hit boolean"),
        "score",
        F.col("hit"),
        ["g"],
    )
    assert collect_rows(metrics_df) == [(1, 2, 2, 0.875, 0.5), (2, 1, 0, None, None)]
