"""Test evaluation metrics against worked examples and MLlib's evaluators."""

from __future__ import annotations

import pytest

from flowlantern.functions.labels import predict_class
from flowlantern.operators import evaluation
from flowlantern.workspace import create_small_dataframe
from tests.comparing import assert_same_rows


def make_scored_df(spark, *rows: tuple[float, float]):
    schema = {"target": "double", "attack_probability": "double"}
    return create_small_dataframe(spark, rows, schema).withColumn(
        "prediction", predict_class()
    )


def test_tied_scores_get_half_credit_in_auc_and_share_a_threshold(spark):
    scored_df = make_scored_df(spark, (0.0, 0.1), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8))
    assert_same_rows(evaluation.roc_auc(scored_df), [(2, 2, 0.875)])
    expected_curve = [
        (1, 0.8, 1, 0, 0.0, 0.5),
        (2, 0.4, 2, 1, 0.5, 0.0),
        (3, 0.1, 2, 2, 1.0, 0.0),
    ]
    assert_same_rows(evaluation.threshold_curve(scored_df), expected_curve)
