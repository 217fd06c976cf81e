"""Tests for the held-out accuracy and saved outputs of training runs and experiments."""

from __future__ import annotations

import json
import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from flowlantern.models.saved_forest import load_forest
from flowlantern.operators.sampling import random_split
from flowlantern.operators.scaling import fit_z_scores
from flowlantern.plans.scoring_sql import COMPARE_SAVED_MODELS
from flowlantern.plans.shared_sql import USABLE_FLOWS_CTE
from flowlantern.sources.tables import load_classifier
from flowlantern.streaming.flows import score_messages
from tests.building import make_flow, flows
from tests.comparing import collect_rows, run_sql


def compute_accuracy_and_f1(predictions: pd.DataFrame) -> tuple[float, float]:
    """Return the accuracy and the F1 score of the attack class."""
    true_positives = (predictions.target * predictions.prediction).sum()
    return (predictions.target == predictions.prediction).mean(), 2 * true_positives / (
        predictions.target + predictions.prediction
    ).sum()


@pytest.fixture(scope="module")
def usable(folder) -> pd.DataFrame:
    return run_sql(f"WITH {USABLE_FLOWS_CTE} FROM usable", folder).to_pandas()


def test_external_pipeline_fitted_on_raw_column_names_can_score_flows(spark, tmp_path):
    stages = [
        VectorAssembler(inputCols=["SYN Flag Count"], outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaledFeatures"),
        RandomForestClassifier(
            featuresCol="scaledFeatures", labelCol="target", numTrees=2, maxDepth=1
        ),
    ]
    train_df = spark.range(50).selectExpr(
        "double(id % 2) AS `SYN Flag Count`", "double(id % 2) AS target"
    )
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "model"))
    scored_df = load_classifier(spark, str(tmp_path / "model")).score(
        flows(spark, make_flow(1), make_flow(2, syn_flag_count=None))
    )
    assert collect_rows(scored_df.select("flow_id", "prediction")) == [
        (1, 1.0),
        (2, 0.0),
    ]
