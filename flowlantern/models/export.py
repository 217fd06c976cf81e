"""Export a saved MLlib pipeline to the node and scaler tables used by ``saved_forest``.

An exported model can be queried with SQL, truncated to its first trees, and served without MLlib. Its scores
match the pipeline's, except that a value within rounding error of a threshold may take the other branch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit, try_divide, when

from flowlantern.catalog import FEATURES
from flowlantern.models.saved_forest import SCALER_TYPES
from flowlantern.models.training import TrainedForest
from flowlantern.schema import require_columns
from flowlantern.workspace import create_small_dataframe, materialize_to_parquet


def export_forest(
    spark: SparkSession,
    model_path: str,
    output_dir: str,
    name: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write the pipeline to the two tables in ``output_dir`` as their only model, ``name``, and return its nodes.

    ``features`` defines the feature indices; the model may use any subset of them in any order.
    """
    model = TrainedForest.load(spark, model_path)
    require_columns(features, model.features, "the list of features")
    scaling_params = _extract_scaling_params(model)
    scaler_rows = [
        (name, index, *scaling_params.get(feature, (0.0, 0.0)))
        for index, feature in enumerate(features)
    ]
    materialize_to_parquet(
        create_small_dataframe(spark, scaler_rows, SCALER_TYPES).coalesce(1),
        f"{output_dir}/model_scalers.parquet",
    )

    feature_indices = array(
        *(lit(features.index(feature)) for feature in model.features)
    )
    benign_count = col("impurityStats")[0]
    attack_count = col("impurityStats")[1]
    mllib_df = spark.read.parquet(
        f"{model_path}/stages/*_{model.forest.uid}/data"
    ).select("treeID", "nodeData.*")
    nodes_df = mllib_df.select(
        lit(name).alias("model_name"),
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        coalesce(get(feature_indices, "split.featureIndex"), lit(-1)).alias(
            "feature_index"
        ),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        col("leftChild").alias("left_no"),
        col("rightChild").alias("right_no"),
        (benign_count + attack_count).cast("long").alias("fitted_rows"),
        coalesce(try_divide(attack_count, benign_count + attack_count), lit(0.0)).alias(
            "attack_share"
        ),
        when(col("leftChild") >= 0, col("gain")).otherwise(0.0).alias("gain"),
    )
    return materialize_to_parquet(nodes_df, f"{output_dir}/forest_nodes.parquet")


def _extract_scaling_params(model: TrainedForest) -> dict[str, tuple[float, float]]:
    """Combine all scaling stages into a single (center, spread) pair per feature."""
    centers = np.zeros(len(model.features))
    spreads = np.ones(len(model.features))
    for stage in model.pipeline.stages[1:-1]:
        if isinstance(stage, StandardScalerModel):
            centers += spreads * stage.mean.toArray() if stage.getWithMean() else 0.0
            spreads *= stage.std.toArray() if stage.getWithStd() else 1.0
        elif isinstance(stage, ElementwiseProduct):
            spreads /= stage.getScalingVec().toArray()
        else:
            raise TypeError(f"stage {stage.uid} is not a scaling")
    return dict(
        zip(
            model.features,
            zip(centers.tolist(), spreads.tolist(), strict=True),
            strict=True,
        )
    )
