"""Random forests stored as two tables: tree nodes and feature scalers.

The format is independent of the training library. The nodes are broadcast, and each task traverses the trees
for one batch of flows at a time. In SQL, the same trees would need tens of thousands of nested conditions,
which Spark would replan and recompile for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    dense_rank,
    desc,
    element_at,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
)

from flowlantern.catalog import FEATURES
from flowlantern.functions.features import (
    AS_DOUBLE,
    ZERO_IF_MISSING,
    feature_array,
    feature_name,
    string_array,
)
from flowlantern.functions.labels import DECISION_THRESHOLD, predict_class
from flowlantern.functions.vectors import from_matrix
from flowlantern.models.classifier import ModelNotFoundError
from flowlantern.models.tree_walk import (
    compute_feature_contributions,
    flatten_forest,
    predict_tree_probabilities,
)
from flowlantern.operators.scaling import FeatureScaler
from flowlantern.schema import require_columns

NODE_TYPES = {
    "model_name": "string",
    "tree_no": "int",
    "node_no": "int",
    "feature_index": "int",
    "threshold": "double",
    "left_no": "int",
    "right_no": "int",
    "fitted_rows": "bigint",
    "attack_share": "double",
    "gain": "double",
}
SCALER_TYPES = {
    "model_name": "string",
    "feature_index": "int",
    "center": "double",
    "spread": "double",
}

# Approximate node limit per group of trees collected and broadcast. At 41 bytes per node, this is about 200 MB.
MAX_NODES = 5_000_000


class SavedForest:
    """A saved random forest that scores batch and streaming DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tree_groups: Iterable[pa.Table],
        scaling: FeatureScaler,
    ):
        self.name = name
        self.features = scaling.features
        self.scaling = scaling
        self._groups, root_probabilities = [], []
        for nodes in tree_groups:
            arrays = flatten_forest(
                nodes, np.array(scaling.centers), np.array(scaling.spreads)
            )
            self._groups.append(spark.sparkContext.broadcast(arrays))
            root_probabilities += arrays["attack_share"][arrays["roots"]].tolist()
        self.tree_count = len(root_probabilities)
        self.base_probability = sum(root_probabilities) / self.tree_count

    def attack_probability(self) -> Column:
        """Return each flow's leaf attack probability, averaged over all trees."""
        groups, tree_count = self._groups, self.tree_count

        def attack_probability(flows: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    predict_tree_probabilities(group.value, flows).sum(axis=0)
                    for group in groups
                )
                / tree_count
            )

        return arrow_udf(attack_probability, "double")(self._inputs())

    def verdicts_by_tree_count(self) -> Column:
        """Return a boolean array of each flow's attack predictions using the first 1, 2, ... trees."""
        groups = self._groups

        def verdicts(flows: pa.Array) -> pa.Array:
            prefix_sums = (
                np.vstack(
                    [predict_tree_probabilities(group.value, flows) for group in groups]
                )
                .cumsum(axis=0)
                .T
            )
            return from_matrix(
                prefix_sums / np.arange(1, prefix_sums.shape[1] + 1)
                > DECISION_THRESHOLD
            )

        return arrow_udf(verdicts, "array<boolean>")(self._inputs())

    def explain(self, flows: DataFrame) -> DataFrame:
        """Add per-feature contributions to the attack probability, with the largest contributor as ``top_feature``.

        Each split on a decision path attributes the change in attack probability to its split feature, so
        ``base_probability`` (the mean over the root nodes) and ``contributions`` sum to the attack probability.
        """
        groups, tree_count = self._groups, self.tree_count

        def contributions(batch: pa.Array) -> pa.Array:
            return from_matrix(
                sum(
                    compute_feature_contributions(group.value, batch)
                    for group in groups
                )
                / tree_count
            )

        explained_df = flows.withColumn(
            "contributions", arrow_udf(contributions, "array<double>")(self._inputs())
        )
        top_position = array_position("contributions", array_max("contributions")).cast(
            "int"
        )
        top_feature = element_at(string_array(self.features), top_position)
        return explained_df.withColumns(
            {"base_probability": lit(self.base_probability), "top_feature": top_feature}
        )

    def score(self, flows: DataFrame, keep_scaled: bool = False) -> DataFrame:
        """See ``Classifier.score``."""
        require_columns(
            flows.columns, self.features, f"the input of model {self.name!r}"
        )
        scored_df = flows.withColumn("attack_probability", self.attack_probability())
        output_cols = {"prediction": predict_class()}
        if keep_scaled:
            output_cols["scaled_features"] = self.scaling.scaled_features(
                ZERO_IF_MISSING
            )
        return scored_df.withColumns(output_cols)

    def _inputs(self) -> Column:
        return feature_array(self.features, AS_DOUBLE)


def load_forests(
    nodes: DataFrame, scalers: DataFrame, features: Sequence[str] = FEATURES
) -> list[SavedForest]:
    """Load all models from the two tables, sorted by name. ``features`` maps feature indices to names."""
    names = sorted(name for (name,) in nodes.select("model_name").distinct().collect())
    return [load_forest(nodes, scalers, name, features) for name in names]


def load_forest(
    nodes: DataFrame, scalers: DataFrame, name: str, features: Sequence[str] = FEATURES
) -> SavedForest:
    """Load the model ``name`` from the node and scaler tables."""
    model_filter = col("model_name") == name
    params = (
        scalers.filter(model_filter)
        .limit(len(features) + 1)
        .toArrow()
        .sort_by("feature_index")
        .to_pydict()
    )
    if params["feature_index"] != list(range(len(features))):
        raise ModelNotFoundError(
            f"there is no saved model {name!r} with a scaler for these {len(features)} features"
        )
    scaler = FeatureScaler(
        tuple(features), tuple(params["center"]), tuple(params["spread"])
    )
    model_nodes_df = nodes.filter(model_filter).drop(
        "model_name", "fitted_rows", "gain"
    )
    return SavedForest(
        nodes.sparkSession, name, _iter_tree_groups(model_nodes_df, name), scaler
    )


def _iter_tree_groups(nodes: DataFrame, name: str) -> Iterator[pa.Table]:
    """Yield groups of whole trees in order, bisecting until each has at most ``MAX_NODES`` nodes or one tree."""
    group = nodes.limit(MAX_NODES + 1).toArrow()
    if not len(group):
        raise ModelNotFoundError(f"saved model {name!r} has no trees")
    if len(group) <= MAX_NODES:
        yield group
        return
    del group
    min_tree_no, max_tree_no = nodes.agg(F.min("tree_no"), F.max("tree_no")).first()
    if min_tree_no == max_tree_no:
        yield nodes.toArrow()
        return
    in_lower_half = col("tree_no") <= (min_tree_no + max_tree_no) // 2
    for predicate in (in_lower_half, ~in_lower_half):
        yield from _iter_tree_groups(nodes.filter(predicate), name)


def impurity_importances(
    nodes: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank each model's features by mean decrease in impurity, normalized per tree."""
    tree_window = Window.partitionBy("model_name", "tree_no")
    model_window = Window.partitionBy("model_name")
    weights_df = (
        nodes.filter(col("feature_index") >= 0)
        .groupBy("model_name", "tree_no", "feature_index")
        .agg(F.sum(col("gain") * col("fitted_rows")).alias("decrease"))
        .withColumn(
            "weight", try_divide("decrease", F.sum("decrease").over(tree_window))
        )
        .filter(col("weight").isNotNull())
        .withColumn("trees", dense_rank().over(model_window.orderBy("tree_no")))
    )
    all_features_df = (
        nodes.select("model_name")
        .distinct()
        .withColumn("feature_index", explode(sequence(lit(0), lit(len(features) - 1))))
    )
    return (
        weights_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("model_name", "feature_index")
        .agg(F.sum("weight").alias("weight"), F.max("trees").alias("trees"))
        .withColumn(
            "importance",
            coalesce(col("weight") / F.max("trees").over(model_window), lit(0.0)),
        )
        .select(
            "model_name",
            feature_name("feature_index", features),
            "importance",
            row_number()
            .over(model_window.orderBy(desc("importance"), "feature_index"))
            .alias("importance_rank"),
        )
    )
