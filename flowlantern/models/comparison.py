"""Compare models on labelled flows. Each comparison scans the flows once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from flowlantern.functions.labels import (
    DECISION_THRESHOLD,
    normalize_label,
    target,
    predict_class,
)
from flowlantern.models.classifier import Classifier
from flowlantern.models.saved_forest import SavedForest
from flowlantern.operators.evaluation import (
    accuracy,
    confusion_matrix,
    f1,
    flow_total,
    weighted_f1,
)


def score_with_models(
    flows: DataFrame, models: Sequence[Classifier], *keep_cols: Column | str
) -> DataFrame:
    """Return one row per flow and model with ``keep_cols``, the model name, probability and prediction."""
    score_structs = {}
    for index, model in enumerate(models):
        column = f"_probability_{index}"
        flows = model.score(flows).withColumnRenamed("attack_probability", column)
        score_structs[column] = struct(
            lit(model.name).alias("model_name"), col(column).alias("attack_probability")
        )
    scored_df = flows.select(*keep_cols, *score_structs).select(
        "*", inline(array(*score_structs.values()))
    )
    return scored_df.drop(*score_structs).withColumn("prediction", predict_class())


def compare_models(test_df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Compute each model's accuracy, attack F1 and weighted F1. ``test_df`` must have a ``target`` column."""
    return confusion_matrix(
        score_with_models(test_df, models, "target"), "model_name"
    ).select(
        "model_name",
        flow_total().alias("test_rows"),
        accuracy(),
        f1().alias("attack_f1"),
        weighted_f1(),
    )


def agreement_by_label(
    flows: DataFrame, first_model: SavedForest, second_model: SavedForest
) -> DataFrame:
    """Count the flows flagged by both, one or neither model per label. Per-model columns use the model names."""
    predictions_df = flows.select(
        normalize_label(col("label")).alias("label"),
        (first_model.attack_probability() > DECISION_THRESHOLD).alias("by_first"),
        (second_model.attack_probability() > DECISION_THRESHOLD).alias("by_second"),
    )
    flagged_by_first = col("by_first")
    flagged_by_second = col("by_second")
    return predictions_df.groupBy("label").agg(
        count("*").alias("flow_count"),
        count_if(flagged_by_first & flagged_by_second).alias("flagged_by_both"),
        count_if(flagged_by_first & ~flagged_by_second).alias(
            f"{first_model.name}_only"
        ),
        count_if(~flagged_by_first & flagged_by_second).alias(
            f"{second_model.name}_only"
        ),
        count_if(~flagged_by_first & ~flagged_by_second).alias("flagged_by_neither"),
        avg(flagged_by_first.cast("double")).alias(f"{first_model.name}_rate"),
        avg(flagged_by_second.cast("double")).alias(f"{second_model.name}_rate"),
    )


def confusion_by_tree_count(
    flows: DataFrame, forests: Sequence[SavedForest]
) -> DataFrame:
    """Compute each model's confusion matrix using only its first 1, 2, ... trees.

    Most flows get the same prediction at every tree count, so flows are pre-aggregated by prediction sequence
    before each sequence is exploded into one row per tree count.
    """

    def build_model_predictions(predict_fn: Callable[[SavedForest], Column]) -> Column:
        pairs = array(
            *(struct(lit(forest.name), predict_fn(forest)) for forest in forests)
        )
        return pairs.cast("array<struct<model_name: string, verdicts: array<boolean>>>")

    sequence_counts_df = (
        flows.withColumn("target", target())
        .select(
            "target",
            inline(build_model_predictions(SavedForest.verdicts_by_tree_count)),
        )
        .groupBy("model_name", "target", "verdicts")
        .count()
    )
    placeholders = build_model_predictions(
        lambda forest: array_repeat(lit(False), forest.tree_count)
    )
    placeholder_df = flows.sparkSession.range(0, 1, 1, 1).select(inline(placeholders))
    predictions_df = (
        sequence_counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select(
            "model_name",
            "target",
            "count",
            posexplode("verdicts").alias("tree_no", "flagged"),
        )
        .withColumns(
            {
                "tree_count": col("tree_no") + 1,
                "prediction": col("flagged").cast("double"),
            }
        )
    )
    return confusion_matrix(
        predictions_df, "model_name", "tree_count", weight="count"
    ).select("*", accuracy())
