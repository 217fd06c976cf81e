"""Policies for handling missing and infinite values, and training data preparation."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from flowlantern.catalog import FEATURES, RATES
from flowlantern.functions.features import (
    IS_INFINITE,
    IS_MISSING,
    IS_NULL,
    NULL_UNLESS_FINITE,
    ZERO_IF_MISSING,
    any_feature,
    count_features,
    map_features,
)
from flowlantern.functions.labels import target
from flowlantern.schema import require_columns


class MissingValuePolicy(Enum):
    """Defines which flows a pipeline stage drops. Null and NaN features in the remaining flows are filled with 0."""

    CLEANING = "cleaning"
    TRAINING = "training"
    SERVING = "serving"

    def drops(self, features: Sequence[str] = FEATURES) -> Column:
        """Return a predicate matching the flows to drop.

        Cleaning drops flows with a null label or a missing or infinite feature, training drops those with a
        null or infinite rate, and serving drops none.
        """
        if self is MissingValuePolicy.CLEANING:
            return col("label").isNull() | any_feature(
                f"{IS_MISSING} OR {IS_INFINITE}", features
            )
        if self is MissingValuePolicy.TRAINING:
            return any_feature(f"{IS_NULL} OR {IS_INFINITE}", RATES)
        return lit(False)


def fill_missing(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast features to double and replace null and NaN with 0. Infinite values are preserved."""
    return map_features(flows, ZERO_IF_MISSING, features)


def nullify_non_finite(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace infinite and NaN features with null, for readers that only recognize null as an invalid value."""
    return map_features(flows, NULL_UNLESS_FINITE, features)


def apply_policy(
    flows: DataFrame, policy: MissingValuePolicy, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Filter flows according to ``policy`` and fill the remaining missing features."""
    return fill_missing(flows.filter(~policy.drops(features)), features)


def prepare_training_data(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the training data, with finite features and a binary ``target`` in place of the label.

    In addition to applying the training policy, this drops flows with any infinite feature, because a scaler
    cannot be fitted on them.
    """
    require_columns(flows.columns, [*features, "label"])
    finite_df = flows.filter(~any_feature(IS_INFINITE, features))
    return (
        apply_policy(finite_df, MissingValuePolicy.TRAINING, features)
        .withColumn("target", target())
        .drop("label")
    )


def summarize_policy_impact(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count kept and dropped rows, filled cells, and kept rows with infinite values, per source file and policy."""
    counts_df = flows.groupBy(
        "source_file",
        any_feature(IS_INFINITE, features).alias("infinite"),
        *(policy.drops(features).alias(policy.value) for policy in MissingValuePolicy),
    ).agg(
        count("*").alias("flows"),
        F.sum(count_features(IS_MISSING, features)).alias("missing"),
    )
    outcomes_df = counts_df.unpivot(
        ["source_file", "infinite", "flows", "missing"],
        [policy.value for policy in MissingValuePolicy],
        "policy",
        "dropped",
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_retained = ~col("dropped")
    return outcomes_df.groupBy("source_file", "policy").agg(
        sum_if("flows", is_retained).alias("kept_rows"),
        sum_if("flows", ~is_retained).alias("dropped_rows"),
        sum_if("missing", is_retained).alias("filled_cells"),
        sum_if("flows", is_retained & col("infinite")).alias("infinite_rows"),
    )
