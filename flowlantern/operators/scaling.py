"""Per-feature statistics and the scalers fitted from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from flowlantern.catalog import FEATURES
from flowlantern.functions.features import (
    IDENTITY,
    double_literal,
    unpivot_features,
    build_feature_lookup,
)
from flowlantern.schema import quoted


def compute_feature_statistics(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean, and sample and population standard deviations of each feature's finite values.

    Returns one row per feature. Constant features are detected by ``min == max``, so rounding errors
    cannot give them a nonzero standard deviation.
    """
    is_constant = F.min("value") == F.max("value")
    nonconstant_mask = (~is_constant).cast("double")
    statistics = (
        unpivot_features(flows, features)
        .filter(F.abs("value") < float("inf"))
        .groupBy("feature_index")
        .agg(
            count("*").alias("value_count"),
            when(is_constant, F.min("value"))
            .otherwise(avg("value"))
            .alias("mean_value"),
            (stddev_samp("value") * nonconstant_mask).alias("sample_std"),
            (stddev_pop("value") * nonconstant_mask).alias("population_std"),
        )
    )
    feature_lookup = build_feature_lookup(flows.sparkSession, features)
    return feature_lookup.join(statistics, "feature_index", "left").fillna(
        0, ["value_count"]
    )


def compute_feature_shift(
    labeled: DataFrame, live: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean shift from ``labeled`` to ``live``, in standard deviations of ``labeled``."""
    labeled_stats = compute_feature_statistics(labeled, features).select(
        "column_name",
        col("value_count").alias("labeled_values"),
        col("mean_value").alias("labeled_mean"),
        col("population_std").alias("labeled_std"),
    )
    live_stats = compute_feature_statistics(live, features).select(
        "column_name",
        col("value_count").alias("live_values"),
        col("mean_value").alias("live_mean"),
    )
    shift = try_divide(col("live_mean") - col("labeled_mean"), "labeled_std")
    return labeled_stats.join(live_stats, "column_name").withColumn("mean_shift", shift)


@dataclass(frozen=True)
class FeatureScaler:
    """Scales each feature to ``(value - center) / spread``, or to 0 if the spread is 0."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    def scaled_features(self, sql_template: str = IDENTITY) -> Column:
        """Apply ``sql_template`` to each raw value and return the scaled features as an array column."""
        expressions = [
            (
                f"({sql_template.format(quoted(feature))} - {double_literal(center)}) / {double_literal(spread)}"
                if spread
                else "0d"
            )
            for feature, center, spread in zip(
                self.features, self.centers, self.spreads, strict=True
            )
        ]
        return expr(f"array({', '.join(expressions)})").alias("scaled_features")


def fit_unit_deviation(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> FeatureScaler:
    """Fit a scaler that divides by the sample standard deviation without centring, so zeros stay 0.

    Constant features are scaled to 0.
    """
    statistics = sorted(compute_feature_statistics(train, features).collect())
    return FeatureScaler(
        tuple(features),
        (0.0,) * len(features),
        tuple(row.sample_std or 0.0 for row in statistics),
    )


def fit_z_scores(train: DataFrame, features: Sequence[str] = FEATURES) -> FeatureScaler:
    """Fit a z-score scaler using the population standard deviation. Constant features are only centred."""
    statistics = sorted(compute_feature_statistics(train, features).collect())
    return FeatureScaler(
        tuple(features),
        tuple(row.mean_value or 0.0 for row in statistics),
        tuple(row.population_std or 1.0 for row in statistics),
    )
