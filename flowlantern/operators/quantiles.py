"""Approximate feature quantiles, computed from mergeable sketches to avoid a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from flowlantern.catalog import FEATURES, RATES
from flowlantern.functions.features import double_literal, feature_array, feature_name

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.0008 with 99% confidence.
_SKETCH_SIZE = 4_000
_SKETCHES_PER_MERGE = 256


def compute_bin_edges(
    flows: DataFrame, features: Sequence[str] = FEATURES, bins: int = 32
) -> DataFrame:
    """Compute the approximate interior edges of each feature's equal-frequency bins.

    Per-partition sketches are merged in two stages, so that no single task has to merge all of them.
    """
    probabilities = ", ".join(double_literal(edge / bins) for edge in range(1, bins))
    sketches = feature_array(features, f"kll_sketch_agg_double({{0}}, {_SKETCH_SIZE})")
    edges = expr(
        f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {_SKETCH_SIZE}), array({probabilities}))"
    )
    return (
        flows.withColumn("_merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("_merge")
        .agg(sketches.alias("sketches"))
        .select(posexplode("sketches").alias("feature_index", "sketch"))
        .groupBy("feature_index")
        .agg(edges.alias("edges"))
        .select(
            feature_name("feature_index", features),
            posexplode("edges").alias("edge_no", "edge_value"),
        )
        .withColumn("edge_no", col("edge_no") + 1)
    )


def compute_rate_percentiles(
    flows: DataFrame, key: Column, accuracy: int = 2_000
) -> DataFrame:
    """Compute the count and ``PERCENTILES`` of each flow rate's finite values per ``key``, in batch or streaming."""
    rates_df = flows.select(key, *RATES)
    key_name = rates_df.columns[0]
    percentiles = percentile_approx("value", list(PERCENTILES.values()), accuracy)
    return (
        rates_df.unpivot(key_name, list(RATES), "metric", "value")
        .filter(F.abs("value") < float("inf"))
        .groupBy(key_name, "metric")
        .agg(
            count("*").alias("value_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )
