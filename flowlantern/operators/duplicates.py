"""Flow deduplication. Two flows are duplicates if their features and labels are equal; null equals NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from flowlantern.catalog import FEATURES
from flowlantern.functions.features import (
    NORMALIZE_FOR_COMPARISON,
    any_feature,
    evaluate_once,
    feature_array,
    unpack_features,
)
from flowlantern.functions.hashing import fingerprint
from flowlantern.functions.labels import ATTACK, BENIGN
from flowlantern.operators.joins import join_lookup
from flowlantern.operators.relational import (
    top_n_per_key,
    sum_aggregates,
    add_grand_total_group,
)
from flowlantern.operators.sampling import TEST, TRAIN
from flowlantern.schema import quoted
from flowlantern.workspace import checkpoint_dataframe

# Matches null and -0, the values that NORMALIZE_FOR_COMPARISON changes. Only -0 has the reciprocal -infinity.
_IS_NULL_OR_NEGATIVE_ZERO = "({0} IS NULL OR ({0} = 0d AND pow({0}, -1d) < 0d))"

# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def _prepare_dedup_keys(
    flows: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the flows with values normalized for comparison, and the columns to hash as the deduplication key."""
    values = evaluate_once(feature_array(features, NORMALIZE_FOR_COMPARISON)).alias(
        "values"
    )
    dedup_keys = [col("values"), col("label"), col("label").isNull()]
    return flows.select("flow_id", "source_file", "label", values), dedup_keys


def drop_duplicates(
    flows: DataFrame, features: Sequence[str] = FEATURES, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate flows, keeping the one with the lowest id and preserving its original values.

    Pass ``within=["source_file"]`` to deduplicate within each file. Because rows are removed, this compares
    actual values rather than fingerprints. The normalized values are shuffled once; the original values
    are included in the shuffle only for the few flows that normalization changes.
    """
    non_feature_columns = [name for name in flows.columns if name not in features]
    packed_df = flows.select(
        *non_feature_columns,
        feature_array(features, NORMALIZE_FOR_COMPARISON).alias("_values"),
        when(
            any_feature(_IS_NULL_OR_NEGATIVE_ZERO, features), feature_array(features)
        ).alias("_original"),
    )
    # Putting the hash first lets the sort order most rows without comparing their arrays.
    deduplicated_df = top_n_per_key(
        packed_df, [xxhash64("_values"), "_values", "label", *within], ["flow_id"]
    )
    restored_df = deduplicated_df.select(
        *non_feature_columns, coalesce("_original", "_values").alias("features")
    )
    return unpack_features(restored_df, features).selectExpr(
        *map(quoted, flows.columns)
    )


def count_duplicates(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count total, distinct and duplicate rows per source file, plus distinct rows first seen in another file."""
    normalized_df, dedup_keys = _prepare_dedup_keys(flows, features)
    per_file_df = checkpoint_dataframe(
        normalized_df.groupBy(
            fingerprint(*dedup_keys).alias("identity"), "source_file"
        ).agg(F.min("flow_id").alias("flow_id"), count("*").alias("copies"))
    )
    row_counts_df = per_file_df.groupBy("source_file").agg(
        F.sum("copies").alias("total_rows"), count("*").alias("distinct_rows")
    )
    first_seen_counts_df = (
        per_file_df.groupBy("identity.high", "identity.low")
        .agg(min_by("source_file", "flow_id").alias("source_file"))
        .groupBy("source_file")
        .count()
    )
    return row_counts_df.join(first_seen_counts_df, "source_file", "left").select(
        *row_counts_df.columns,
        (col("total_rows") - col("distinct_rows")).alias("duplicate_rows"),
        (col("distinct_rows") - coalesce("count", lit(0))).alias("seen_elsewhere_rows"),
    )


def estimate_distinct(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate the distinct flow count per source file and overall. Only HyperLogLog sketches are shuffled."""
    normalized_df, dedup_keys = _prepare_dedup_keys(flows, features)
    per_file_df = normalized_df.groupBy("source_file").agg(
        count("*").alias("total_rows"),
        hll_sketch_agg(xxhash64(*dedup_keys), _SKETCH_BITS).alias("sketch"),
    )
    return (
        add_grand_total_group(per_file_df, "source_file")
        .groupBy("source_file")
        .agg(
            *sum_aggregates("total_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .select(
            "source_file",
            "total_rows",
            least("estimate", "total_rows").alias("distinct_estimate"),
        )
    )


def measure_holdout_leakage(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count test flows, and those whose features also occur in the training set, per source file and overall.

    ``df`` must have ``split`` and ``target`` columns. A random forest can memorize flows, so leaked flows
    inflate the scores, while contradicted flows (seen in training only with the opposite class) lower them.
    """
    values = evaluate_once(feature_array(features, NORMALIZE_FOR_COMPARISON)).alias(
        "values"
    )
    counts_df = checkpoint_dataframe(
        df.select("source_file", "split", "target", values)
        .groupBy(
            fingerprint("values").alias("identity"), "source_file", "split", "target"
        )
        .count()
    )
    overlap_df = (
        counts_df.groupBy("identity")
        .agg(
            bool_or(col("split") == TEST).alias("tested"),
            bool_or((col("split") == TRAIN) & (col("target") == BENIGN)).alias(
                "as_benign"
            ),
            bool_or((col("split") == TRAIN) & (col("target") == ATTACK)).alias(
                "as_attack"
            ),
        )
        .filter(col("tested") & (col("as_benign") | col("as_attack")))
    )
    matches_train_target = when(col("target") == ATTACK, col("as_attack")).otherwise(
        col("as_benign")
    )
    measures = {
        "test_rows": col("count"),
        "leaked_rows": when(matches_train_target, col("count")),
        "contradicted_rows": when(~matches_train_target, col("count")),
    }
    test_df = join_lookup(
        counts_df.filter(col("split") == TEST),
        overlap_df,
        ["identity"],
        spread_by="source_file",
        how="left",
    )
    per_file_df = (
        test_df.withColumns(measures)
        .groupBy("source_file")
        .agg(*sum_aggregates(*measures))
    )
    return (
        add_grand_total_group(per_file_df, "source_file")
        .groupBy("source_file")
        .agg(*sum_aggregates(*measures))
    )
