"""Queries that profile, deduplicate, sample and split the labelled flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlantern.functions.features import (
    IS_INFINITE,
    IS_NULL,
    count_features,
    feature_array,
    feature_name,
    pack_features,
)
from flowlantern.functions.labels import target
from flowlantern.operators import duplicates, profiling, sampling
from flowlantern.operators.narrowing import portable_type, compute_value_ranges
from flowlantern.operators.preparation import (
    MissingValuePolicy,
    apply_policy,
    nullify_non_finite,
    summarize_policy_impact,
)
from flowlantern.sources import files
from flowlantern.sources.flow_files import build_output_name, read_flow_files
from flowlantern.sources.narrowed_files import write_narrowed_outputs
from flowlantern.sources.tables import Tables
from flowlantern.workspace import make_work_folder


def profile_labeled_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, class balance and missing or infinite values, per file and overall."""
    flows = Tables(spark, folder).flows
    files.write_json(
        spark,
        f"{make_work_folder(spark, 'profile')}/columns.json",
        profiling.describe_columns(flows),
    )
    return profiling.profile_flows(flows)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw label with its class and count, ranked by descending frequency."""
    return profiling.label_counts(Tables(spark, folder).flows)


def missing_and_infinite_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and infinite values for each column that contains any."""
    tables = Tables(spark, folder)
    return profiling.bad_cells(tables.flows, tables.features)


def missing_value_policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped and values filled per file under the cleaning, training and serving policies."""
    return summarize_policy_impact(Tables(spark, folder).flows)


def infinite_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace infinite and NaN features with null, counting each flow's original infinities and resulting nulls."""
    flows = nullify_non_finite(
        Tables(spark, folder).flows.withColumn(
            "infinite_cells", count_features(IS_INFINITE)
        )
    )
    missing_count = count_features(IS_NULL).alias("missing_cells")
    return flows.select(
        "flow_id",
        "source_file",
        feature_array().alias("features"),
        "label",
        "infinite_cells",
        missing_count,
    )


def complete_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flows that pass the cleaning policy, which requires a label and 76 finite features."""
    return pack_features(
        apply_policy(Tables(spark, folder).flows, MissingValuePolicy.CLEANING)
    )


def narrow_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value range and narrowest storage type of each feature in each file."""
    tables = Tables(spark, folder)
    return compute_value_ranges(tables.flows, "source_file", tables.features).select(
        "source_file",
        feature_name("feature_index", tables.features),
        "min_value",
        "max_value",
        portable_type(),
    )


def read_mixed_type_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Write each source file downcast to its narrowest types, then read the outputs back as one DataFrame."""
    flows = Tables(spark, folder).flows
    output_dir = f"{make_work_folder(spark, 'narrowed')}/flows"
    written = write_narrowed_outputs(
        flows.select("*", build_output_name("source_file")), output_dir
    )
    reloaded_flows = read_flow_files(spark, output_dir) if written else flows.limit(0)
    return reloaded_flows.select(
        "flow_id", "source_file", feature_array().alias("features"), "label"
    )


def duplicate_flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count within-file and cross-file duplicates for each source file."""
    return duplicates.count_duplicates(Tables(spark, folder).flows)


def drop_duplicate_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate flows across all files, unlike cleaning, which only deduplicates within a file."""
    return pack_features(duplicates.drop_duplicates(Tables(spark, folder).flows))


def drop_duplicates_within_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate flows within each file, as cleaning does. Cross-file duplicates may remain."""
    return pack_features(
        duplicates.drop_duplicates(Tables(spark, folder).flows, within=["source_file"])
    )


def approx_distinct_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct flow count per file, as a cheap check of whether deduplication is worthwhile."""
    return duplicates.estimate_distinct(Tables(spark, folder).flows)


def sample_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 10% sample of the flows."""
    return pack_features(sampling.sample(Tables(spark, folder).flows))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign flows to a deterministic 80/20 train/test split that is stable as the table grows."""
    return sampling.random_split(
        Tables(spark, folder).flows.select("flow_id", target())
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign flows to an exact 80/20 train/test split, stratified by class."""
    return sampling.stratified_split(
        Tables(spark, folder).flows.select("flow_id", target())
    )


def head_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10,000 flows of each file, enough for a demo replay."""
    flows = Tables(spark, folder).flows.select("flow_id", "source_file", "event_time")
    return sampling.head_per_file(flows).select(
        "flow_id", "source_file", "row_no", "event_time"
    )


def shuffled_training_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50,000 training flows in a seeded random order, for quick experiments."""
    train_flows, _ = sampling.split_train_test(random_split(spark, folder))
    return sampling.take_shuffled_rows(train_flows).select(
        "flow_id", "shuffle_no", "target"
    )
