"""Queries that prepare, profile, scale and balance the features for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlantern.functions.features import pack_features
from flowlantern.jobs import training
from flowlantern.operators import balancing, duplicates, scaling
from flowlantern.operators.messages import decode_flows
from flowlantern.operators.preparation import prepare_training_data
from flowlantern.operators.quantiles import compute_bin_edges
from flowlantern.operators.sampling import random_split, split_train_test
from flowlantern.sources.tables import Tables
from flowlantern.workspace import make_work_folder


def stage_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the training input table, with finite features and a binary target."""
    return pack_features(training.stage_training_table(Tables(spark, folder).flows))


def fit_feature_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean and standard deviations on the training set."""
    tables = Tables(spark, folder)
    train, _ = split_train_test(
        random_split(prepare_training_data(tables.flows, tables.features))
    )
    return scaling.compute_feature_statistics(train, tables.features).withColumnRenamed(
        "value_count", "train_rows"
    )


def scale_unit_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the features of all valid flows by the training set's standard deviations."""
    df = random_split(prepare_training_data(Tables(spark, folder).flows))
    train, _ = split_train_test(df)
    return df.select(
        "flow_id", "split", scaling.fit_unit_deviation(train).scaled_features()
    )


def export_scaled_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Export the test set as z-scores with targets, for evaluating models built with other tools."""
    return training.export_holdout(Tables(spark, folder).flows)


def feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the edges of each feature's 32 equal-frequency bins, a forest's candidate split thresholds."""
    tables = Tables(spark, folder)
    return compute_bin_edges(
        prepare_training_data(tables.flows, tables.features), tables.features
    )


def serving_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the model's training data and live traffic."""
    tables = Tables(spark, folder)
    live = decode_flows(tables.read("flow_messages"), tables.catalog)
    return scaling.compute_feature_shift(tables.flows, live, tables.features)


def holdout_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout flows with a duplicate in the training set, since this leakage can inflate test scores."""
    return duplicates.measure_holdout_leakage(
        random_split(prepare_training_data(Tables(spark, folder).flows))
    )


def class_balance_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per class at each stage of splitting and balancing, without fitting a model."""
    return balancing.sizes_by_stage(
        training.stage_training_table(Tables(spark, folder).flows)
    )


def _load_standardized_flows(spark: SparkSession, folder: str) -> DataFrame:
    df = prepare_training_data(Tables(spark, folder).flows)
    return df.select("flow_id", "target", scaling.fit_z_scores(df).scaled_features())


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each flow in the minority class."""
    return balancing.minority_neighbours(_load_standardized_flows(spark, folder))


def smote_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Use SMOTE to generate the synthetic flows needed to balance the two classes."""
    return training.synthesise(
        _load_standardized_flows(spark, folder), make_work_folder(spark, "smote")
    )


def stage_balanced_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the large forest's balanced training set: original rows as z-scores, plus synthetic rows."""
    return training.stage_balanced_training(
        Tables(spark, folder).flows, make_work_folder(spark, "balanced")
    )
