"""Queries that apply and evaluate the saved models on the labelled flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowlantern.functions.buckets import HOUR, bucket_start
from flowlantern.functions.labels import target
from flowlantern.jobs.archive import archive_scored, rescore_recent
from flowlantern.jobs.training import write_importances
from flowlantern.models import comparison
from flowlantern.models.saved_forest import impurity_importances
from flowlantern.operators import evaluation
from flowlantern.operators.metrics import compute_flow_metrics, is_under_attack
from flowlantern.operators.preparation import prepare_training_data
from flowlantern.operators.relational import sum_aggregates, add_grand_total_group
from flowlantern.operators.sampling import random_split, split_train_test
from flowlantern.sources.tables import LEGACY_MODEL, Tables
from flowlantern.workspace import checkpoint_dataframe, make_work_folder


def _score_labeled_flows(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return tables.forest().score(tables.flows).withColumn("target", target())


def score_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored flow with the served model."""
    return _score_labeled_flows(spark, folder).select(
        "flow_id", "source_file", "attack_probability", "prediction"
    )


def hourly_attack_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic metrics for each hour in which the served model detects an attack."""
    timestamped_flows = _score_labeled_flows(spark, folder).filter(
        col("event_time").isNotNull()
    )
    return compute_flow_metrics(
        timestamped_flows, bucket_start("event_time", HOUR).alias("hour_start")
    ).filter(is_under_attack())


def confusion_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served model's confusion matrix, accuracy and error rates, per file and overall."""
    per_file = evaluation.confusion_matrix(
        _score_labeled_flows(spark, folder), "source_file"
    )
    matrices = (
        add_grand_total_group(per_file, "source_file")
        .groupBy("source_file")
        .agg(*sum_aggregates(*evaluation.CONFUSION_CELLS))
    )
    return matrices.select("*", evaluation.accuracy(), *evaluation.error_rates())


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served model's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion_matrix(_score_labeled_flows(spark, folder))
    )


def error_rates_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute false positive and false negative rates at each threshold, to help tune the default of 0.5."""
    return evaluation.threshold_curve(_score_labeled_flows(spark, folder))


def approx_auc_by_attack(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the served model's ROC AUC for each attack type against benign traffic."""
    return evaluation.auc_by_attack(
        _score_labeled_flows(spark, folder)
    ).withColumnRenamed("auc", "auc_estimate")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each saved model."""
    tables = Tables(spark, folder)
    auc_by_model = evaluation.roc_auc(
        comparison.score_with_models(tables.flows, tables.forests(), target()),
        "model_name",
    )
    models = tables.read("forest_nodes").select("model_name").distinct()
    return models.join(auc_by_model, "model_name", "left").fillna(
        0, ["attack_rows", "benign_rows"]
    )


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all saved models on the same holdout set to catch regressions."""
    tables = Tables(spark, folder)
    _, test_flows = split_train_test(random_split(prepare_training_data(tables.flows)))
    return comparison.compare_models(test_flows, tables.forests())


def detection_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-label detection rates and agreement counts for the served and legacy models."""
    tables = Tables(spark, folder)
    return comparison.agreement_by_label(
        tables.flows, tables.forest(), tables.forest(LEGACY_MODEL)
    )


def accuracy_by_tree_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's accuracy by tree count, to find the smallest adequate forest."""
    tables = Tables(spark, folder)
    return comparison.confusion_by_tree_count(tables.flows, tables.forests())


def saved_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each saved model's features by importance, export the ranking as CSV, and return it."""
    tables = Tables(spark, folder)
    importances = checkpoint_dataframe(
        impurity_importances(tables.read("forest_nodes"), tables.features)
    )
    write_importances(importances, f"{make_work_folder(spark, 'importances')}/csv")
    return importances


def rescore_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Score and archive all flows with the legacy model, then rescore the latest 24 hours with the served model."""
    tables = Tables(spark, folder)
    archive = archive_scored(
        tables.flows,
        tables.forest(LEGACY_MODEL),
        f"{make_work_folder(spark, 'rescoring')}/archive",
    )
    rescore_recent(spark, archive, tables.forest())
    return archive.read(spark).select(
        "flow_id",
        "event_time",
        "model_name",
        "attack_probability",
        "prediction",
        "previous_prediction",
    )
