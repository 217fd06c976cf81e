"""Queries on the flow topic: publishing, decoding, scoring and monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flowlantern.functions.features import feature_array
from flowlantern.jobs.replay import publish_flows, evaluate_replay_accuracy
from flowlantern.operators.messages import decode_flows, feature_coverage
from flowlantern.schema import ALERT_MESSAGE_TYPES, FLOW_MESSAGE_TYPES, METRICS
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.tables import Tables
from flowlantern.sources.topics import FolderTopic
from flowlantern.streaming import flows
from flowlantern.streaming.monitor import Monitor, raise_alerts
from flowlantern.workspace import make_work_folder


def _features_column(tables: Tables) -> Column:
    return feature_array(tables.features).alias("features")


def _messages(tables: Tables) -> DataFrame:
    return tables.stream("flow_messages")


def publish_flow_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the labelled flows without their labels, then read back and decode the topic."""
    tables = Tables(spark, folder)
    topic = FolderTopic(make_work_folder(spark, "flow-topic"), FLOW_MESSAGE_TYPES)
    publish_flows(tables.read("labeled_flows"), topic, tables.catalog)
    decoded = decode_flows(topic.read(spark), tables.catalog)
    return decoded.select(
        "flow_id",
        col("sent_at").alias("event_time"),
        "payload",
        _features_column(tables),
    )


def decode_flow_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the flow topic into typed rows and flag corrupt messages."""
    tables = Tables(spark, folder)
    decoded = flows.store_decoded_messages(
        _messages(tables), make_work_folder(spark, "decoding"), tables.catalog
    ).run()
    return decoded.select(
        "message_id", "is_corrupt", "missing_features", _features_column(tables)
    )


def message_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Report features that producers omit or send with the wrong type. Scoring silently treats these as 0."""
    tables = Tables(spark, folder)
    return feature_coverage(tables.read("flow_messages"), tables.catalog)


def archive_scored_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the flow stream, archive it with its scaled features, and return the archived rows."""
    tables = Tables(spark, folder)
    scored = flows.score_messages(
        _messages(tables), tables.forest(), tables.catalog, keep_scaled=True
    )
    archive = flows.archive_flows(scored, make_work_folder(spark, "archiving")).run()
    return archive.select(
        "message_id",
        "arrived_at",
        _features_column(tables),
        "attack_probability",
        "prediction",
    )


def explain_attack_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature contributions for each live flow that the served model classifies as an attack."""
    tables = Tables(spark, folder)
    model = tables.forest()
    attacks = flows.score_messages(
        tables.read("flow_messages"), model, tables.catalog
    ).filter(col("prediction") == 1)
    explanations = model.explain(attacks)
    return explanations.select(
        "message_id",
        "attack_probability",
        "base_probability",
        "top_feature",
        "contributions",
    )


def build_serving_monitor(tables: Tables) -> Monitor:
    """Build a monitor that uses the served model and writes all outputs to a new work folder."""
    output_dir = make_work_folder(tables.spark, "monitor")
    alert_topic = FolderTopic(f"{output_dir}/alert_topic", ALERT_MESSAGE_TYPES)
    return Monitor(
        tables.forest(),
        output_dir,
        MetricStore(f"{output_dir}/points"),
        alert_topic,
        tables.catalog,
    )


def monitor_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor on the flow topic and return its metric points with their alert flags."""
    tables = Tables(spark, folder)
    monitor = build_serving_monitor(tables)
    monitor.watch(_messages(tables)).run()
    return monitor.points(spark).select("point_time", "source_tag", *METRICS, "alerted")


def publish_attack_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish alerts for 10-second windows that contain an attack, and return the latest alert per window."""
    tables = Tables(spark, folder)
    output_dir = make_work_folder(spark, "alerting")
    scored = flows.score_messages(_messages(tables), tables.forest(), tables.catalog)
    alerts = raise_alerts(
        scored,
        FolderTopic(f"{output_dir}/alert_topic", ALERT_MESSAGE_TYPES),
        output_dir,
    ).run()
    return alerts.select(col("point_time").alias("interval_start"), "payload", *METRICS)


def event_time_flow_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic metrics in one-minute event-time windows, so delivery delays do not distort them."""
    tables = Tables(spark, folder)
    output_dir = make_work_folder(spark, "send-time")
    return flows.aggregate_metrics_by_event_time(
        _messages(tables), tables.forest(), output_dir, tables.catalog
    ).run()


def dedupe_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the flow stream by dropping producer retries."""
    return flows.drop_resent(
        Tables(spark, folder).stream("flow_messages"), make_work_folder(spark, "dedupe")
    ).run()


def stream_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-minute flow rate percentiles, which are more robust to outliers than means."""
    tables = Tables(spark, folder)
    output_dir = make_work_folder(spark, "percentiles")
    return flows.maintain_rate_percentiles(
        _messages(tables), output_dir, tables.catalog
    ).run()


def replay_detection_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly confusion matrices for labelled flows replayed end to end through the live pipeline."""
    tables = Tables(spark, folder)
    output_dir = make_work_folder(spark, "replay")
    return evaluate_replay_accuracy(
        tables.read("labeled_flows"), tables.forest(), output_dir, tables.catalog
    )
