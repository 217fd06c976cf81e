"""Replays stored flows through the streaming pipeline: flow topic, model scoring and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id

from flowlantern.catalog import CATALOG, Catalog
from flowlantern.functions.buckets import HOUR, bucket_start
from flowlantern.functions.labels import target
from flowlantern.jobs.cleaning import CleanStore, clean_into_store
from flowlantern.models.classifier import Classifier
from flowlantern.operators.alerts import encode_alerts, mark_alerted, with_incident
from flowlantern.operators.captures import Captures
from flowlantern.operators.evaluation import confusion_matrix
from flowlantern.operators.messages import encode_flows
from flowlantern.operators.metrics import compute_flow_metrics
from flowlantern.schema import ALERT_MESSAGE_TYPES, FLOW_MESSAGE_TYPES, METRICS
from flowlantern.sources.flow_files import generate_flow_id
from flowlantern.sources.topics import FolderTopic, Topic
from flowlantern.streaming.alerts import notify, read_outboxes, track_incidents
from flowlantern.streaming.flows import archive_flows, score_messages
from flowlantern.streaming.job import StreamJob
from flowlantern.workspace import materialize_to_parquet

CAPTURE_TAG = "captures"


def publish_flows(flows: DataFrame, topic: Topic, catalog: Catalog = CATALOG) -> None:
    """Publish one message per flow in a single batch, with its ID and event time as headers and no label."""
    headers = [
        col("flow_id").alias("message_id"),
        spark_partition_id().alias("topic_partition"),
        col("flow_id"),
        col("event_time").alias("sent_at"),
    ]
    topic.publish(encode_flows(flows, *headers, catalog=catalog))


def evaluate_replay_accuracy(
    flows: DataFrame, model: Classifier, output_dir: str, catalog: Catalog = CATALOG
) -> DataFrame:
    """Replay flows with their labels withheld and return an hourly confusion matrix of the predictions.

    Writes the ``flow_topic`` and the prediction ``archive`` under ``output_dir``, which must be a new directory.
    """
    topic = FolderTopic(f"{output_dir}/flow_topic", FLOW_MESSAGE_TYPES)
    publish_flows(flows, topic, catalog)
    scored_df = score_messages(topic.subscribe(flows.sparkSession), model, catalog)
    predictions_df = archive_flows(
        scored_df.select("flow_id", "attack_probability", "prediction"), output_dir
    ).run()
    labels_df = flows.select(
        "flow_id", bucket_start("event_time", HOUR).alias("hour_start"), target()
    )
    return confusion_matrix(
        labels_df.join(predictions_df.hint("merge"), "flow_id"), "hour_start"
    )


def run_detection_pipeline(
    captures: Captures, model: Classifier, output_dir: str
) -> DataFrame:
    """Run the full pipeline on raw captures and return each capture's metrics and ``alerted`` flag.

    Writes ``clean``, ``flow_topic``, ``archive``, ``metrics`` and ``alert_topic`` under ``output_dir``, which must
    be a new directory. An alert's ``batch_id`` is its capture ID.
    """
    spark = captures.files.sparkSession
    store = CleanStore(f"{output_dir}/clean", captures.catalog)
    flow_topic = FolderTopic(
        f"{output_dir}/flow_topic", {**FLOW_MESSAGE_TYPES, "capture_id": "bigint"}
    )
    alert_topic = FolderTopic(f"{output_dir}/alert_topic", ALERT_MESSAGE_TYPES)

    clean_into_store(captures, store)
    headers = [generate_flow_id().alias("message_id"), "capture_id"]
    flow_topic.publish(
        encode_flows(store.read(spark), *headers, catalog=captures.catalog)
    )
    archive_df = archive_flows(
        score_messages(flow_topic.subscribe(spark), model, captures.catalog), output_dir
    ).run()
    metrics_df = materialize_to_parquet(
        compute_flow_metrics(archive_df, "capture_id"), f"{output_dir}/metrics"
    ).withColumns(
        {
            "source_tag": lit(CAPTURE_TAG),
            "batch_id": col("capture_id"),
            "point_time": current_timestamp(),
        }
    )
    alert_topic.publish(encode_alerts(metrics_df))
    return mark_alerted(metrics_df, alert_topic.read(spark)).select(
        "capture_id", *METRICS, "alerted"
    )


def notify_and_reconcile_alerts(
    spark: SparkSession, alert_topic: Topic, output_dir: str
) -> DataFrame:
    """Generate chat notifications and incidents from a monitor's alert topic, then join them.

    Writes ``notifier`` and ``incidents`` under ``output_dir``. Returns one row per alerted metric point, with its
    latest message (or the outbox for incomplete alerts) and its incident.
    """
    notifier = notify(alert_topic.subscribe(spark), f"{output_dir}/notifier")
    tracker = track_incidents(alert_topic.subscribe(spark), f"{output_dir}/incidents")
    incidents_df = StreamJob(
        [*notifier.writers, *tracker.writers], tracker.result
    ).run()
    return with_incident(read_outboxes(spark, f"{output_dir}/notifier"), incidents_df)
