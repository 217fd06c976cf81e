"""Serialize and parse alerts, sessionize them into incidents, and reconcile them with stored metric points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    to_json,
    try_sum,
    unix_micros,
    when,
    xxhash64,
)

from flowlantern.functions.buckets import MICROS, MINUTE, bucket_start, micros_between
from flowlantern.functions.payloads import parse_numbers
from flowlantern.operators.metrics import is_under_attack
from flowlantern.operators.relational import top_n_per_key, sum_aggregates
from flowlantern.schema import METRIC_TYPES, METRICS

REVISION_OF = "revision_of"

_TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def encode_alerts(points: DataFrame) -> DataFrame:
    """Build an alert message for each metric point with an attack, including the point's timestamp in the payload.

    The id is deterministic: an alert resent after a restart keeps its id, while a point whose flow count has grown
    gets a new one. These *revisions* hold cumulative totals, so only the latest must be counted. The payload key
    ``revision_of``, the point's timestamp in microseconds, signals this to consumers.
    """
    payload = struct(
        "point_time", unix_micros("point_time").alias(REVISION_OF), *METRICS
    )
    return points.filter(is_under_attack()).select(
        xxhash64("source_tag", "batch_id", "total_flows").alias("alert_id"),
        "source_tag",
        "batch_id",
        to_json(payload, _TIME_FORMAT | {"ignoreNullFields": "false"}).alias("payload"),
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse the payload into metric columns and add ``is_complete``. Missing or wrongly typed metrics are null.

    ``point_time`` is the timestamp of the revised point, or null for a standalone alert.
    """
    metric_cols = [f"_decoded.{metric}" for metric in METRICS]
    is_complete = " AND ".join(f"{metric} IS NOT NULL" for metric in metric_cols)
    point_time = f"timestamp_micros(_decoded.{REVISION_OF}) AS point_time"
    decoded_df = messages.withColumn(
        "_decoded", parse_numbers("payload", {**METRIC_TYPES, REVISION_OF: "bigint"})
    )
    return decoded_df.selectExpr(
        "*", f"{is_complete} AS is_complete", *metric_cols, point_time
    ).drop("_decoded")


def filter_complete_alerts(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep those whose payload contains every metric."""
    return decode_alerts(messages).filter("is_complete").drop("is_complete")


def get_latest_revisions(alerts: DataFrame) -> DataFrame:
    """Deduplicate decoded revisions to the one with the most flows per point, keeping all standalone alerts."""
    is_revision = col("point_time").isNotNull()
    latest_df = top_n_per_key(
        alerts.filter(is_revision), ["source_tag", "batch_id"], [desc("total_flows")]
    )
    return alerts.filter(~is_revision).unionByName(latest_df)


def get_latest_alerts(messages: DataFrame) -> DataFrame:
    """Decode a topic's messages and deduplicate them with ``get_latest_revisions``."""
    return get_latest_revisions(decode_alerts(messages))


def mark_alerted(points: DataFrame, messages: DataFrame) -> DataFrame:
    """Add an ``alerted`` flag to each point, true if any message references its batch."""
    alerted_batches_df = messages.select(
        "source_tag", "batch_id", lit(True).alias("alerted")
    ).distinct()
    return points.join(alerted_batches_df, ["source_tag", "batch_id"], "left").fillna(
        False, ["alerted"]
    )


def aggregate_alert_bursts(alerts: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Aggregate decoded alerts (batch or streaming) into one burst per monitor and ``gap_seconds`` time bucket.

    A gap within a bucket cannot end an incident, so a burst never spans incidents. A point's revisions form a
    separate burst, keyed by ``revised_batch``, and count as one alert at the point's time with the latest totals.
    """
    is_revision = col("point_time").isNotNull()
    alert_time = col("time")
    attacks_df = alerts.filter(is_under_attack()).withColumns(
        {
            "time": coalesce("point_time", "arrived_at"),
            "revised_batch": when(is_revision, col("batch_id")),
        }
    )

    def aggregate_metric(metric: Column) -> Column:
        return when(col("revised_batch").isNull(), try_sum(metric)).otherwise(
            F.max(metric)
        )

    return attacks_df.groupBy(
        "source_tag",
        bucket_start("time", gap_seconds).alias("slot_start"),
        "revised_batch",
    ).agg(
        F.min(alert_time).alias("started_at"),
        F.max(alert_time).alias("ended_at"),
        aggregate_metric(lit(1)).alias("alerts"),
        aggregate_metric(col("total_flows")).alias("total_flows"),
        aggregate_metric(col("attack_count")).alias("attack_count"),
        F.max("attack_count").alias("peak_attack_count"),
    )


def incidents(bursts: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Sessionize each monitor's bursts into incidents, splitting on gaps longer than ``gap_seconds``.

    Regardless of alert volume, a monitor's window partition has at most one row per time bucket and metric point.
    """
    window = Window.partitionBy("source_tag").orderBy("started_at")
    gap = micros_between(
        F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    return (
        bursts.withColumn("after_gap", gap > gap_seconds * MICROS)
        .withColumn("incident", count_if("after_gap").over(window))
        .groupBy("source_tag", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                try_sum(name).alias(name)
                for name in ("alerts", "total_flows", "attack_count")
            ),
            F.max("peak_attack_count").alias("peak_attack_count"),
        )
        .drop("incident")
    )


def with_incident(points: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """As-of join each alerted point to its incident, adding ``incident_start`` and ``incident_attacks``."""
    incident = struct(
        col("started_at").alias("incident_start"),
        col("attack_count").alias("incident_attacks"),
    )
    starts_df = incidents_df.select(
        "source_tag", col("started_at").alias("point_time"), incident.alias("_opens")
    )
    window = Window.partitionBy("source_tag").orderBy("point_time")
    union_df = points.unionByName(starts_df, allowMissingColumns=True).withColumn(
        "_in", F.max("_opens").over(window)
    )
    return union_df.filter(col("_opens").isNull()).select(*points.columns, "_in.*")


def reconcile(points: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the reconciliation status of each batch with a stored attack or an alert. Revisions count as one alert."""
    batch_keys = ["source_tag", "batch_id"]
    attack_flag = is_under_attack().cast("int").alias("attack_points")
    stored_df = points.select(
        *batch_keys,
        unix_micros("point_time").alias("item"),
        lit(1).alias("points"),
        attack_flag,
    )
    dedup_key = coalesce(unix_micros("point_time"), "alert_id").alias("item")
    sent_df = decode_alerts(messages.dropna(subset=batch_keys)).select(
        *batch_keys, dedup_key, lit(1).alias("alerts")
    )
    status = (
        when(col("alerts") == 0, "lost_alert")
        .when(col("points") == 0, "no_point")
        .when(col("attack_points") == 0, "no_attack")
        .when(col("alerts") > 1, "repeated_alert")
        .otherwise("matched")
    )
    return (
        stored_df.unionByName(sent_df, allowMissingColumns=True)
        .distinct()
        .groupBy(*batch_keys)
        .agg(*sum_aggregates("points", "attack_points", "alerts"))
        .filter((col("attack_points") > 0) | (col("alerts") > 0))
        .withColumn("status", status)
    )
