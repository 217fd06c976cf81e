"""Reconciliation checks for a monitor's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowlantern.functions.buckets import MINUTE, bucket_start
from flowlantern.operators.alerts import get_latest_alerts
from flowlantern.operators.relational import sum_aggregates, union_by_name


def audit_outputs(
    archive_df: DataFrame, points_df: DataFrame, alert_messages_df: DataFrame
) -> DataFrame:
    """Reconcile a monitor's archive, metrics and alerts per minute. Mismatches indicate lost or duplicate writes."""
    archived_df = archive_df.select(
        col("arrived_at").alias("point_time"),
        lit(1).alias("archived_rows"),
        col("prediction").cast("long").alias("archived_attacks"),
    )
    reported_df = points_df.select(
        "point_time",
        col("total_flows").alias("reported_flows"),
        col("attack_count").alias("reported_attacks"),
    )
    alerted_df = get_latest_alerts(alert_messages_df).select(
        "point_time", lit(1).alias("alerted_intervals")
    )
    combined_df = union_by_name([archived_df, reported_df, alerted_df])
    return combined_df.groupBy(
        bucket_start("point_time", MINUTE).alias("minute_start")
    ).agg(*sum_aggregates(*combined_df.columns[1:]))
