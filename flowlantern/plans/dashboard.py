"""Queries on metric points for dashboard panels and historical reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlantern.operators import timeseries
from flowlantern.sources.metric_store import MetricStore, export_lines
from flowlantern.sources.tables import Tables
from flowlantern.streaming import points
from flowlantern.workspace import make_work_folder


def _load_panel_series(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return timeseries.build_panel_series(
        Tables(spark, folder).read("metric_points"), timeseries.PANELS[name]
    )


def panel_total_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flow count of the latest batch in each bucket over the last 15 minutes."""
    return _load_panel_series(spark, folder, "total_flows")


def panel_attack_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attack count of the latest batch in each bucket over the last 15 minutes."""
    return _load_panel_series(spark, folder, "attack_count")


def panel_tcp_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean per-batch TCP flag totals in each bucket over the last hour."""
    return _load_panel_series(spark, folder, "tcp_flags")


def panel_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean packet and byte rates in each bucket over the last hour, weighting batches equally."""
    return _load_panel_series(spark, folder, "throughput")


def panel_throughput_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-null packet and byte rates."""
    return timeseries.get_latest_values(_load_panel_series(spark, folder, "throughput"))


def panel_packet_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Average the per-batch maximum forward and backward packet lengths in each bucket over the last hour."""
    return _load_panel_series(spark, folder, "packet_lengths")


def panel_flow_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean flow duration in each bucket over the last hour."""
    return _load_panel_series(spark, folder, "flow_duration")


def rollup_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly totals per monitor and overall. Unlike in the panels, means are weighted by flow count."""
    return timeseries.compute_hourly_totals(Tables(spark, folder).read("metric_points"))


def monitor_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find each monitor's reporting gaps of at least a minute, during which it may have missed traffic."""
    return timeseries.find_reporting_gaps(Tables(spark, folder).read("metric_points"))


def export_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export all points in line protocol to backfill an existing dashboard's database."""
    return export_lines(
        Tables(spark, folder).read("metric_points"),
        f"{make_work_folder(spark, 'export')}/lines",
    )


def upsert_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed points into a store keyed by monitor and batch, and return its contents."""
    output_dir = make_work_folder(spark, "metric-store")
    store = MetricStore(f"{output_dir}/points")
    return points.upsert_points(
        Tables(spark, folder).stream("metric_points"), store, output_dir
    ).run()


def live_dashboard_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute all panel metrics over the full history from the stream of points."""
    stream = Tables(spark, folder).stream("metric_points")
    return points.maintain_dashboard(stream, make_work_folder(spark, "dashboard")).run()


def sliding_attack_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each monitor's share of attack flows over a five-minute window that slides every minute."""
    stream = Tables(spark, folder).stream("metric_points")
    return points.follow_attack_share(
        stream, make_work_folder(spark, "attack-share")
    ).run()
