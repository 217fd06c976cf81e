"""Queries on the alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlantern.operators.alerts import reconcile
from flowlantern.sources.tables import Tables
from flowlantern.streaming import alerts
from flowlantern.workspace import make_work_folder


def _read_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).stream("alert_messages")


def decode_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the alert topic into a typed history table, including incomplete alerts."""
    return alerts.keep_history(
        _read_alert_stream(spark, folder), make_work_folder(spark, "alert-history")
    ).run()


def notify_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the on-call chat notification for each alert."""
    return alerts.notify(
        _read_alert_stream(spark, folder), make_work_folder(spark, "notifier")
    ).run()


def attack_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each monitor's alerts into incidents that close after more than a minute of inactivity."""
    return alerts.track_incidents(
        _read_alert_stream(spark, folder), make_work_folder(spark, "incidents")
    ).run()


def throttle_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts to one per minute per monitor, counting the alerts suppressed after each."""
    return alerts.throttle(
        _read_alert_stream(spark, folder), make_work_folder(spark, "throttle")
    ).run()


def reconcile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored metric points with delivered alerts to find missing, duplicate or spurious alerts."""
    tables = Tables(spark, folder)
    return reconcile(tables.read("metric_points"), tables.read("alert_messages"))
