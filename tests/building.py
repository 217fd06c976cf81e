"""Builders for small test inputs. All traffic is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowlantern.catalog import FEATURES
from flowlantern.models.saved_forest import (
    NODE_TYPES,
    SCALER_TYPES,
    SavedForest,
    load_forest,
)
from flowlantern.operators.captures import Captures
from flowlantern.schema import (
    ALERT_MESSAGE_TYPES,
    FLOW_MESSAGE_TYPES,
    METRIC_POINT_TYPES,
    METRIC_TYPES,
)
from flowlantern.workspace import create_small_dataframe

INF, NAN = float("inf"), float("nan")
START = datetime(2025, 3, 4, 9, tzinfo=timezone.utc)

FLOW_TYPES = {
    "flow_id": "bigint",
    "source_file": "string",
    "event_time": "timestamp",
    **dict.fromkeys(FEATURES, "double"),
    "label": "string",
}
DEFAULT_METRICS = {
    metric: 1 if sql_type == "bigint" else 1.0
    for metric, sql_type in METRIC_TYPES.items()
}
ATTACK_PAYLOAD = '{"SYN Flag Count": 1}'
BENIGN_PAYLOAD = '{"ACK Flag Count": 1}'


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def table(
    spark: SparkSession,
    rows: Sequence[Mapping[str, Any]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from rows keyed by column name. Missing columns are null."""
    return create_small_dataframe(
        spark, [[row.get(name) for name in column_types] for row in rows], column_types
    )


def make_flow(flow_id: int, **overrides: Any) -> dict[str, Any]:
    """Build a benign flow record with all features defaulting to 1."""
    defaults = {
        "flow_id": flow_id,
        "source_file": "a",
        "event_time": START,
        "label": "Benign",
    }
    return defaults | dict.fromkeys(FEATURES, 1.0) | overrides


def flows(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame of labelled flows."""
    return table(spark, rows, FLOW_TYPES)


def make_message(
    message_id: int, seconds: float, payload: str | None, **headers: Any
) -> dict[str, Any]:
    """Build a flow message whose arrival time defaults to its send time."""
    defaults = {"message_id": message_id, "topic_partition": 0, "flow_id": message_id}
    return (
        defaults
        | {"sent_at": at(seconds), "arrived_at": at(seconds), "payload": payload}
        | headers
    )


def messages(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame of flow messages."""
    return table(spark, rows, FLOW_MESSAGE_TYPES)


def make_alert(
    alert_id: int, seconds: float, source_tag: str | None = "a", **metrics: Any
) -> dict[str, Any]:
    """Build an alert message with all metrics defaulting to 1."""
    headers = {
        "alert_id": alert_id,
        "source_tag": source_tag,
        "batch_id": alert_id,
        "arrived_at": at(seconds),
    }
    return headers | {"payload": json.dumps(DEFAULT_METRICS | metrics)}


def alerts(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame of alert messages."""
    return table(spark, rows, ALERT_MESSAGE_TYPES)


def make_point(
    batch_id: int, seconds: float, source_tag: str = "a", **metrics: Any
) -> dict[str, Any]:
    """Build a metric point with all metrics defaulting to 1."""
    return (
        {"batch_id": batch_id, "source_tag": source_tag, "point_time": at(seconds)}
        | DEFAULT_METRICS
        | metrics
    )


def points(spark: SparkSession, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame of metric points."""
    return table(spark, rows, METRIC_POINT_TYPES)


def captures(
    spark: SparkSession, lines_by_path: Mapping[str, Sequence[str | None]]
) -> Captures:
    """Build captures from each file's lines, header first. Capture n is delivered n-th; its line k has ID 100n + k."""
    numbered_files = list(enumerate(lines_by_path.items(), start=1))
    header_rows = [(n, path, at(n), lines[0]) for n, (path, lines) in numbered_files]
    line_rows = [
        (100 * n + k, n, text)
        for n, (_, lines) in numbered_files
        for k, text in enumerate(lines)
        if k
    ]
    header_types = {
        "capture_id": "bigint",
        "file_path": "string",
        "delivered_at": "timestamp",
        "header_line": "string",
    }
    line_types = {"line_id": "bigint", "capture_id": "bigint", "line_text": "string"}
    return Captures(
        create_small_dataframe(spark, header_rows, header_types),
        create_small_dataframe(spark, line_rows, line_types),
    )


def make_syn_detector(
    spark: SparkSession, model_name: str = "syn", threshold: float = 0.5
) -> SavedForest:
    """Build a forest with a single decision stump that flags flows whose SYN flag count exceeds ``threshold``."""
    nodes = [
        (
            model_name,
            0,
            0,
            FEATURES.index("syn_flag_count"),
            threshold,
            1,
            2,
            2,
            0.5,
            0.5,
        ),
        (model_name, 0, 1, -1, 0.0, -1, -1, 1, 0.0, 0.0),
        (model_name, 0, 2, -1, 0.0, -1, -1, 1, 1.0, 0.0),
    ]
    scalers = [(model_name, index, 0.0, 1.0) for index in range(len(FEATURES))]
    return load_forest(
        create_small_dataframe(spark, nodes, NODE_TYPES),
        create_small_dataframe(spark, scalers, SCALER_TYPES),
        model_name,
    )
