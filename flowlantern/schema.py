"""Column names and schemas shared by tables, topics and stores."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The 13 traffic metrics. Apart from the counts, each maps to the feature that it aggregates.
COUNT_METRICS = ("total_flows", "attack_count", "benign_count")
FLAG_METRICS = {
    "syn_flags": "syn_flag_count",
    "ack_flags": "ack_flag_count",
    "rst_flags": "rst_flag_count",
    "fin_flags": "fin_flag_count",
    "psh_flags": "psh_flag_count",
}
MEAN_METRICS = {
    "flow_packets_s": "flow_packets_s",
    "flow_bytes_s": "flow_bytes_s",
    "flow_duration": "flow_duration",
}
MAX_METRICS = {
    "fwd_pkt_len_max": "fwd_packet_length_max",
    "bwd_pkt_len_max": "bwd_packet_length_max",
}

METRIC_TYPES = {
    **dict.fromkeys([*COUNT_METRICS, *FLAG_METRICS], "bigint"),
    **dict.fromkeys(
        ["flow_packets_s", "flow_bytes_s", *MAX_METRICS, "flow_duration"], "double"
    ),
}
METRICS = tuple(METRIC_TYPES)

FLOW_MESSAGE_TYPES = {
    "message_id": "bigint",
    "topic_partition": "int",
    "flow_id": "bigint",
    "sent_at": "timestamp",
    "arrived_at": "timestamp",
    "payload": "string",
}
ALERT_MESSAGE_TYPES = {
    "alert_id": "bigint",
    "source_tag": "string",
    "batch_id": "bigint",
    "arrived_at": "timestamp",
    "payload": "string",
}
METRIC_POINT_TYPES = {
    "source_tag": "string",
    "batch_id": "bigint",
    "point_time": "timestamp",
    **METRIC_TYPES,
}


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return a mapping of column names to SQL types for ``df``."""
    return dict(df.dtypes)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str = "the input"
) -> None:
    """Fail fast with ``MissingColumnsError`` if any ``required`` column is not in ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks {len(missing)} column(s): {', '.join(missing)}"
        )
