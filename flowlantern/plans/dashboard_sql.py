"""DuckDB reference queries for ``dashboard``."""

from flowlantern.plans.shared_sql import bucket
from flowlantern.schema import COUNT_METRICS, FLAG_METRICS, METRICS

_POINTS_CTE = f"points AS (SELECT DISTINCT *, {bucket('point_time', 10)} AS bucket_start FROM metric_points)"


def _latest_value_sql(metric: str) -> str:
    return f"first({metric} ORDER BY point_time DESC, {metric} DESC) AS {metric}"


def _averages_sql(*metrics: str) -> str:
    return ", ".join(f"avg({metric}) AS {metric}" for metric in metrics)


def _weighted_average_sql(metric: str) -> str:
    return f"sum({metric} * total_flows) / nullif(sum(total_flows) FILTER ({metric} IS NOT NULL), 0) AS {metric}"


def _panel_sql(aggregates: str, minutes: int = 60) -> str:
    return f"""
WITH {_POINTS_CTE},
span AS (SELECT max(point_time) - INTERVAL {minutes} MINUTE AS since, max(point_time) AS as_of FROM points),
grid AS (SELECT unnest(generate_series({bucket("since", 10)}, as_of, INTERVAL 10 SECOND)) AS bucket_start FROM span)
SELECT bucket_start, {aggregates}
FROM grid LEFT JOIN (SELECT * FROM points, span WHERE point_time >= since) USING (bucket_start)
GROUP BY bucket_start
"""


PANEL_TOTAL_FLOWS = _panel_sql(_latest_value_sql("total_flows"), minutes=15)
PANEL_ATTACK_COUNT = _panel_sql(_latest_value_sql("attack_count"), minutes=15)
PANEL_TCP_FLAGS = _panel_sql(_averages_sql(*FLAG_METRICS))
PANEL_THROUGHPUT = _panel_sql(_averages_sql("flow_packets_s", "flow_bytes_s"))
PANEL_PACKET_LENGTHS = _panel_sql(_averages_sql("fwd_pkt_len_max", "bwd_pkt_len_max"))
PANEL_FLOW_DURATION = _panel_sql(_averages_sql("flow_duration"))

PANEL_THROUGHPUT_LATEST = f"""
WITH known AS (UNPIVOT ({PANEL_THROUGHPUT}) ON flow_packets_s, flow_bytes_s INTO NAME metric VALUE mean)
SELECT metric, max(bucket_start) AS bucket_start, arg_max(mean, bucket_start) AS latest_value
FROM (VALUES ('flow_packets_s'), ('flow_bytes_s')) metrics (metric) LEFT JOIN known USING (metric)
GROUP BY metric
"""

UPSERT_METRIC_POINTS = f"""
SELECT DISTINCT ON (source_tag, batch_id) source_tag, batch_id, point_time, {", ".join(METRICS)}
FROM metric_points ORDER BY point_time DESC
"""

ROLLUP_METRIC_POINTS = f"""
SELECT hour_start, source_tag, count(*) AS batches,
       {", ".join(f"sum({metric})::BIGINT AS {metric}" for metric in [*COUNT_METRICS, *FLAG_METRICS])},
       {_weighted_average_sql("flow_packets_s")}, {_weighted_average_sql("flow_bytes_s")},
       max(fwd_pkt_len_max) AS fwd_pkt_len_max, max(bwd_pkt_len_max) AS bwd_pkt_len_max, {_weighted_average_sql("flow_duration")}
FROM (SELECT *, {bucket("point_time", 3600)} AS hour_start FROM ({UPSERT_METRIC_POINTS}))
GROUP BY hour_start, ROLLUP (source_tag)
"""

MONITOR_SILENCES = f"""
WITH {_POINTS_CTE}
SELECT source_tag,
       lag(bucket_start) OVER (PARTITION BY source_tag ORDER BY point_time) + INTERVAL 10 SECOND AS silence_start,
       bucket_start AS silence_end, date_diff('second', silence_start, silence_end) // 10 AS empty_buckets
FROM points QUALIFY empty_buckets >= 6
"""

LIVE_DASHBOARD_BUCKETS = f"""
WITH {_POINTS_CTE}
SELECT bucket_start, count(*) AS points, {_latest_value_sql("total_flows")}, {_latest_value_sql("attack_count")},
       {_averages_sql(*(metric for metric in METRICS if metric not in COUNT_METRICS))}
FROM points GROUP BY bucket_start
"""

SLIDING_ATTACK_SHARE = f"""
WITH {_POINTS_CTE}
SELECT source_tag, {bucket("point_time", 60)} - to_minutes(back) AS window_start, count(*) AS points,
       sum(total_flows)::BIGINT AS total_flows, sum(attack_count)::BIGINT AS attack_count,
       sum(attack_count) / nullif(sum(total_flows), 0) AS attack_share
FROM points, range(5) steps (back) GROUP BY source_tag, window_start
"""
