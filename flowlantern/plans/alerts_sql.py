"""DuckDB reference queries for ``alerts``."""

from flowlantern.plans.shared_sql import ALERT_CTES

DECODE_ALERT_STREAM = f"WITH {ALERT_CTES} SELECT * FROM alerts"

NOTIFY_ALERT_STREAM = f"""
WITH {ALERT_CTES}
SELECT alert_id, concat_ws(chr(10),
    '🚨 *NETWORK ATTACK DETECTED (BATCH)* 🚨',
    '',
    printf('• *Total Flows:* %d', total_flows),
    printf('• *Attacks Detected:* %d', attack_count),
    printf('• *Max Fwd Pkt Len:* %.2f Bytes', fwd_pkt_len_max),
    printf('• *Avg Duration:* %.2f ms', flow_duration),
    printf('• *Flow Packets/s:* %.2f', flow_packets_s),
    printf('• *Flow Bytes/s:* %.2f', flow_bytes_s),
    printf('• *SYN Flags:* %d', syn_flags),
    printf('• *RST Flags:* %d', rst_flags),
    printf('• *ACK Flags:* %d', ack_flags),
    printf('• *FIN Flags:* %d', fin_flags),
    printf('• *PSH Flags:* %d', psh_flags),
    '',
    '_Check Grafana for more details_') AS message_text
FROM alerts WHERE is_complete
"""

ATTACK_INCIDENTS = f"""
WITH {ALERT_CTES},
gaps AS (
    SELECT *,
           arrived_at > lag(arrived_at) OVER (PARTITION BY source_tag ORDER BY arrived_at) + INTERVAL 1 MINUTE AS gap
    FROM alerts WHERE is_complete AND attack_count > 0
),
numbered AS (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY source_tag ORDER BY arrived_at) AS incident FROM gaps)
SELECT source_tag, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS alerts,
       sum(total_flows)::BIGINT AS total_flows, sum(attack_count)::BIGINT AS attack_count,
       max(attack_count) AS peak_attack_count
FROM numbered GROUP BY source_tag, incident
"""

THROTTLE_ALERT_STREAM = f"""
WITH RECURSIVE {ALERT_CTES},
queue AS MATERIALIZED (
    SELECT alert_id, source_tag, arrived_at,
           row_number() OVER (PARTITION BY source_tag ORDER BY arrived_at, alert_id) AS place
    FROM alerts WHERE is_complete
),
decided AS (
    SELECT source_tag, place, alert_id AS passed_id, arrived_at AS passed_at FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.source_tag, queue.place, if(arrived_at >= passed_at + INTERVAL 60 SECOND, alert_id, passed_id),
           if(arrived_at >= passed_at + INTERVAL 60 SECOND, arrived_at, passed_at)
    FROM decided
    JOIN queue ON queue.source_tag IS NOT DISTINCT FROM decided.source_tag AND queue.place = decided.place + 1
)
SELECT passed_id AS alert_id, source_tag, passed_at AS arrived_at, count(*) - 1 AS suppressed_alerts
FROM decided GROUP BY ALL
"""

RECONCILE_ALERTS = """
WITH stored AS (
    SELECT source_tag, batch_id, count(*) AS points, count(*) FILTER (attack_count > 0) AS attack_points
    FROM (SELECT DISTINCT * FROM metric_points) GROUP BY ALL
),
sent AS (
    SELECT source_tag, batch_id, count(DISTINCT alert_id) AS alerts
    FROM alert_messages WHERE source_tag IS NOT NULL AND batch_id IS NOT NULL GROUP BY ALL
),
batches AS (
    SELECT source_tag, batch_id, coalesce(points, 0) AS points, coalesce(attack_points, 0) AS attack_points,
           coalesce(alerts, 0) AS alerts
    FROM stored FULL JOIN sent USING (source_tag, batch_id)
)
SELECT *, CASE WHEN alerts = 0 THEN 'lost_alert' WHEN points = 0 THEN 'no_point' WHEN attack_points = 0 THEN 'no_attack'
               WHEN alerts > 1 THEN 'repeated_alert' ELSE 'matched' END AS status
FROM batches WHERE attack_points > 0 OR alerts > 0
"""
