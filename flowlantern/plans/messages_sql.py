"""DuckDB SQL equivalents of the queries in ``messages``."""

from flowlantern.catalog import FEATURES
from flowlantern.plans.shared_sql import (
    CONFUSION_COUNTS,
    DECODED_MESSAGES_CTE,
    FEATURE_LIST,
    TARGET,
    TRAFFIC_METRICS,
    bucket,
    build_scoring_ctes,
)

# Defines ``scored``: every message with its decoded features and the served model's prediction.
SCORED_MESSAGES_CTES = (
    f"RECURSIVE {DECODED_MESSAGES_CTE}, {build_scoring_ctes('decoded', 'message_id')}"
)

_KEYS_CTE = f"""
keys AS (
    SELECT message_id, is_object, unnest(range({len(FEATURES)})) AS feature_index, unnest(kinds) AS kind,
           unnest({FEATURE_LIST}) AS x
    FROM decoded
)"""

DECODE_FLOW_MESSAGES = rf"""
WITH {DECODED_MESSAGES_CTE}, {_KEYS_CTE},
mistyped AS (SELECT message_id FROM keys WHERE x IS NULL AND kind <> 'NULL')
SELECT message_id,
       if(is_object, message_id IN (FROM mistyped), regexp_matches(coalesce(payload, ''), '\S')) AS is_corrupt,
       ({len(FEATURES)} - list_count({FEATURE_LIST}))::INT AS missing_features,
       list_transform({FEATURE_LIST}, lambda x: if(NOT isnan(x), x, 0)) AS features
FROM decoded
"""

MESSAGE_MISSING_FEATURES = f"""
WITH {DECODED_MESSAGES_CTE}, {_KEYS_CTE}
SELECT column_name, count(*) FILTER (is_object AND kind IS NULL) AS absent_messages,
       count(*) FILTER (kind = 'NULL') AS null_messages,
       count(*) FILTER (kind <> 'NULL' AND x IS NULL) AS mistyped_messages, count(x) AS numeric_messages
FROM feature_catalog LEFT JOIN keys USING (feature_index) GROUP BY column_name
"""

ARCHIVE_SCORED_STREAM = f"""
WITH {SCORED_MESSAGES_CTES}
SELECT message_id, arrived_at, {FEATURE_LIST} AS features, attack_probability, prediction FROM scored
"""

MONITOR_FLOW_STREAM = f"""
WITH {SCORED_MESSAGES_CTES}
SELECT {bucket("arrived_at", 10)} AS point_time, 'spark_streaming' AS source_tag, {TRAFFIC_METRICS},
       attack_count > 0 AS alerted
FROM scored GROUP BY point_time
"""

ATTACKED_INTERVALS = f"""
SELECT point_time AS interval_start, * EXCLUDE (point_time, source_tag, alerted)
FROM ({MONITOR_FLOW_STREAM}) WHERE alerted
"""

EVENT_TIME_FLOW_METRICS = f"""
WITH {SCORED_MESSAGES_CTES}
SELECT {bucket("sent_at", 60)} AS minute_start, {TRAFFIC_METRICS}
FROM scored WHERE arrived_at <= sent_at + INTERVAL 10 MINUTE GROUP BY minute_start
"""

DEDUPE_FLOW_STREAM = """
SELECT * FROM flow_messages
QUALIFY flow_id IS NULL OR row_number() OVER (PARTITION BY flow_id ORDER BY arrived_at, message_id) = 1
"""

REPLAY_DETECTION_ACCURACY = f"""
WITH RECURSIVE {build_scoring_ctes(f"(SELECT *, {TARGET} AS target FROM labeled_flows)", "flow_id")}
SELECT {bucket("event_time", 3600)} AS hour_start, {CONFUSION_COUNTS} FROM scored GROUP BY hour_start
"""
