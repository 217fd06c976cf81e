"""DuckDB reference queries for ``captures``."""

from flowlantern.catalog import FEATURES
from flowlantern.plans.shared_sql import (
    CAPTURE_CTES,
    TRAFFIC_METRICS,
    build_scoring_ctes,
)

DESCRIBE_CAPTURE_COLUMNS = f"""
WITH {CAPTURE_CTES},
counts AS (
    SELECT capture_id, column_no, count(*) FILTER (is_missing) AS missing, count(*) FILTER (isinf(x)) AS infinite,
           bool_and(x = floor(x) AND x >= -pow(2, 63) AND x < pow(2, 63)) AS whole
    FROM cells GROUP BY ALL
)
SELECT capture_id, column_no, resolved_name, column_role,
       CASE WHEN column_role IN ('label', 'extra') THEN 'string'
            WHEN whole THEN 'bigint' WHEN NOT whole THEN 'double' END AS value_type,
       CASE WHEN column_role <> 'unused' THEN coalesce(missing, 0) END AS missing_cells,
       CASE WHEN column_role <> 'unused' THEN coalesce(infinite, 0) END AS infinite_cells
FROM fields LEFT JOIN counts USING (capture_id, column_no)
"""

CAPTURE_MISSING_FEATURES = f"""
WITH {CAPTURE_CTES},
absent AS (
    SELECT capture_id, count(*) AS absent_count, string_agg(column_name, ',' ORDER BY feature_index) AS names
    FROM (SELECT * FROM captures, feature_catalog) ANTI JOIN fields USING (capture_id, feature_index)
    GROUP BY capture_id
)
SELECT capture_id, coalesce(absent_count, 0)::INT AS absent_count, coalesce(names, '') AS absent_features,
       capture_id IN (SELECT capture_id FROM fields WHERE column_role = 'label') AS has_label,
       (SELECT count(*) FROM capture_lines l WHERE l.capture_id = captures.capture_id) AS line_count
FROM captures LEFT JOIN absent USING (capture_id)
"""

UNION_RAW_CAPTURES = f"""
WITH {CAPTURE_CTES}
SELECT line_id, capture_id, source_file, features, nullif(raw_label, '') AS label
FROM lines WHERE defect IS DISTINCT FROM 'malformed'
"""

CAPTURE_CLEANING_FUNNEL = f"""
WITH {CAPTURE_CTES},
widths AS (
    SELECT capture_id, count(*)::INT AS raw_columns, (count(*) FILTER (column_role <> 'unused'))::INT AS kept_columns
    FROM fields GROUP BY capture_id
)
SELECT capture_id, raw_columns, kept_columns, count(line_id) AS raw_lines,
       count(line_id) FILTER (defect IS DISTINCT FROM 'malformed') AS well_formed_lines,
       count(line_id) FILTER (defect IS NULL) AS complete_lines,
       count(line_id) FILTER (defect IS NULL AND line_id = first_line_id) AS kept_lines,
       count(line_id) FILTER (defect IS NULL AND line_id > first_line_id) AS duplicate_lines
FROM widths LEFT JOIN lines USING (capture_id)
GROUP BY ALL
"""

QUARANTINE_CAPTURE_LINES = f"""
WITH {CAPTURE_CTES}
SELECT line_id, capture_id, coalesce(defect, 'duplicate') AS reason, bad_column,
       CASE WHEN defect IS NULL THEN first_line_id END AS kept_line_id, line_text
FROM lines WHERE defect IS NOT NULL OR line_id > first_line_id
"""

CLEAN_CAPTURE_STREAM = f"""
WITH {CAPTURE_CTES}
SELECT capture_id, label, count(*) AS kept_lines FROM kept GROUP BY ALL
"""

CAPTURES_TO_ALERTS = f"""
WITH RECURSIVE {CAPTURE_CTES},
flows AS (
    SELECT line_id, capture_id, {", ".join(f"features[{index}] AS {name}" for index, name in enumerate(FEATURES, 1))}
    FROM kept
),
{build_scoring_ctes("flows", "line_id")}
SELECT capture_id, {TRAFFIC_METRICS}, attack_count > 0 AS alerted FROM scored GROUP BY capture_id
"""
