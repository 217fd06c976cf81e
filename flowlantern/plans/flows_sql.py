"""DuckDB SQL equivalents of the queries in ``flows``."""

from flowlantern.plans.shared_sql import (
    FEATURE_LIST,
    INFINITE_CELLS,
    MISSING_CELLS,
    SPLIT,
    TARGET,
    unpivot_features_sql,
    hash_bucket_sql,
)

_DUPLICATES_CTE = f"""
copies AS (
    SELECT *, min(flow_id) OVER same AS first_id, arg_min(source_file, flow_id) OVER same AS first_file
    FROM labeled_flows
    WINDOW same AS (PARTITION BY label, list_transform({FEATURE_LIST}, lambda x: coalesce(x + 0, 'NaN'::DOUBLE)))
)"""

PROFILE_LABELED_FLOWS = f"""
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER ({TARGET} = 0) AS benign_rows, count(*) FILTER ({TARGET} = 1) AS attack_rows,
       benign_rows / nullif(attack_rows, 0) AS imbalance_ratio, count(DISTINCT label) AS distinct_labels,
       coalesce(sum({MISSING_CELLS} + (label IS NULL)::INT), 0)::BIGINT AS missing_cells,
       coalesce(sum({INFINITE_CELLS}), 0)::BIGINT AS infinite_cells
FROM labeled_flows GROUP BY ROLLUP (source_file)
"""

LABEL_DISTRIBUTION = f"""
SELECT label, {TARGET} AS target, count(*) AS flow_count, count(*) / sum(count(*)) OVER () AS share,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS count_rank
FROM labeled_flows GROUP BY label
"""

MISSING_AND_INFINITE_CELLS = f"""
SELECT * FROM (
    SELECT column_name, count(*) FILTER (x IS NULL OR isnan(x)) AS missing_cells,
           count(*) FILTER (isinf(x)) AS infinite_cells
    FROM {unpivot_features_sql("labeled_flows")} JOIN feature_catalog USING (feature_index)
    GROUP BY column_name
    UNION ALL
    SELECT 'label', count(*) FILTER (label IS NULL), 0 FROM labeled_flows
) WHERE missing_cells + infinite_cells > 0
"""

MISSING_VALUE_POLICY_IMPACT = f"""
WITH judged AS (
    SELECT source_file, policy, {MISSING_CELLS} AS missing, {INFINITE_CELLS} AS infinite, CASE policy
        WHEN 'cleaning' THEN label IS NOT NULL AND missing + infinite = 0
        WHEN 'training' THEN coalesce(NOT isinf(flow_bytes_s) AND NOT isinf(flow_packets_s), false)
        ELSE true END AS kept
    FROM labeled_flows, (VALUES ('cleaning'), ('training'), ('serving')) policies (policy)
)
SELECT source_file, policy, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       coalesce(sum(missing) FILTER (kept), 0)::BIGINT AS filled_cells,
       count(*) FILTER (kept AND infinite > 0) AS infinite_rows
FROM judged GROUP BY ALL
"""

NARROW_COLUMN_TYPES = f"""
WITH ranges AS (
    SELECT source_file, column_name, min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
           bool_and(coalesce(isfinite(x) AND x = floor(x), false)) AS whole,
           bool_or(NOT isnan(x) AND abs(x) > 3.4028234663852886e38) AS beyond_float
    FROM {unpivot_features_sql("labeled_flows", "source_file")} JOIN feature_catalog USING (feature_index)
    GROUP BY ALL
)
SELECT source_file, column_name, min_value, max_value, CASE
    WHEN whole AND min_value >= -pow(2, 7) AND max_value < pow(2, 7) THEN 'tinyint'
    WHEN whole AND min_value >= -pow(2, 15) AND max_value < pow(2, 15) THEN 'smallint'
    WHEN whole AND min_value >= -pow(2, 31) AND max_value < pow(2, 31) THEN 'int'
    WHEN whole AND min_value >= -pow(2, 63) AND max_value < pow(2, 63) THEN 'bigint'
    WHEN beyond_float THEN 'double' ELSE 'float' END AS storage_type
FROM ranges
"""

READ_MIXED_TYPE_FLOWS = f"""
WITH narrowed AS (
    SELECT flow_id, feature_index, CASE
        WHEN bool_and(x = floor(x) AND x >= -pow(2, 63) AND x < pow(2, 63)) OVER in_file THEN x
        WHEN bool_or(isfinite(x) AND abs(x) > 3.4028234663852886e38) OVER in_file THEN x
        ELSE x::FLOAT::DOUBLE END AS x
    FROM {unpivot_features_sql("labeled_flows", "flow_id, source_file")}
    WINDOW in_file AS (PARTITION BY source_file, feature_index)
)
SELECT flow_id, source_file, list(x ORDER BY feature_index) AS features, label
FROM narrowed JOIN labeled_flows USING (flow_id) GROUP BY ALL
"""

DUPLICATE_FLOW_COUNTS = f"""
WITH {_DUPLICATES_CTE}
SELECT source_file, count(*) AS total_rows, count(DISTINCT first_id) AS distinct_rows,
       total_rows - distinct_rows AS duplicate_rows,
       count(DISTINCT first_id) FILTER (first_file <> source_file) AS seen_elsewhere_rows
FROM copies GROUP BY source_file
"""

DROP_DUPLICATE_FLOWS = f"""
WITH {_DUPLICATES_CTE}
SELECT flow_id, source_file, event_time, {FEATURE_LIST} AS features, label FROM copies WHERE flow_id = first_id
"""

DROP_DUPLICATES_WITHIN_FILES = f"""
WITH {_DUPLICATES_CTE}
SELECT flow_id, source_file, event_time, {FEATURE_LIST} AS features, label FROM copies
QUALIFY flow_id = min(flow_id) OVER (PARTITION BY source_file, first_id)
"""

INFINITE_TO_NULL = f"""
SELECT flow_id, source_file, list_transform({FEATURE_LIST}, lambda x: if(isfinite(x), x, NULL)) AS features, label,
       {INFINITE_CELLS}::INT AS infinite_cells, ({MISSING_CELLS} + {INFINITE_CELLS})::INT AS missing_cells
FROM labeled_flows
"""

COMPLETE_FLOWS = f"""
SELECT flow_id, source_file, event_time, {FEATURE_LIST} AS features, label FROM labeled_flows
WHERE label IS NOT NULL AND {MISSING_CELLS} = 0 AND {INFINITE_CELLS} = 0
"""

SAMPLE_FLOWS = f"""
SELECT flow_id, source_file, event_time, {FEATURE_LIST} AS features, label
FROM labeled_flows WHERE {hash_bucket_sql("sample")} < 10
"""

RANDOM_SPLIT = (
    f"SELECT flow_id, {TARGET} AS target, {SPLIT} AS split FROM labeled_flows"
)

HEAD_PER_FILE = """
SELECT flow_id, source_file, (row_number() OVER (PARTITION BY source_file ORDER BY flow_id))::INT AS row_no, event_time
FROM labeled_flows QUALIFY row_no <= 10000
"""

SHUFFLED_TRAINING_PREFIX = f"""
SELECT flow_id, (row_number() OVER (ORDER BY md5('shuffle:42:' || flow_id), flow_id))::INT AS shuffle_no, target
FROM ({RANDOM_SPLIT}) WHERE split = 'train' QUALIFY shuffle_no <= 50000
"""
