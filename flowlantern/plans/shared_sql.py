"""Shared DuckDB SQL fragments. Each CTE fragment documents the relations it defines."""

from flowlantern.catalog import CATALOG, FEATURES
from flowlantern.schema import FLAG_METRICS, METRIC_TYPES


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format ``template`` with each feature's column name as ``{0}`` and join the results."""
    return separator.join(template.format(feature) for feature in FEATURES)


def bucket(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing ``timestamp``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def hash_bucket_sql(salt: str) -> str:
    """Return SQL that hashes ``flow_id`` with ``salt`` into a deterministic bucket from 0 to 99."""
    return f"('0x' || md5('{salt}:42:' || flow_id)[:8])::BIGINT % 100"


FEATURE_LIST = f"[{format_per_feature('{0}')}]"
ZERO_FILLED_FEATURES = format_per_feature(
    "CASE WHEN NOT isnan({0}) THEN {0} ELSE 0 END AS {0}"
)
MISSING_CELLS = f"len(list_filter({FEATURE_LIST}, lambda x: x IS NULL OR isnan(x)))"
INFINITE_CELLS = f"len(list_filter({FEATURE_LIST}, lambda x: isinf(x)))"
TARGET = "(CASE WHEN lower(trim(label, ' ')) = 'benign' THEN 0 ELSE 1 END)::DOUBLE"
SPLIT = f"CASE WHEN {hash_bucket_sql('split')} >= 80 THEN 'test' ELSE 'train' END"

CONFUSION_COUNTS = """
    count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp"""

TRAFFIC_METRICS = f"""
    count(*) AS total_flows, count(*) FILTER (prediction = 1) AS attack_count,
    count(*) FILTER (prediction = 0) AS benign_count,
    {", ".join(f"try_cast(trunc(sum({feature})) AS BIGINT) AS {metric}" for metric, feature in FLAG_METRICS.items())},
    sum(flow_packets_s) / count(*) AS flow_packets_s, sum(flow_bytes_s) / count(*) AS flow_bytes_s,
    max(fwd_packet_length_max) AS fwd_pkt_len_max, max(bwd_packet_length_max) AS bwd_pkt_len_max,
    sum(flow_duration) / count(*) AS flow_duration"""

# Defines ``usable``: the flows that are valid for training.
USABLE_FLOWS_CTE = f"""
usable AS (
    SELECT flow_id, source_file, {ZERO_FILLED_FEATURES}, {TARGET} AS target, {SPLIT} AS split
    FROM labeled_flows
    WHERE flow_bytes_s IS NOT NULL AND flow_packets_s IS NOT NULL AND {INFINITE_CELLS} = 0
)"""


def unpivot_features_sql(relation: str, id_columns: str = "NULL") -> str:
    """Return a subquery with one row per flow and feature: ``id_columns``, ``feature_index`` and the value ``x``."""
    unpivot_exprs = (
        f"unnest(range({len(FEATURES)})) AS feature_index, unnest({FEATURE_LIST}) AS x"
    )
    return f"(SELECT {id_columns}, {unpivot_exprs} FROM {relation})"


def build_scoring_ctes(
    relation: str, key: str, model_filter: str = "model_name = 'served'"
) -> str:
    """Build the CTEs ``scored`` (zero-filled rows with each model's prediction) and ``leaves`` (per-tree scores).

    Requires WITH RECURSIVE.
    """
    return f"""
filled AS MATERIALIZED (SELECT * REPLACE ({ZERO_FILLED_FEATURES}) FROM {relation}),
splits AS MATERIALIZED (FROM forest_nodes JOIN model_scalers USING (model_name, feature_index)),
inputs AS MATERIALIZED {unpivot_features_sql("filled", key)},
walk AS (
    SELECT {key}, model_name, tree_no, node_no FROM filled, forest_nodes WHERE node_no = 0 AND {model_filter}
    UNION ALL
    SELECT {key}, model_name, tree_no,
           CASE WHEN if(spread = 0, 0, (x - center) / spread) <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN splits USING (model_name, tree_no, node_no) LEFT JOIN inputs USING ({key}, feature_index)
),
leaves AS MATERIALIZED (
    SELECT {key}, model_name, tree_no, attack_share
    FROM walk JOIN forest_nodes USING (model_name, tree_no, node_no)
    WHERE feature_index < 0
),
scored AS MATERIALIZED (
    SELECT *, (attack_probability > 0.5)::DOUBLE AS prediction
    FROM filled
    JOIN (SELECT {key}, model_name, sum(attack_share) / count(*) AS attack_probability FROM leaves GROUP BY ALL)
    USING ({key})
)"""


def _json_fields(relation: str, keys: list[str]) -> str:
    """Return a subquery adding ``is_object`` and the payload's types (``kinds``) and values (``texts``) at ``keys``."""
    paths = "[" + ", ".join(f"'$.\"{key}\"'" for key in keys) + "]"
    return f"""(
        SELECT * EXCLUDE (body), body IS NOT NULL AS is_object,
               json_type(body, {paths}) AS kinds, json_extract_string(body, {paths}) AS texts
        FROM (
            SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
            FROM {relation}
        )
    )"""


def _json_number(index: int, sql_type: str) -> str:
    type_check = f"kinds[{index}] IN ('BIGINT', 'UBIGINT')"
    if sql_type == "double":
        type_check += f" OR kinds[{index}] = 'DOUBLE' OR texts[{index}] IN ('NaN', 'Infinity', '-Infinity')"
    return f"CASE WHEN {type_check} THEN try_cast(texts[{index}] AS {sql_type}) END"


# Defines ``decoded``: the flow messages with their parsed features, null where missing.
DECODED_MESSAGES_CTE = f"""
decoded AS MATERIALIZED (
    SELECT *, {", ".join(f"{_json_number(index, 'double')} AS {name}" for index, name in enumerate(FEATURES, 1))}
    FROM {_json_fields("flow_messages", [feature.name for feature in CATALOG])}
)"""

_ALERT_METRICS = ", ".join(
    f"{_json_number(index, sql_type)} AS {name}"
    for index, (name, sql_type) in enumerate(METRIC_TYPES.items(), 1)
)

# Defines ``alerts``: the deduplicated alerts with their parsed metrics.
ALERT_CTES = f"""
alert_values AS (
    SELECT alert_id, source_tag, batch_id, arrived_at, {_ALERT_METRICS}
    FROM {_json_fields("(SELECT DISTINCT * FROM alert_messages)", list(METRIC_TYPES))}
),
alerts AS MATERIALIZED (
    SELECT alert_id, source_tag, batch_id, arrived_at,
           {" AND ".join(f"{name} IS NOT NULL" for name in METRIC_TYPES)} AS is_complete, {", ".join(METRIC_TYPES)}
    FROM alert_values
)"""

# Defines ``fields`` (header fields), ``cells`` (cells of well-formed lines), ``lines`` (all lines with their
# parsed values and any validation error) and ``kept`` (valid, deduplicated lines).
CAPTURE_CTES = r"""
captures AS (
    SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS source_file,
           string_split(header_line, ',') AS header
    FROM capture_files
),
written AS (
    SELECT capture_id, unnest(range(len(header)))::INT AS column_no,
           trim(regexp_replace(unnest(header), '^\x{FEFF}', ''), ' ') AS spelling
    FROM captures
),
resolved AS (
    SELECT capture_id, column_no, coalesce(canonical_name, spelling) AS resolved_name
    FROM written LEFT JOIN (SELECT canonical_name, unnest(aliases) AS spelling FROM feature_catalog) USING (spelling)
),
fields AS MATERIALIZED (
    SELECT capture_id, column_no, resolved_name, feature_index, CASE
        WHEN resolved_name IN ('Destination Port', 'Dst Port') THEN 'unused'
        WHEN column_no > min(column_no) OVER (PARTITION BY capture_id, resolved_name) THEN 'unused'
        WHEN feature_index IS NOT NULL THEN 'feature'
        WHEN resolved_name = 'Label' THEN 'label'
        ELSE 'extra' END AS column_role
    FROM resolved LEFT JOIN feature_catalog ON canonical_name = resolved_name
),
split_lines AS (
    SELECT line_id, capture_id, source_file, line_text, string_split(line_text, ',') AS parts,
           coalesce(len(parts) = len(header), false) AS well_formed
    FROM capture_lines JOIN captures USING (capture_id)
),
cells AS MATERIALIZED (
    SELECT *,
           CASE WHEN column_role = 'feature'
                 AND regexp_full_match(cell, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
                THEN ltrim(trim(cell), '+')::DOUBLE END AS x,
           CASE column_role WHEN 'feature' THEN x IS NULL WHEN 'unused' THEN false ELSE cell = '' END AS is_missing
    FROM (
        SELECT line_id, capture_id, unnest(range(len(parts))) AS column_no, unnest(parts) AS cell
        FROM split_lines WHERE well_formed
    ) JOIN fields USING (capture_id, column_no)
),
line_values AS (
    SELECT line_id,
           arg_min(resolved_name, column_no) FILTER (is_missing) AS missing_column,
           arg_min(resolved_name, column_no) FILTER (isinf(x)) AS infinite_column,
           any_value(cell) FILTER (column_role = 'label') AS raw_label,
           list(cell ORDER BY column_no) FILTER (column_role = 'extra') AS extras,
           map_from_entries(list((feature_index, x)) FILTER (column_role = 'feature')) AS by_index
    FROM cells GROUP BY line_id
),
lines AS MATERIALIZED (
    SELECT *, min(line_id) OVER (PARTITION BY capture_id, defect, features, label, extras) AS first_line_id
    FROM (
        SELECT line_id, capture_id, source_file, line_text, raw_label, extras,
               coalesce(missing_column, infinite_column) AS bad_column,
               CASE WHEN NOT well_formed THEN 'malformed'
                    WHEN missing_column IS NOT NULL THEN 'missing'
                    WHEN infinite_column IS NOT NULL THEN 'infinite' END AS defect,
               list_transform(range(76), lambda i: by_index[i::INT]) AS features,
               if(raw_label = 'BENIGN', 'Benign', raw_label) AS label
        FROM split_lines LEFT JOIN line_values USING (line_id)
    )
),
kept AS (SELECT * FROM lines WHERE defect IS NULL AND line_id = first_line_id)"""
