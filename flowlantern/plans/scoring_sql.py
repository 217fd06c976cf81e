"""DuckDB SQL equivalents of the queries in ``scoring``."""

from flowlantern.plans.shared_sql import (
    CONFUSION_COUNTS,
    TARGET,
    TRAFFIC_METRICS,
    USABLE_FLOWS_CTE,
    bucket,
    build_scoring_ctes,
)

_FLOWS_SUBQUERY = f"(SELECT *, {TARGET} AS target FROM labeled_flows)"
_SERVED_MODEL_CTES = f"RECURSIVE {build_scoring_ctes(_FLOWS_SUBQUERY, 'flow_id')}"
_ALL_MODELS_CTES = f"RECURSIVE {build_scoring_ctes(_FLOWS_SUBQUERY, 'flow_id', 'true')}"

# For each flow and model, count the benign flows with a lower score. Ties count as 0.5.
_RANKED_CTE = """
ranked AS (
    SELECT model_name, label, target, sum(1 - target) OVER (PARTITION BY model_name) AS benign,
           sum(1 - target) OVER (PARTITION BY model_name ORDER BY attack_probability)
               - sum(1 - target) OVER (PARTITION BY model_name, attack_probability) / 2 AS outscored
    FROM scored
)"""

SCORE_FLOWS = f"WITH {_SERVED_MODEL_CTES} SELECT flow_id, source_file, attack_probability, prediction FROM scored"

HOURLY_ATTACK_REPORT = f"""
WITH {_SERVED_MODEL_CTES}
SELECT {bucket("event_time", 3600)} AS hour_start, {TRAFFIC_METRICS}
FROM scored WHERE event_time IS NOT NULL GROUP BY hour_start HAVING attack_count > 0
"""

CONFUSION_BY_FILE = f"""
WITH {_SERVED_MODEL_CTES}
SELECT source_file, {CONFUSION_COUNTS}, (tn + tp) / nullif(count(*), 0) AS accuracy,
       fp / nullif(fp + tn, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate
FROM scored GROUP BY ROLLUP (source_file)
"""

CLASSIFICATION_REPORT = f"""
WITH {_SERVED_MODEL_CTES},
counts AS (
    SELECT report_row, count(*) FILTER (target = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (target = class) AS support
    FROM (VALUES ('Benign', 0), ('Attack', 1)) classes (report_row, class) LEFT JOIN scored ON true
    GROUP BY report_row
),
per_class AS (
    SELECT report_row, if(predicted > 0, hits / predicted, 0) AS p, if(support > 0, hits / support, 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f, support, support / greatest(sum(support) OVER (), 1) AS weight
    FROM counts
)
SELECT report_row, p AS precision_score, r AS recall_score, f AS f1_score, support FROM per_class
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM per_class
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM per_class
"""

ERROR_RATES_BY_THRESHOLD = f"""
WITH {_SERVED_MODEL_CTES},
levels AS (
    SELECT attack_probability AS threshold, sum(target) AS attacks, sum(1 - target) AS benign FROM scored GROUP BY 1
)
SELECT row_number() OVER downward AS threshold_no, threshold,
       (sum(attacks) OVER downward)::BIGINT AS tp, (sum(benign) OVER downward)::BIGINT AS fp,
       fp / nullif(sum(benign) OVER (), 0) AS false_positive_rate,
       (sum(attacks) OVER () - tp) / nullif(sum(attacks) OVER (), 0) AS false_negative_rate
FROM levels WINDOW downward AS (ORDER BY threshold DESC)
"""

APPROX_AUC_BY_ATTACK = f"""
WITH {_SERVED_MODEL_CTES}, {_RANKED_CTE}
SELECT label, count(*) AS attack_rows, max(benign)::BIGINT AS benign_rows,
       avg(outscored) / nullif(benign_rows, 0) AS auc_estimate
FROM ranked WHERE target = 1 GROUP BY label
"""

ROC_AUC = f"""
WITH {_ALL_MODELS_CTES}, {_RANKED_CTE}
SELECT model_name, count(*) FILTER (target = 1) AS attack_rows, count(*) FILTER (target = 0) AS benign_rows,
       avg(outscored) FILTER (target = 1) / nullif(benign_rows, 0) AS auc
FROM (SELECT DISTINCT model_name FROM forest_nodes) LEFT JOIN ranked USING (model_name)
GROUP BY model_name
"""

COMPARE_SAVED_MODELS = f"""
WITH RECURSIVE {USABLE_FLOWS_CTE}, test AS (FROM usable WHERE split = 'test'), {build_scoring_ctes("test", "flow_id", "true")},
matrices AS (SELECT model_name, count(*) AS test_rows, {CONFUSION_COUNTS} FROM scored GROUP BY model_name)
SELECT model_name, test_rows, (tn + tp) / test_rows AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS attack_f1,
       (attack_f1 * (tp + fn) + 2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp)) / test_rows AS weighted_f1
FROM matrices
"""

DETECTION_BY_LABEL = f"""
WITH {_ALL_MODELS_CTES},
flags AS (
    SELECT flow_id, if(label = 'BENIGN', 'Benign', label) AS label,
           bool_or(model_name = 'served' AND prediction = 1) AS served,
           bool_or(model_name = 'legacy' AND prediction = 1) AS legacy
    FROM scored GROUP BY ALL
)
SELECT label, count(*) AS flow_count, count(*) FILTER (served AND legacy) AS flagged_by_both,
       count(*) FILTER (served AND NOT legacy) AS served_only, count(*) FILTER (legacy AND NOT served) AS legacy_only,
       count(*) FILTER (NOT served AND NOT legacy) AS flagged_by_neither,
       avg(served::INT) AS served_rate, avg(legacy::INT) AS legacy_rate
FROM flags GROUP BY label
"""

ACCURACY_BY_TREE_COUNT = f"""
WITH {_ALL_MODELS_CTES},
growing AS (
    SELECT model_name, tree_no, target,
           (sum(attack_share) OVER (PARTITION BY flow_id, model_name ORDER BY tree_no) > (tree_no + 1) / 2)::INT
               AS prediction
    FROM leaves JOIN filled USING (flow_id)
)
SELECT model_name, tree_no + 1 AS tree_count, {CONFUSION_COUNTS}, (tn + tp) / nullif(count(target), 0) AS accuracy
FROM (SELECT DISTINCT model_name, tree_no FROM forest_nodes) LEFT JOIN growing USING (model_name, tree_no)
GROUP BY model_name, tree_no
"""

SAVED_FEATURE_IMPORTANCES = """
WITH trees AS (
    SELECT model_name, tree_no, sum(gain * fitted_rows) AS decrease, count(*) OVER (PARTITION BY model_name) AS trees
    FROM forest_nodes WHERE feature_index >= 0 GROUP BY model_name, tree_no HAVING decrease <> 0
),
shares AS (
    SELECT model_name, feature_index, sum(gain * fitted_rows / decrease / trees) AS share
    FROM forest_nodes JOIN trees USING (model_name, tree_no) GROUP BY ALL
)
SELECT model_name, column_name, coalesce(share, 0) AS importance,
       (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature_index))::INT AS importance_rank
FROM (SELECT * FROM (SELECT DISTINCT model_name FROM forest_nodes), feature_catalog)
LEFT JOIN shares USING (model_name, feature_index)
"""

RESCORE_ARCHIVE = f"""
WITH {_ALL_MODELS_CTES},
marked AS (
    SELECT *, coalesce(event_time > max(event_time) OVER () - INTERVAL 24 HOUR, false) AS recent,
           max(prediction) FILTER (model_name = 'legacy') OVER (PARTITION BY flow_id) AS legacy_prediction
    FROM scored
)
SELECT flow_id, event_time, model_name, attack_probability, prediction,
       CASE WHEN recent THEN legacy_prediction END AS previous_prediction
FROM marked WHERE model_name = if(recent, 'served', 'legacy')
"""
