"""DuckDB SQL equivalents of the queries in ``features``."""

from flowlantern.plans.shared_sql import (
    DECODED_MESSAGES_CTE,
    FEATURE_LIST,
    USABLE_FLOWS_CTE,
    unpivot_features_sql,
)


def _statistics_sql(relation: str) -> str:
    return f"""(
    SELECT feature_index, column_name, count(x) AS n, if(min(x) = max(x), min(x), avg(x)) AS mean_value,
           stddev_samp(x) * (min(x) < max(x))::INT AS sample_std,
           stddev_pop(x) * (min(x) < max(x))::INT AS population_std
    FROM feature_catalog LEFT JOIN (FROM {unpivot_features_sql(relation)} WHERE isfinite(x)) USING (feature_index)
    GROUP BY feature_index, column_name
)"""


_TRAIN_STATISTICS_CTES = f"""{USABLE_FLOWS_CTE},
train AS (FROM usable WHERE split = 'train'),
learned AS {_statistics_sql("train")}"""

STAGE_TRAINING_TABLE = f"WITH {USABLE_FLOWS_CTE} SELECT flow_id, {FEATURE_LIST} AS features, target FROM usable"

FIT_FEATURE_SCALERS = (
    f"WITH {_TRAIN_STATISTICS_CTES} SELECT * RENAME (n AS train_rows) FROM learned"
)

SCALE_UNIT_DEVIATION = f"""
WITH {_TRAIN_STATISTICS_CTES}
SELECT flow_id, split, list(if(sample_std > 0, x / sample_std, 0) ORDER BY feature_index) AS scaled_features
FROM {unpivot_features_sql("usable", "flow_id, split")} JOIN learned USING (feature_index)
GROUP BY ALL
"""

EXPORT_SCALED_HOLDOUT = f"""
WITH {_TRAIN_STATISTICS_CTES}
SELECT flow_id,
       list((x - mean_value) / if(population_std > 0, population_std, 1) ORDER BY feature_index) AS scaled_features,
       target
FROM {unpivot_features_sql("usable", "flow_id, split, target")} JOIN learned USING (feature_index)
WHERE split = 'test' AND n > 0
GROUP BY ALL
"""

SERVING_FEATURE_SHIFT = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT column_name, labeled.n AS labeled_values, labeled.mean_value AS labeled_mean,
       labeled.population_std AS labeled_std, live.n AS live_values, live.mean_value AS live_mean,
       (live_mean - labeled_mean) / nullif(labeled_std, 0) AS mean_shift
FROM {_statistics_sql("labeled_flows")} labeled JOIN {_statistics_sql("decoded")} live USING (column_name)
"""

HOLDOUT_LEAKAGE = f"""
WITH {USABLE_FLOWS_CTE},
vectors AS (SELECT source_file, split, target, list_transform({FEATURE_LIST}, lambda x: x + 0) AS features FROM usable),
learned AS (SELECT features, list(DISTINCT target) AS targets FROM vectors WHERE split = 'train' GROUP BY features)
SELECT source_file, count(*) AS test_rows, count(*) FILTER (target IN targets) AS leaked_rows,
       count(*) FILTER (target NOT IN targets) AS contradicted_rows
FROM vectors LEFT JOIN learned USING (features) WHERE split = 'test' GROUP BY ROLLUP (source_file)
"""

CLASS_BALANCE_BY_STAGE = f"""
WITH {USABLE_FLOWS_CTE},
sizes AS (SELECT target, count(flow_id) AS usable FROM (VALUES (0), (1)) classes(target) LEFT JOIN usable USING (target)
          GROUP BY target),
wanted AS (SELECT *, greatest(sum(usable) OVER (), 1) AS n, (sum(usable) OVER () + 4) // 5 AS t FROM sizes),
quotas AS (
    SELECT target, usable, t * usable // n + (row_number() OVER (ORDER BY t * usable % n DESC, target)
                                              <= t - sum(t * usable // n) OVER ())::INT AS test
    FROM wanted
),
stages AS (
    SELECT *, usable - test AS train, if(min(train) OVER () > 5, max(train) OVER (), train) AS balanced FROM quotas
)
SELECT stage, target::DOUBLE AS target, flow_count::BIGINT AS flow_count,
       flow_count / nullif(sum(flow_count) OVER (PARTITION BY stage), 0) AS share
FROM (UNPIVOT stages ON usable, test, train, balanced INTO NAME stage VALUE flow_count)
"""
