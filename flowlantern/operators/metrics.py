"""The 13 traffic metrics for a group of scored flows.

They are computed in two steps. *Totals* are partial aggregates (counts, sums and maxima) that can be merged
across micro-batches; *metrics* are the final values, with means and integer flag counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from flowlantern.functions.features import ZERO_IF_MISSING, apply_rule
from flowlantern.functions.labels import ATTACK, BENIGN
from flowlantern.functions.numbers import truncate_to_long
from flowlantern.schema import FLAG_METRICS, MAX_METRICS, MEAN_METRICS, METRICS


def _total(metric: str, value: Column | str) -> Column:
    return (F.max(value) if metric in MAX_METRICS else F.sum(value)).alias(metric)


def flow_total_aggregates() -> list[Column]:
    """Return expressions that aggregate scored flows into totals. Null and NaN features count as 0."""
    source_features = {**FLAG_METRICS, **MEAN_METRICS, **MAX_METRICS}
    return [
        count("*").alias("total_flows"),
        count_if(col("prediction") == ATTACK).alias("attack_count"),
        count_if(col("prediction") == BENIGN).alias("benign_count"),
        *(
            _total(metric, apply_rule(ZERO_IF_MISSING, feature))
            for metric, feature in source_features.items()
        ),
    ]


def rollup_total_aggregates() -> list[Column]:
    """Return aggregate expressions that merge rows of totals."""
    return [_total(metric, metric) for metric in METRICS]


def finalize_metrics(totals_df: DataFrame) -> DataFrame:
    """Convert totals to final metrics and place them after the other columns."""
    metrics_df = totals_df.withColumns(
        {metric: truncate_to_long(col(metric)) for metric in FLAG_METRICS}
        | {metric: try_divide(metric, "total_flows") for metric in MEAN_METRICS}
    )
    return metrics_df.select(
        *(name for name in totals_df.columns if name not in METRICS), *METRICS
    )


def compute_flow_metrics(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the metrics per group in one pass over a batch or streaming DataFrame of scored flows."""
    return finalize_metrics(scored_df.groupBy(*keys).agg(*flow_total_aggregates()))


def is_under_attack(min_attacks: int = 1) -> Column:
    """Check whether a row's ``attack_count`` reaches the alert threshold."""
    return col("attack_count") >= min_attacks
