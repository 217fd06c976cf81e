"""Throttle alerts to at most one per monitor per cooldown period.

Whether an alert is emitted depends on the last emitted alert, so each monitor's alerts form a sequential
chain. Short chains are traversed in a single task. Monitors with too many alerts for one task use pointer
jumping: iterative self-joins that double the distance covered at each step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros

from flowlantern.functions.buckets import MICROS, MINUTE
from flowlantern.operators.joins import Lookup, join_lookup
from flowlantern.operators.relational import add_running_totals
from flowlantern.workspace import checkpoint_dataframe, materialize_to_parquet

MAX_ALERTS_PER_TASK = 1_000_000


def passed_alerts(
    alerts: DataFrame,
    cooldown_seconds: int = MINUTE,
    task_limit: int = MAX_ALERTS_PER_TASK,
) -> DataFrame:
    """Return the ``alert_id`` of each emitted alert and the number of ``suppressed_alerts`` after it.

    ``alerts`` must have a unique ``alert_id``, plus ``source_tag`` and ``arrived_at``, and is read more than
    once. A monitor's first alert is emitted, as is any that arrives at least ``cooldown_seconds`` after its
    last emitted alert.
    """
    if cooldown_seconds <= 0:
        raise ValueError("the cooldown must be positive")
    cooldown_micros = cooldown_seconds * MICROS
    # Wrap the tag in a struct to make the join key null-safe.
    monitor = struct("source_tag").alias("monitor")
    alert_times = alerts.select(
        monitor, unix_micros("arrived_at").alias("time"), "alert_id"
    )
    hot_keys = Lookup(
        alert_times.groupBy("monitor").count().filter(col("count") > task_limit)
    )
    if hot_keys.is_empty:
        return _throttle_with_arrow(alert_times, cooldown_micros)
    with_counts = hot_keys.attach_to(
        alert_times, ["monitor"], spread_by="alert_id", how="left"
    )
    regular = with_counts.filter(isnull("count"))
    skewed = with_counts.filter(isnotnull("count"))
    return _throttle_with_arrow(regular, cooldown_micros).unionByName(
        _throttle_with_joins(skewed.drop("count"), cooldown_micros)
    )


def _throttle_with_arrow(alert_times: DataFrame, cooldown_micros: int) -> DataFrame:
    def throttle_group(alerts: pa.Table) -> pa.Table:
        alerts = alerts.sort_by([("time", "ascending"), ("alert_id", "ascending")])
        times = alerts["time"].to_numpy()
        next_indices = np.searchsorted(times, times + cooldown_micros)
        emitted_indices = [0]
        while next_indices[emitted_indices[-1]] < len(times):
            emitted_indices.append(next_indices[emitted_indices[-1]])
        suppressed_counts = next_indices[emitted_indices] - emitted_indices - 1
        return pa.table(
            {
                "alert_id": alerts["alert_id"].take(emitted_indices),
                "suppressed_alerts": suppressed_counts,
            }
        )

    return alert_times.groupBy("monitor").applyInArrow(
        throttle_group, "alert_id bigint, suppressed_alerts bigint"
    )


def _throttle_with_joins(alert_times: DataFrame, cooldown_micros: int) -> DataFrame:
    join_keys = ["monitor", "position"]
    links = checkpoint_dataframe(_build_next_alert_links(alert_times, cooldown_micros))
    visited = links.filter(col("position") == 0).select(*join_keys)
    jumps = links.select(*join_keys, "following")
    while True:
        frontier = checkpoint_dataframe(
            jumps.join(visited, join_keys).select(
                "monitor", col("following").alias("position")
            )
        )
        if frontier.isEmpty():
            break
        visited = materialize_to_parquet(visited.unionByName(frontier))
        first_hops = jumps.toDF("monitor", "position", "via")
        second_hops = jumps.toDF("monitor", "via", "following")
        doubled_jumps = join_lookup(
            first_hops, second_hops, ["monitor", "via"], spread_by="position"
        )
        # Later jumps can only start from a visited position or the target of another jump, so prune the rest.
        start_positions = (
            jumps.select("monitor", col("following").alias("position"))
            .unionByName(visited)
            .distinct()
        )
        jumps = materialize_to_parquet(
            doubled_jumps.join(start_positions, join_keys, "semi").select(
                *join_keys, "following"
            )
        )
    suppressed_count = col("following") - col("position") - 1
    return links.join(visited, join_keys).select(
        "alert_id", suppressed_count.alias("suppressed_alerts")
    )


def _build_next_alert_links(alert_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Link each alert's ``position`` within its monitor to that of the first alert after its cooldown."""
    arrivals = alert_times.withColumn("is_arrival", lit(True))
    expiries = alert_times.withColumns(
        {"time": col("time") + cooldown_micros, "is_arrival": lit(False)}
    )
    events = add_running_totals(
        arrivals.unionByName(expiries),
        order=["time", "is_arrival", "alert_id"],
        amounts={"arrived": col("is_arrival").cast("long")},
        keys=["monitor"],
    )
    return events.groupBy("monitor", "alert_id").agg(
        (F.min("arrived") - 1).alias("position"), F.max("arrived").alias("following")
    )
