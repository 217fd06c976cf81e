"""Queries over metric points: dashboard panels, hourly rollups and reporting gaps.

A point is keyed by monitor and timestamp, so a reprocessed batch has multiple points. Panels include all
of them, as a time-series store would, while the rollups count only the latest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    try_sum,
    unix_micros,
    when,
    window,
)

from flowlantern.functions.buckets import (
    HOUR,
    MICROS,
    MINUTE,
    bucket_number,
    bucket_start,
    start_of_bucket,
)
from flowlantern.operators.relational import top_n_per_key
from flowlantern.schema import FLAG_METRICS, MAX_METRICS, MEAN_METRICS, METRICS

BUCKET_SECONDS = 10
POINT_KEY = ("source_tag", "point_time")
BATCH_KEY = ("source_tag", "batch_id")
# These metrics use the latest value in each bucket; all others use the unweighted mean.
LATEST_METRICS = ("total_flows", "attack_count")


@dataclass(frozen=True)
class Panel:
    """A dashboard panel's metrics, lookback window and bucket size."""

    metrics: tuple[str, ...]
    lookback_seconds: int = HOUR
    bucket_seconds: int = BUCKET_SECONDS


PANELS = {
    "total_flows": Panel(("total_flows",), 15 * MINUTE),
    "attack_count": Panel(("attack_count",), 15 * MINUTE),
    "tcp_flags": Panel(tuple(FLAG_METRICS)),
    "throughput": Panel(("flow_packets_s", "flow_bytes_s")),
    "packet_lengths": Panel(tuple(MAX_METRICS)),
    "flow_duration": Panel(("flow_duration",)),
}
PANEL_METRICS = tuple(metric for panel in PANELS.values() for metric in panel.metrics)


def _bucket_aggregate(metric: str) -> Column:
    if metric in LATEST_METRICS:
        return F.max(struct("point_time", metric))[metric].alias(metric)
    return avg(metric).alias(metric)


def aggregate_points_by_bucket(
    points: DataFrame,
    metrics: Sequence[str] = PANEL_METRICS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Aggregate panel metrics for each non-empty time bucket. Expects a deduplicated table or stream."""
    return points.groupBy(
        bucket_start("point_time", bucket_seconds).alias("bucket_start")
    ).agg(count("*").alias("points"), *map(_bucket_aggregate, metrics))


def build_panel_series(
    points: DataFrame, panel: Panel, as_of: int | None = None
) -> DataFrame:
    """Return a panel's buckets in time order, with null metrics for empty buckets.

    ``as_of`` is in microseconds since the epoch and defaults to the latest point's timestamp. The time range
    uses literals so that predicate pushdown can skip files and row groups outside it.
    """
    if as_of is None:
        as_of = points.agg(unix_micros(F.max("point_time"))).first()[0]
    if as_of is None:
        return aggregate_points_by_bucket(points, panel.metrics).drop("points")
    start_micros = as_of - panel.lookback_seconds * MICROS
    bucket_micros = panel.bucket_seconds * MICROS
    in_range = col("point_time").between(
        timestamp_micros(lit(start_micros)), timestamp_micros(lit(as_of))
    )
    recent = points.filter(in_range).select(*POINT_KEY, *panel.metrics).distinct()
    time_spine = points.sparkSession.range(
        start_micros // bucket_micros, as_of // bucket_micros + 1, numPartitions=1
    )
    return (
        time_spine.select(
            start_of_bucket(col("id"), panel.bucket_seconds).alias("bucket_start")
        )
        .join(
            aggregate_points_by_bucket(
                recent, panel.metrics, panel.bucket_seconds
            ).drop("points"),
            "bucket_start",
            "left",
        )
        .orderBy("bucket_start")
    )


def get_latest_values(series: DataFrame) -> DataFrame:
    """Return the latest non-null value and its bucket for each metric in a series."""

    def get_latest_non_null(metric: str) -> Column:
        non_null_bucket = when(col(metric).isNotNull(), col("bucket_start"))
        return struct(
            lit(metric).alias("metric"),
            F.max(non_null_bucket).alias("bucket_start"),
            max_by(metric, non_null_bucket).alias("latest_value"),
        )

    metrics = [name for name in series.columns if name != "bucket_start"]
    return series.agg(array(*map(get_latest_non_null, metrics)).alias("latest")).select(
        inline("latest")
    )


def _rollup_aggregate(metric: str) -> Column:
    if metric in MAX_METRICS:
        return F.max(metric).alias(metric)
    if metric in MEAN_METRICS:
        weight = when(col(metric).isNotNull(), col("total_flows").cast("double"))
        return try_divide(F.sum(col(metric) * weight), F.sum(weight)).alias(metric)
    return try_sum(metric).alias(metric)


def compute_hourly_totals(points: DataFrame) -> DataFrame:
    """Roll up flow metrics by hour, both per monitor and across all monitors (null ``source_tag``)."""
    return (
        top_n_per_key(points, BATCH_KEY, [desc("point_time")])
        .withColumn("hour_start", bucket_start("point_time", HOUR))
        .groupingSets(
            [["hour_start", "source_tag"], ["hour_start"]], "hour_start", "source_tag"
        )
        .agg(count("*").alias("batches"), *map(_rollup_aggregate, METRICS))
    )


def find_reporting_gaps(
    points: DataFrame, min_buckets: int = 6, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Find gaps of at least ``min_buckets`` empty buckets between a monitor's consecutive points.

    Points are deduplicated by bucket first, so each window partition grows with elapsed time, not with traffic.
    """
    first_empty = (
        lag("bucket").over(Window.partitionBy("source_tag").orderBy("bucket")) + 1
    )
    return (
        points.select(
            "source_tag", bucket_number("point_time", bucket_seconds).alias("bucket")
        )
        .distinct()
        .withColumn("first_empty", first_empty)
        .select(
            "source_tag",
            start_of_bucket(col("first_empty"), bucket_seconds).alias("silence_start"),
            start_of_bucket(col("bucket"), bucket_seconds).alias("silence_end"),
            (col("bucket") - col("first_empty")).alias("empty_buckets"),
        )
        .filter(col("empty_buckets") >= min_buckets)
    )


def attack_share(
    points: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Compute each monitor's share of attack flows over sliding windows. Expects deduplicated points."""
    return (
        points.groupBy(
            "source_tag", window("point_time", window_duration, slide_duration)
        )
        .agg(
            count("*").alias("points"),
            *(try_sum(name).alias(name) for name in ("total_flows", "attack_count")),
        )
        .select(
            "source_tag",
            col("window.start").alias("window_start"),
            "points",
            "total_flows",
            "attack_count",
            try_divide("attack_count", "total_flows").alias("attack_share"),
        )
    )
