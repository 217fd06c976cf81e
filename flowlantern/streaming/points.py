"""Streaming jobs for metric points. Duplicate points are counted once.

Late points are never dropped. ``horizon`` limits how long deduplication state is retained; see ``deduplicate_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlantern.functions.buckets import DAY, HOUR
from flowlantern.operators.timeseries import (
    POINT_KEY,
    attack_share,
    aggregate_points_by_bucket,
)
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.stores import time_partition
from flowlantern.streaming.job import StreamJob, checkpointed_writer, maintain_table
from flowlantern.streaming.repeats import deduplicate_stream


def upsert_points(points: DataFrame, store: MetricStore, output: str) -> StreamJob:
    """Upsert each micro-batch into ``store``, which keeps the latest point for each monitor batch."""
    writer = checkpointed_writer(points, output).foreachBatch(
        lambda batch, _: store.merge_latest(batch)
    )
    return StreamJob([writer], lambda: store.read(points.sparkSession))


def maintain_dashboard(
    points: DataFrame, output: str, horizon: str | None = None
) -> StreamJob:
    """Maintain the full history of aggregates for all dashboard panels in ``buckets``."""
    buckets = aggregate_points_by_bucket(deduplicate_stream(points, POINT_KEY, horizon))
    return maintain_table(
        buckets,
        output,
        "buckets",
        ["bucket_start"],
        time_partition("bucket_start", DAY),
    )


def follow_attack_share(
    points: DataFrame, output: str, horizon: str | None = None
) -> StreamJob:
    """Maintain each monitor's share of attack flows per sliding window in ``windows``."""
    counts = deduplicate_stream(
        points.select(*POINT_KEY, "total_flows", "attack_count"), POINT_KEY, horizon
    )
    keys = ["source_tag", "window_start"]
    return maintain_table(
        attack_share(counts),
        output,
        "windows",
        keys,
        time_partition("window_start", HOUR),
    )
