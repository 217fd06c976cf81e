"""Streaming monitor that classifies live flows, archives them, stores traffic metrics and raises alerts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowlantern.catalog import CATALOG, RATES, Catalog
from flowlantern.concurrency import side_by_side
from flowlantern.functions.buckets import DAY, bucket_number, start_of_bucket
from flowlantern.functions.features import IS_INFINITE, any_feature
from flowlantern.models.classifier import Classifier
from flowlantern.operators.alerts import encode_alerts, get_latest_alerts, mark_alerted
from flowlantern.operators.metrics import (
    finalize_metrics,
    flow_total_aggregates,
    rollup_total_aggregates,
)
from flowlantern.schema import FLAG_METRICS, METRIC_POINT_TYPES
from flowlantern.sources import files
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.stores import MICRO_BATCH, KeyedTable, time_partition
from flowlantern.sources.topics import Topic
from flowlantern.streaming.flows import score_messages
from flowlantern.streaming.job import StreamJob, open_batch_log, checkpointed_writer

log = logging.getLogger(__name__)

# Default tag that identifies a monitor in metric points and alerts.
SOURCE_TAG = "spark_streaming"
INTERVAL_SECONDS = 10
THROUGHPUT_SCHEMA = (
    "batch_id bigint, input_rows bigint, seconds double, rows_per_second double"
)

# Schema of a metric point's running totals, including the id of the micro-batch that last updated them.
_TOTALS_TYPES = {
    **METRIC_POINT_TYPES,
    **dict.fromkeys(FLAG_METRICS, "double"),
    MICRO_BATCH: "bigint",
}


def compute_interval_totals(
    scored_flows: DataFrame,
    source_tag: str = SOURCE_TAG,
    seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Aggregate totals into one metric point per arrival-time interval, using the interval number as ``batch_id``."""
    return (
        scored_flows.groupBy(bucket_number("arrived_at", seconds).alias("batch_id"))
        .agg(*flow_total_aggregates())
        .withColumns(
            {
                "source_tag": lit(source_tag),
                "point_time": start_of_bucket(col("batch_id"), seconds),
            }
        )
    )


@dataclass(frozen=True)
class Monitor:
    """Configuration and outputs of a single monitor.

    ``output`` holds the ``archive``, the running ``totals``, the ``throughput`` log and the checkpoint.
    A write failure there stops the job. An outage of the metric store or alert topic must not: the error
    is logged, and the sink is backfilled as soon as it accepts writes again.

    One metric point is emitted per ``interval_seconds`` of arrival time and revised as more of the interval is read.
    If None, one point is emitted per micro-batch instead, which lowers latency but makes results timing-dependent.

    Every message is scored on whatever can be parsed, then archived. If ``count_corrupt`` is False, corrupt messages
    are excluded from metric points and so raise no alerts. ``count_infinite`` does the same for flows with an
    infinite rate, since a single such flow makes a point's mean infinite.
    """

    model: Classifier
    output: str
    metric_store: MetricStore
    alert_topic: Topic
    catalog: Catalog = CATALOG
    source_tag: str = SOURCE_TAG
    interval_seconds: int | None = INTERVAL_SECONDS
    keep_scaled: bool = False
    count_corrupt: bool = True
    count_infinite: bool = True

    def watch(self, messages: DataFrame) -> StreamJob:
        """Build the job that monitors a stream of flow messages. The job's result is the archive."""
        spark = messages.sparkSession
        scored_flows = score_messages(
            messages, self.model, self.catalog, self.keep_scaled
        )
        archive = open_batch_log(scored_flows, self.output, "archive")

        def process_batch(batch: DataFrame, micro_batch_id: int) -> None:
            start_time = time.perf_counter()
            archive.append(batch, micro_batch_id)
            # Reading a dozen columns back from the archive is cheaper than caching the whole batch.
            archived = archive.read_batch(spark, micro_batch_id)
            row_count = archived.count()
            if row_count:
                updated_partitions = self._totals.merge(
                    self._totals_of(archived, micro_batch_id),
                    _merge_totals_idempotently,
                )
                side_by_side(
                    spark,
                    *(
                        partial(
                            self._send, spark, sink, micro_batch_id, updated_partitions
                        )
                        for sink in self._sinks
                    ),
                )
            self._record_throughput(
                spark, micro_batch_id, row_count, time.perf_counter() - start_time
            )

        writer = checkpointed_writer(scored_flows, self.output).foreachBatch(
            process_batch
        )
        return StreamJob(
            [writer],
            lambda: archive.read(spark),
            before_start=lambda: self.catch_up(spark),
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Backfill each sink with the points it missed during an outage. Runs every time the monitor starts."""
        for sink in self._sinks:
            first_missed_id = files.read_json(spark, self._arrears(sink))
            if first_missed_id is not None:
                self._totals.recover(spark)
                self._send(spark, sink, first_missed_id)

    def points(self, spark: SparkSession) -> DataFrame:
        """Return this monitor's stored metric points with an ``alerted`` flag."""
        points = self.metric_store.read(spark).filter(
            col("source_tag") == self.source_tag
        )
        return mark_alerted(points, self.alert_topic.read(spark))

    def throughput(self, spark: SparkSession) -> DataFrame:
        """Return the row count, duration and rows per second of every micro-batch processed so far."""
        files.make_folder(spark, f"{self.output}/throughput")
        return spark.read.schema(THROUGHPUT_SCHEMA).json(f"{self.output}/throughput")

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(
            f"{self.output}/totals",
            _TOTALS_TYPES,
            ["batch_id"],
            time_partition("point_time", DAY),
        )

    @property
    def _sinks(self) -> dict[str, Callable[[DataFrame], None]]:
        return {
            "metric_store": self.metric_store.write,
            "alert_topic": lambda points: self.alert_topic.publish(
                encode_alerts(points)
            ),
        }

    def _arrears(self, sink: str) -> str:
        """Return the path of the state file that records the first micro-batch a sink missed, if any."""
        return f"{self.output}/arrears/{sink}.json"

    def _totals_of(self, flows: DataFrame, micro_batch_id: int) -> DataFrame:
        """Compute a micro-batch's partial totals for the metric points it creates or updates."""
        micro_batch_col = lit(micro_batch_id).cast("long")
        eligible_flows = (
            flows if self.count_corrupt else flows.filter(~col("is_corrupt"))
        )
        eligible_flows = (
            eligible_flows
            if self.count_infinite
            else eligible_flows.filter(~any_feature(IS_INFINITE, RATES))
        )
        if self.interval_seconds is None:
            keys = lit(self.source_tag).alias("source_tag"), micro_batch_col.alias(
                "batch_id"
            )
            totals = eligible_flows.groupBy(*keys).agg(
                F.max("arrived_at").alias("point_time"), *flow_total_aggregates()
            )
        else:
            totals = compute_interval_totals(
                eligible_flows, self.source_tag, self.interval_seconds
            )
        return totals.withColumn(MICRO_BATCH, micro_batch_col)

    def _send(
        self,
        spark: SparkSession,
        sink: str,
        micro_batch_id: int,
        updated_partitions: list[int] | None = None,
    ) -> None:
        """Try to write the points updated by this micro-batch to a sink, along with any backlog from failed writes."""
        first_missed_id = files.read_json(spark, self._arrears(sink))
        start_id, partitions = (
            (micro_batch_id, updated_partitions)
            if first_missed_id is None
            else (first_missed_id, None)
        )
        points = finalize_metrics(
            self._totals.read(spark, partitions).filter(col(MICRO_BATCH) >= start_id)
        )
        try:
            self._sinks[sink](points)
        except Exception as error:
            if first_missed_id is None:
                files.write_json(spark, self._arrears(sink), start_id)
            summary = " ".join(str(error).splitlines()[:2])
            log.error(
                "Micro-batch %d could not be written to the %s: %s",
                micro_batch_id,
                sink,
                summary,
            )
            log.debug("The failure in full:", exc_info=True)
        else:
            if first_missed_id is not None:
                files.write_json(spark, self._arrears(sink), None)
                log.info("The %s has caught up from micro-batch %d", sink, start_id)

    def _record_throughput(
        self, spark: SparkSession, micro_batch_id: int, row_count: int, seconds: float
    ) -> None:
        rate = row_count / seconds if seconds else 0.0
        log.info(
            "Micro-batch %d: %d flows in %.2f s (%.0f per second)",
            micro_batch_id,
            row_count,
            seconds,
            rate,
        )
        record = {
            "batch_id": micro_batch_id,
            "input_rows": row_count,
            "seconds": seconds,
            "rows_per_second": rate,
        }
        files.write_json(
            spark, f"{self.output}/throughput/{micro_batch_id}.json", record
        )


def _merge_totals_idempotently(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Add a micro-batch's totals to the running totals, skipping any already applied by an earlier attempt."""
    if stored is None:
        return fresh
    return (
        stored.unionByName(fresh.join(stored, ["batch_id", MICRO_BATCH], "anti"))
        .groupBy("source_tag", "batch_id", "point_time")
        .agg(*rollup_total_aggregates(), F.max(MICRO_BATCH).alias(MICRO_BATCH))
    )


def raise_alerts(
    scored_flows: DataFrame,
    alert_topic: Topic,
    output: str,
    source_tag: str = SOURCE_TAG,
) -> StreamJob:
    """Build an alert-only job that publishes every update to an interval under attack, without storing flows.

    The job's result is the latest alert for each interval.
    """
    points = finalize_metrics(compute_interval_totals(scored_flows, source_tag))
    writer = checkpointed_writer(points, output).outputMode("update")
    return StreamJob(
        [
            writer.foreachBatch(
                lambda updates, _: alert_topic.publish(encode_alerts(updates))
            )
        ],
        lambda: get_latest_alerts(alert_topic.read(scored_flows.sparkSession)),
    )
