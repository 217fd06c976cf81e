"""Tests for how the monitor handles restarts, replayed batches, outages and backlogs. All messages are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from flowlantern.catalog import CATALOG
from flowlantern.jobs.audit import audit_outputs
from flowlantern.jobs.replay import notify_and_reconcile_alerts
from flowlantern.operators.alerts import reconcile
from flowlantern.schema import (
    ALERT_MESSAGE_TYPES,
    FLOW_MESSAGE_TYPES,
    MissingColumnsError,
)
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.topics import FolderTopic
from flowlantern.streaming.monitor import Monitor
from tests.building import (
    ATTACK_PAYLOAD,
    BENIGN_PAYLOAD,
    at,
    make_message,
    messages,
    make_syn_detector,
)
from tests.comparing import assert_same_rows, collect_rows

FIRST_BATCH = [
    make_message(1, 0, BENIGN_PAYLOAD),
    make_message(2, 10, ATTACK_PAYLOAD),
    make_message(3, 25, "not JSON"),
]
SECOND_BATCH = [make_message(4, 9.999, ATTACK_PAYLOAD), make_message(5, 60, None)]
EXPECTED_POINTS = [
    (at(0), 2, 1, True),
    (at(10), 1, 1, True),
    (at(20), 1, 0, False),
    (at(60), 1, 0, False),
]


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "flows"), FLOW_MESSAGE_TYPES)


@pytest.fixture
def monitor(spark, tmp_path) -> Monitor:
    alert_topic = FolderTopic(str(tmp_path / "alerts/topic"), ALERT_MESSAGE_TYPES)
    metric_store = MetricStore(str(tmp_path / "metrics/points"))
    return Monitor(
        make_syn_detector(spark), str(tmp_path / "run"), metric_store, alert_topic
    )


@pytest.fixture
def deliver(spark, topic):
    """Return a function that publishes messages and runs a monitor until it has consumed them."""

    def publish_and_run(monitor: Monitor, *rows):
        if rows:
            topic.publish(messages(spark, *rows))
        return monitor.watch(topic.subscribe(spark)).run()

    return publish_and_run


def get_monitor_points(spark, monitor: Monitor):
    return monitor.points(spark).select(
        "point_time", "total_flows", "attack_count", "alerted"
    )


def test_restart_updates_intervals_and_batch_replay_is_idempotent(
    spark, monitor, deliver
):
    deliver(monitor, *FIRST_BATCH)
    deliver(monitor, *SECOND_BATCH)
    for commit_file in Path(monitor.output).glob("checkpoint/commits/*1*"):
        commit_file.unlink()
    archive_df = deliver(monitor)
    assert_same_rows(get_monitor_points(spark, monitor), EXPECTED_POINTS)
    alerts_df = monitor.alert_topic.read(spark)
    assert (alerts_df.count(), alerts_df.select("alert_id").distinct().count()) == (
        3,
        2,
    )
    audit_df = audit_outputs(archive_df, monitor.metric_store.read(spark), alerts_df)
    assert_same_rows(audit_df, [(at(0), 4, 2, 4, 2, 2), (at(60), 1, 0, 1, 0, 0)])


def test_updated_and_incomplete_alerts_appear_once_in_outboxes_and_incidents(
    spark, monitor, deliver, tmp_path
):
    overflow_messages = [
        make_message(4, 30, ATTACK_PAYLOAD),
        make_message(5, 31, '{"ACK Flag Count": 1e300}'),
    ]
    deliver(monitor, make_message(1, 0, ATTACK_PAYLOAD))
    notify_and_reconcile_alerts(spark, monitor.alert_topic, str(tmp_path / "chat"))
    deliver(monitor, make_message(2, 1, ATTACK_PAYLOAD), *overflow_messages)
    deliver(
        monitor,
        make_message(3, 2, ATTACK_PAYLOAD),
        make_message(6, 99, ATTACK_PAYLOAD),
        make_message(7, 160, ATTACK_PAYLOAD),
    )
    notifications_df = notify_and_reconcile_alerts(
        spark, monitor.alert_topic, str(tmp_path / "chat")
    )
    expected = [
        (at(0), 3, "chat", at(0), 5),
        (at(30), 1, "incomplete", at(0), 5),
        (at(90), 1, "chat", at(0), 5),
        (at(160), 1, "chat", at(160), 1),
    ]
    actual_df = notifications_df.select(
        "point_time", "attack_count", "outbox", "incident_start", "incident_attacks"
    )
    assert_same_rows(actual_df, expected)
    statuses_df = reconcile(
        monitor.metric_store.read(spark), monitor.alert_topic.read(spark)
    ).select("status")
    assert collect_rows(statuses_df) == [("matched",)] * 4


def test_unavailable_metric_store_does_not_block_alerts_and_is_backfilled_on_restart(
    spark, monitor, deliver, tmp_path, caplog
):
    (tmp_path / "metrics").touch()
    assert deliver(monitor, *FIRST_BATCH, *SECOND_BATCH).count() == 5
    assert "could not be written to the metric_store" in caplog.text
    assert monitor.alert_topic.read(spark).count() == 2
    (tmp_path / "metrics").unlink()
    deliver(monitor)
    assert_same_rows(get_monitor_points(spark, monitor), EXPECTED_POINTS)
    assert monitor.alert_topic.read(spark).count() == 2


def test_running_monitor_retries_failed_alerts_in_next_batch(
    spark, monitor, topic, tmp_path
):
    (tmp_path / "alerts").touch()
    topic.publish(messages(spark, *FIRST_BATCH))
    (query,) = monitor.watch(topic.subscribe(spark)).start("100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "alerts").unlink()
        topic.publish(messages(spark, *SECOND_BATCH).coalesce(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(get_monitor_points(spark, monitor), EXPECTED_POINTS)


def test_stopping_mid_write_does_not_lose_points(spark, monitor, topic, deliver):
    write_started = Event()

    class HangingStore(MetricStore):
        def write(self, points):
            write_started.set()
            while any(active_query.isActive for active_query in spark.streams.active):
                points.count()
            raise InterruptedError

    topic.publish(messages(spark, *FIRST_BATCH, *SECOND_BATCH))
    hanging_monitor = replace(
        monitor, metric_store=HangingStore(monitor.metric_store.path)
    )
    (query,) = hanging_monitor.watch(topic.subscribe(spark)).start()
    assert write_started.wait(60)
    query.stop()
    assert deliver(monitor).count() == 5
    assert_same_rows(get_monitor_points(spark, monitor), EXPECTED_POINTS)


def test_archive_write_failure_stops_job(spark, monitor, topic):
    topic.publish(messages(spark, *FIRST_BATCH))
    job = monitor.watch(topic.subscribe(spark))
    Path(monitor.output).mkdir()
    Path(monitor.output, "archive").touch()
    with pytest.raises(StreamingQueryException):
        job.run()
    assert monitor.points(spark).collect() == []


def test_monitor_rejects_existing_archive_without_checkpoint(spark, monitor, topic):
    Path(monitor.output, "archive").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        monitor.watch(topic.subscribe(spark))


def test_monitor_rejects_catalog_missing_model_features(spark, monitor, topic):
    with pytest.raises(MissingColumnsError, match="flow_duration"):
        replace(monitor, catalog=CATALOG[1:]).watch(topic.subscribe(spark))


def test_backlog_is_skipped_only_on_first_start(spark, monitor, topic):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        topic.publish(messages(spark, *batch))
        archive_df = monitor.watch(
            topic.subscribe_from_latest(spark, monitor.output)
        ).run()
    assert_same_rows(archive_df.select("message_id"), [(4,), (5,)])


def test_infinite_rates_can_be_excluded_from_means(spark, monitor, deliver):
    rate_messages = [
        make_message(1, 0, '{"Flow Bytes/s": Infinity}'),
        make_message(2, 1, '{"Flow Bytes/s": 4}'),
    ]
    assert deliver(replace(monitor, count_infinite=False), *rate_messages).count() == 2
    assert collect_rows(
        monitor.points(spark).select("total_flows", "flow_bytes_s")
    ) == [(1, 4.0)]


def test_per_batch_points_skip_empty_batches_and_can_exclude_corrupt_messages(
    spark, monitor, topic, deliver
):
    monitor = replace(monitor, interval_seconds=None, count_corrupt=False)
    topic.publish(messages(spark))
    deliver(monitor)
    archive_df = deliver(monitor, *FIRST_BATCH)
    assert collect_rows(
        archive_df.filter("is_corrupt").select(
            "message_id", "prediction", "benign_probability"
        )
    ) == [(3, 0, 1)]
    assert collect_rows(get_monitor_points(spark, monitor)) == [(at(10), 2, 1, True)]
    empty_batch, data_batch = sorted(monitor.throughput(spark).collect())
    assert (
        empty_batch.input_rows,
        data_batch.input_rows,
        data_batch.rows_per_second,
    ) == (0, 3, pytest.approx(3 / data_batch.seconds))
