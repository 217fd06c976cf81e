"""Tests that streaming job results are independent of row order, batch boundaries and restarts."""

from __future__ import annotations

import random
import shutil
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from flowlantern.operators.cleaning import clean_flows
from flowlantern.operators.throttling import passed_alerts
from flowlantern.plans import alerts_sql, dashboard_sql, messages_sql
from flowlantern.plans.shared_sql import CAPTURE_CTES
from flowlantern.schema import ALERT_MESSAGE_TYPES, FLOW_MESSAGE_TYPES
from flowlantern.sources.metric_store import MetricStore
from flowlantern.sources.tables import Tables
from flowlantern.sources.topics import FolderTopic
from flowlantern.streaming import alerts, flows, points
from flowlantern.streaming.captures import clean_continuously
from flowlantern.streaming.job import StreamJob
from tests import building
from tests.building import make_alert, at, make_message
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def in_deliveries(spark, odd_folder, tmp_path):
    """Run a job over a shuffled table file by file, restarting for each file and replaying the second batch."""

    def run(table: str, build_job: Callable[[DataFrame, str], StreamJob]) -> DataFrame:
        input_dir = tmp_path / f"{table}.parquet"
        output = tmp_path / "output"
        input_dir.mkdir()
        for part_file in sorted(Path(odd_folder, input_dir.name).iterdir()):
            for commit_file in output.glob("checkpoint/commits/*1*"):
                commit_file.unlink()
            shutil.copy(part_file, input_dir)
            result_df = build_job(
                Tables(spark, str(tmp_path)).stream(table), str(output)
            ).run()
        return result_df

    return run


def collect_points(stream: DataFrame, output: str) -> StreamJob:
    return points.upsert_points(stream, MetricStore(f"{output}/points"), output)


@pytest.mark.parametrize(
    ("table", "job", "sql"),
    [
        ("alert_messages", alerts.notify, alerts_sql.NOTIFY_ALERT_STREAM),
        ("alert_messages", alerts.track_incidents, alerts_sql.ATTACK_INCIDENTS),
        ("alert_messages", alerts.throttle, alerts_sql.THROTTLE_ALERT_STREAM),
        ("metric_points", collect_points, dashboard_sql.UPSERT_METRIC_POINTS),
        (
            "metric_points",
            points.maintain_dashboard,
            dashboard_sql.LIVE_DASHBOARD_BUCKETS,
        ),
        (
            "metric_points",
            points.follow_attack_share,
            dashboard_sql.SLIDING_ATTACK_SHARE,
        ),
        ("flow_messages", flows.drop_resent, messages_sql.DEDUPE_FLOW_STREAM),
    ],
    ids=[
        "notify",
        "incidents",
        "throttle",
        "collect",
        "dashboard",
        "attack_share",
        "resent",
    ],
)
def test_job_matches_sql_despite_late_rows_restarts_and_replays(
    in_deliveries, odd_folder, table, job, sql
):
    assert_matches_sql(in_deliveries(table, job), sql, odd_folder)


def test_late_messages_update_their_window_or_are_quarantined(
    spark, in_deliveries, odd_folder, tmp_path
):
    model = Tables(spark, odd_folder).forest()
    metrics_df = in_deliveries(
        "flow_messages",
        lambda stream, output: flows.aggregate_metrics_by_event_time(
            stream, model, output
        ),
    )
    assert_matches_sql(metrics_df, messages_sql.EVENT_TIME_FLOW_METRICS, odd_folder)
    quarantined_sql = "FROM flow_messages WHERE sent_at IS NULL OR arrived_at > sent_at + INTERVAL 10 MINUTE"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/set_aside/messages")),
        run_sql(quarantined_sql, odd_folder),
    )


def test_incremental_capture_cleaning_matches_batch_cleaning(
    spark, in_deliveries, odd_folder, tmp_path
):
    captures = Tables(spark, odd_folder).captures
    cleaned_df = in_deliveries(
        "capture_lines",
        lambda lines_df, output: clean_continuously(
            lines_df, lambda: captures.files, output
        ),
    )
    sql = f"WITH {CAPTURE_CTES} SELECT line_id, label FROM kept"
    for flows_df in (cleaned_df, spark.read.parquet(str(tmp_path / "output/flows"))):
        assert_matches_sql(flows_df.select("line_id", "label"), sql, odd_folder)


def test_no_lines_are_lost_when_capture_headers_arrive_during_or_after_run(
    spark, tmp_path
):
    captures = building.captures(
        spark, {name: ["Idle Max", "1", "2", "1.0"] for name in "abc"}
    )
    topic = FolderTopic(str(tmp_path / "lines"), dict(captures.lines.dtypes))
    known_capture_ids = [1]

    def build_job() -> StreamJob:
        lines_df = topic.subscribe(spark)
        output = str(tmp_path / "output")
        return clean_continuously(
            lines_df,
            lambda: captures.files.filter(
                captures.files.capture_id.isin(known_capture_ids)
            ),
            output,
        )

    (query,) = build_job().start("0 seconds")
    try:
        topic.publish(captures.lines.filter("line_id % 100 < 3"))
        query.processAllAvailable()
        known_capture_ids.append(2)
        topic.publish(captures.lines.filter("line_id % 100 = 3"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        build_job().result().select("line_id"), [(101,), (102,), (201,), (202,)]
    )
    known_capture_ids.append(3)
    assert_same_rows(
        build_job().run().select("line_id"), clean_flows(captures).select("line_id")
    )


def test_superseded_message_is_deleted_from_store(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "flows"), FLOW_MESSAGE_TYPES)
    for batch in ([(1, 9, 7), (2, 1, 8), (7, 0, None)], [(3, 5, 7), (4, 2, 8)]):
        topic.publish(
            building.messages(
                spark,
                *(
                    make_message(message_id, time, "{}", flow_id=flow_id)
                    for message_id, time, flow_id in batch
                ),
            )
        )
        flows.drop_resent(topic.subscribe(spark), str(tmp_path / "output")).run()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/kept")).select("message_id"),
        [(2,), (3,), (7,)],
    )


@pytest.fixture
def after_each(spark, tmp_path):
    """Run an alert job after publishing each batch of alerts and return the final result."""
    topic = FolderTopic(str(tmp_path / "alerts"), ALERT_MESSAGE_TYPES)

    def run(
        build_job: Callable[..., StreamJob], *batches: list[dict], **options
    ) -> DataFrame:
        for batch in batches:
            topic.publish(building.alerts(spark, *batch))
            result_df = build_job(
                topic.subscribe(spark), str(tmp_path / "output"), **options
            ).run()
        return result_df

    return run


def test_late_alert_merges_two_incidents(after_each):
    incidents_df = after_each(
        alerts.track_incidents,
        [make_alert(1, 0), make_alert(2, 120), make_alert(3, 180.000001)],
        [make_alert(4, 60)],
    )
    assert_same_rows(
        incidents_df.select("started_at", "alerts"), [(at(0), 3), (at(180.000001), 1)]
    )


def test_cooldown_carries_over_from_previous_hour_into_recomputed_hour(after_each):
    passed_df = after_each(
        alerts.throttle,
        [make_alert(1, 3_590), make_alert(2, 3_620), make_alert(3, 3_700)],
        [make_alert(4, 3_670)],
    )
    assert_same_rows(
        passed_df.select("alert_id", "suppressed_alerts"), [(1, 1), (4, 1)]
    )


def test_late_alert_recomputes_throttling_only_for_its_monitor(after_each, monkeypatch):
    alert_ids_per_call = []

    def passed_alerts_spy(df: DataFrame, *args) -> DataFrame:
        alert_ids_per_call.append(
            sorted(alert_id for (alert_id,) in df.select("alert_id").collect())
        )
        return passed_alerts(df, *args)

    monkeypatch.setattr(alerts, "passed_alerts", passed_alerts_spy)
    passed_df = after_each(
        alerts.throttle,
        [make_alert(1, 0), make_alert(2, 500), make_alert(3, 500, "b")],
        [make_alert(4, 490)],
    )
    assert alert_ids_per_call == [[1, 2, 3], [2, 4]]
    assert_same_rows(
        passed_df.select("alert_id", "suppressed_alerts"), [(1, 0), (3, 0), (4, 1)]
    )


def test_deduplication_horizon_does_not_drop_unseen_late_alerts(after_each):
    batches = [make_alert(1, 0), make_alert(2, 7_200)], [
        make_alert(2, 7_200),
        make_alert(3, 1),
        make_alert(4, 7_000),
    ]
    history_df = after_each(alerts.keep_history, *batches, horizon="1 hour")
    assert_same_rows(history_df.select("alert_id"), [(1,), (2,), (3,), (4,)])


@pytest.mark.parametrize("horizon", [None, "1 hour"])
def test_notify_deduplicates_alert_resent_after_restart(after_each, horizon):
    assert (
        after_each(
            alerts.notify, [make_alert(1, 0)], [make_alert(1, 30)], horizon=horizon
        ).count()
        == 1
    )


def test_throttling_matches_reference_loop_when_monitor_exceeds_task_limit(spark):
    rng = random.Random(3)
    rows = [
        make_alert(
            alert_id, rng.randrange(0, 900, 5), rng.choice([None, None, None, "a"])
        )
        for alert_id in range(120)
    ]
    suppressed_counts, last_passed_by_source = {}, {}
    for row in sorted(rows, key=lambda row: (row["arrived_at"], row["alert_id"])):
        previous = last_passed_by_source.get(row["source_tag"])
        if (
            previous
            and (row["arrived_at"] - previous["arrived_at"]).total_seconds() < 60
        ):
            suppressed_counts[previous["alert_id"]] += 1
        else:
            (
                suppressed_counts[row["alert_id"]],
                last_passed_by_source[row["source_tag"]],
            ) = (0, row)
    assert_same_rows(
        passed_alerts(building.alerts(spark, *rows), task_limit=50),
        suppressed_counts.items(),
    )
