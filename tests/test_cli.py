"""Test the CLI end to end, from CSV ingestion to chat notifications."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from flowlantern import cli
from flowlantern.operators.sampling import random_split
from flowlantern.plans.shared_sql import CAPTURE_CTES
from flowlantern.sources.flow_files import read_flows
from tests.comparing import collect_rows, run_sql

SMALL_FOREST_ARGS = "--trees 5 --max-depth 6"


@pytest.fixture(scope="module")
def home(folder, tmp_path_factory) -> Path:
    """Create a working directory containing the four largest captures as CSV files."""
    root = tmp_path_factory.mktemp("home")
    sql = """
        SELECT file_path, header_line, list(coalesce(line_text, '') ORDER BY line_id) AS lines
        FROM capture_files JOIN capture_lines USING (capture_id) GROUP BY ALL ORDER BY len(lines) DESC LIMIT 4"""
    for path, header, lines in collect_rows(run_sql(sql, folder)):
        (root / "csv" / path).parent.mkdir(parents=True, exist_ok=True)
        (root / "csv" / path).write_text("\n".join([header, *lines]), encoding="utf-8")
    return root


@pytest.fixture(scope="module")
def run(spark, home):
    """Return a function that runs a CLI command, expanding ``~`` to ``home``."""
    return lambda command: cli.main(
        [arg.replace("~", str(home)) for arg in command.split()]
    )


@pytest.fixture(scope="module")
def flow_count(run, home, folder) -> int:
    """Clean the captures, train a model on them, and return the expected number of clean flows."""
    run("clean ~/csv ~/clean")
    run(f"train ~/clean ~/model ~/report.json {SMALL_FOREST_ARGS}")
    clean_rows = run_sql(
        f"WITH {CAPTURE_CTES} SELECT file_path FROM kept JOIN capture_files USING (capture_id)",
        folder,
    )
    return sum((home / "csv" / path).exists() for (path,) in collect_rows(clean_rows))


def test_pipeline_produces_chat_notifications_and_panels(
    spark, run, home, flow_count, capsys
):
    run("publish ~/clean ~/topic")
    run("monitor ~/topic ~/model ~/monitor --per-batch --tag lab")
    run("notify ~/monitor/alert_topic ~/notifier")
    (notification,) = spark.read.parquet(str(home / "notifier/outbox")).collect()
    assert f"*Total Flows:* {flow_count}\n" in notification.message_text
    run("compact ~/monitor/archive")
    assert f" {flow_count}|" in capsys.readouterr().out
    run("panel ~/monitor/points total_flows --latest")
    assert f" {flow_count}|" in capsys.readouterr().out
    run("export-points ~/monitor/points ~/lines")
    assert (
        f"source=lab total_flows={flow_count}i"
        in spark.read.text(str(home / "lines")).first().value
    )


def test_model_export_evaluation_and_rescoring(
    spark, run, home, folder, flow_count, capsys
):
    run("export-model ~/model ~/tables new")
    run("evaluate ~/clean ~/tables#new ~/full.json")
    report = json.loads((home / "full.json").read_text())
    assert (
        report["classification_report"]["macro avg"]["support"] == flow_count
        and report["roc_auc"] > 0.9
    )
    run(f"compare ~/clean ~/model {folder}#served")
    assert "served|" in capsys.readouterr().out
    run(f"score {folder}/labeled_flows.parquet {folder}#served ~/archive")
    run("rescore ~/archive ~/tables#new --hours 12")
    model_names_df = (
        spark.read.parquet(str(home / "archive")).select("model_name").distinct()
    )
    assert sorted(collect_rows(model_names_df)) == [("new",), ("served",)]


def test_clean_rerun_preserves_flow_ids_and_archive_can_be_rescored(
    spark, run, home, folder, flow_count
):
    def collect_splits() -> list[tuple]:
        return sorted(
            collect_rows(
                random_split(read_flows(spark, str(home / "clean"))).select(
                    "flow_id", "split"
                )
            )
        )

    original_splits = collect_splits()
    run("score ~/clean ~/model ~/twice")
    for path in (home / "csv").rglob("*.csv"):
        os.utime(path, (10**9, 10**9))
    run("clean ~/csv ~/clean")
    run("score ~/clean ~/model ~/twice")
    run(f"rescore ~/twice {folder}#served")
    assert (
        collect_splits() == original_splits and len(dict(original_splits)) == flow_count
    )
    assert collect_rows(
        spark.read.parquet(str(home / "twice")).groupBy("model_name").count()
    ) == [("served", flow_count)]


def test_profile_reads_deliveries_from_downcast_store(run, flow_count, capsys):
    run("deliver ~/csv ~/current --narrow")
    run("profile ~/current")
    assert f"NULL|{flow_count:10}|" in capsys.readouterr().out


@pytest.mark.usefixtures("flow_count")
def test_cross_validate_first_option_limits_flow_count(spark, home):
    args = cli.build_parser().parse_args(
        f"cross-validate {home}/clean --folds 2 --first 200 {SMALL_FOREST_ARGS}".split()
    )
    assert (
        sum(
            fold.benign_rows + fold.attack_rows
            for fold in args.run(spark, args).collect()
        )
        == 200
    )


@pytest.mark.usefixtures("flow_count")
def test_train_balanced_writes_all_artefacts(run, home):
    run(f"train-balanced ~/clean ~/balanced {SMALL_FOREST_ARGS}")
    assert {path.name for path in (home / "balanced").iterdir()} >= {
        "model",
        "holdout",
        "importances",
        "report.json",
    }


def test_screening_metrics_count_every_clean_flow(spark, run, home, flow_count):
    run("screen ~/csv ~/model ~/screening")
    assert (
        sum(
            row.total_flows
            for row in spark.read.parquet(str(home / "screening/metrics")).collect()
        )
        == flow_count
    )


def test_named_query_writes_all_rows(spark, run, home, small_folder):
    run(f"query panel_tcp_flags {small_folder} --output ~/panel")
    assert spark.read.parquet(str(home / "panel")).count() == 361
