"""Tests that physical plans scale: scans are pruned, aggregation happens early, and expensive operators run once."""

from __future__ import annotations

import re

import pytest

from flowlantern.jobs import cleaning
from flowlantern.plans import named_queries


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain_query(name: str) -> str:
        named_queries()[name](spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def steps(plan: str) -> list[str]:
    """Return the physical plan's operator names, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["score_flows", "sample_flows", "stratified_split", "union_raw_captures"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in steps(plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "hourly_attack_report",
        "compare_saved_models",
        "detection_by_label",
        "accuracy_by_tree_count",
    ],
)
def test_flows_are_scanned_and_scored_once_and_aggregated_before_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert (operators.count("Scan"), operators.count("ArrowEvalPython")) == (1, 1)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize("name", ["drop_duplicate_flows", "rollup_metric_points"])
def test_rows_are_partially_deduplicated_before_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_cleaning_shuffles_raw_text_once_without_staging_it(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "a.csv").write_text("Idle Max,Label\n1,DoS\n")
    monkeypatch.setattr(
        cleaning, "replace_partitions", lambda df, *_: df.explain("formatted")
    )
    cleaning.clean_folder(
        spark, str(tmp_path), cleaning.CleanStore(str(tmp_path / "clean"))
    )
    operator_columns = re.findall(
        r"^\(\d+\) (Exchange|Scan parquet).*\n(.*)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert [
        operator
        for operator, columns in operator_columns
        if re.search("line_text|features|idle_max", columns)
    ] == ["Exchange"]


def test_panel_prunes_columns_and_pushes_down_time_filter(plan_of):
    plan = plan_of("panel_flow_duration")
    assert (
        "ReadSchema: struct<source_tag:string,point_time:timestamp,flow_duration:double>"
        in plan
    )
    assert "GreaterThanOrEqual(point_time" in plan


def test_random_split_prunes_feature_columns(plan_of):
    assert "ReadSchema: struct<flow_id:bigint,label:string>" in plan_of("random_split")


def test_payloads_are_parsed_in_single_operator(plan_of):
    assert (
        sum(
            "from_json" in line
            for line in plan_of("serving_feature_shift").splitlines()
        )
        == 1
    )
