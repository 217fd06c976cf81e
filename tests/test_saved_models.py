"""Tests for random forests stored as tables and for the prediction archive."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, expr

from flowlantern.catalog import FEATURES
from flowlantern.jobs.archive import archive_scored, open_archive, rescore_recent
from flowlantern.models import saved_forest
from flowlantern.models.classifier import ModelNotFoundError
from flowlantern.plans.messages import explain_attack_verdicts
from flowlantern.schema import MissingColumnsError
from flowlantern.sources.tables import load_classifier
from flowlantern.streaming.flows import score_messages
from tests.building import INF, NAN, at, make_flow, flows, make_syn_detector
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("name", ["served", "legacy"])
def test_scores_match_reference_tree_traversal(spark, tables, name):
    model_filter = col("model_name") == name
    nodes = {
        (node.tree_no, node.node_no): node
        for node in tables.read("forest_nodes").filter(model_filter).collect()
    }
    scalers = sorted(tables.read("model_scalers").filter(model_filter).collect())

    def get_leaf_probability(node, scaled_features: list[float]) -> float:
        while node.feature_index >= 0:
            node = nodes[
                node.tree_no,
                (
                    node.left_no
                    if scaled_features[node.feature_index] <= node.threshold
                    else node.right_no
                ),
            ]
        return node.attack_share

    edge_cases = [
        make_flow(0, **dict.fromkeys(FEATURES, value))
        for value in (None, NAN, INF, -INF, -0.0, 1e308)
    ]
    for row in (
        tables.forest(name)
        .score(
            tables.flows.limit(50).union(flows(spark, *edge_cases)), keep_scaled=True
        )
        .collect()
    ):
        values = [
            0.0 if row[feature] is None or math.isnan(row[feature]) else row[feature]
            for feature in FEATURES
        ]
        scaled_features = [
            (x - scaler.center) / scaler.spread if scaler.spread else 0.0
            for x, scaler in zip(values, scalers, strict=True)
        ]
        probabilities = [
            get_leaf_probability(node, scaled_features)
            for node in nodes.values()
            if node.node_no == 0
        ]
        assert (row.attack_probability, row.scaled_features) == (
            sum(probabilities) / len(probabilities),
            scaled_features,
        )


def test_value_equal_to_threshold_takes_left_branch(spark):
    flows_df = flows(
        spark,
        make_flow(1, syn_flag_count=0.5),
        make_flow(2, syn_flag_count=math.nextafter(0.5, 1)),
    )
    assert collect_rows(
        make_syn_detector(spark).score(flows_df).select("prediction")
    ) == [(0.0,), (1.0,)]


def test_scoring_fails_fast_on_missing_model_or_feature(
    spark, tables, folder, tmp_path
):
    for model_uri in (f"{folder}#unknown", f"{tmp_path}#served", str(tmp_path)):
        with pytest.raises(ModelNotFoundError):
            load_classifier(spark, model_uri)
    with pytest.raises(MissingColumnsError, match="idle_max"):
        tables.forest().score(tables.flows.drop("idle_max"))


def test_scores_are_unchanged_when_model_is_split_across_broadcasts(
    tables, monkeypatch
):
    def predict():
        model = tables.forest()
        return tables.flows.select(
            "flow_id", model.attack_probability(), model.verdicts_by_tree_count()
        )

    single_broadcast_df = predict()
    monkeypatch.setattr(saved_forest, "MAX_NODES", 100)
    assert_same_rows(predict(), single_broadcast_df)


def test_feature_contributions_match_reference_tree_traversal(spark, tables, folder):
    model_filter = col("model_name") == "served"
    nodes = {
        (node.tree_no, node.node_no): node
        for node in tables.read("forest_nodes").filter(model_filter).collect()
    }
    roots = [node for node in nodes.values() if node.node_no == 0]
    attacks_df = score_messages(
        tables.read("flow_messages"), tables.forest(), keep_scaled=True
    ).filter("prediction = 1")
    scaled_features_by_id = dict(
        collect_rows(attacks_df.select("message_id", "scaled_features"))
    )
    explanations = explain_attack_verdicts(spark, folder).collect()
    assert sorted(row.message_id for row in explanations) == sorted(
        scaled_features_by_id
    )
    for row in explanations:
        contributions = [0.0] * len(FEATURES)
        for node in roots:
            while node.feature_index >= 0:
                goes_left = (
                    scaled_features_by_id[row.message_id][node.feature_index]
                    <= node.threshold
                )
                child = nodes[
                    node.tree_no, node.left_no if goes_left else node.right_no
                ]
                contributions[node.feature_index] += (
                    child.attack_share - node.attack_share
                )
                node = child
        assert row.contributions == [
            contribution / len(roots) for contribution in contributions
        ]
        assert row.top_feature == FEATURES[contributions.index(max(contributions))]
        assert row.base_probability + sum(row.contributions) == pytest.approx(
            row.attack_probability
        )


def test_archive_distributes_null_event_times_and_upserts_across_partitions(
    spark, tmp_path
):
    null_time_df = flows(
        spark,
        *(
            make_flow(source_id << 30 | source_id << 20, event_time=None)
            for source_id in range(4)
        ),
    )
    archive = archive_scored(
        null_time_df, make_syn_detector(spark), str(tmp_path / "archive")
    )
    assert (
        len(archive.parts(spark)) == 4
        and rescore_recent(spark, archive, make_syn_detector(spark, "other")) == 0
    )
    archive_scored(
        flows(spark, make_flow(0, event_time=at(0))),
        make_syn_detector(spark),
        archive.path,
    )
    assert_same_rows(
        archive.read(spark).select("event_time"), [(at(0),), *[(None,)] * 3]
    )


@pytest.mark.parametrize(
    "left_no", ["if(node_no = 0, 9999, left_no)", "if(left_no > 0, 0, left_no)"]
)
def test_load_forest_rejects_tree_with_missing_node_or_cycle(tables, left_no):
    nodes_df = tables.read("forest_nodes").withColumn("left_no", expr(left_no))
    with pytest.raises(ValueError, match="whole trees"):
        saved_forest.load_forest(nodes_df, tables.read("model_scalers"), "served")


def test_rescoring_updates_only_last_day_and_is_idempotent(spark, tmp_path):
    event_times = [None, at(-9 * 86_400), at(-86_400), at(-86_399), at(0)]
    flows_df = flows(
        spark,
        *(
            make_flow(flow_id, event_time=event_time)
            for flow_id, event_time in enumerate(event_times)
        ),
    )
    archive_scored(flows_df, make_syn_detector(spark, "old"), str(tmp_path / "archive"))
    archive = open_archive(spark, str(tmp_path / "archive"))
    new_model = make_syn_detector(spark, "new", threshold=5.0)
    old_files = set(tmp_path.glob("archive/part=*/*.parquet"))
    rescore_recent(spark, archive, new_model)
    rescore_recent(spark, archive, new_model)
    predictions_df = archive.read(spark).select(
        "flow_id", "model_name", "prediction", "previous_prediction"
    )
    unchanged = [(flow_id, "old", 1.0, None) for flow_id in (0, 1, 2)]
    rescored = [(flow_id, "new", 0.0, 1.0) for flow_id in (3, 4)]
    assert_same_rows(predictions_df, unchanged + rescored)
    assert sum(file.exists() for file in old_files) == 2
