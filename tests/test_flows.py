"""Tests for invalid values, deduplication, scaling, traffic metrics and time series, using small hand-checkable datasets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, timestamp_micros, unix_seconds

from flowlantern.functions.buckets import HOUR, MICROS, bucket_start
from flowlantern.operators import scaling, timeseries
from flowlantern.operators.duplicates import drop_duplicates
from flowlantern.operators.metrics import compute_flow_metrics
from flowlantern.operators.preparation import (
    MissingValuePolicy,
    apply_policy,
    nullify_non_finite,
    prepare_training_data,
)
from flowlantern.schema import MissingColumnsError
from flowlantern.workspace import create_small_dataframe
from tests.building import INF, NAN, at, make_flow, flows, make_point, points
from tests.comparing import assert_same_rows, collect_rows
from tests.settings import spark_settings


@pytest.fixture
def spoiled(spark):
    """Return flows where IDs 1 to 3 have an invalid rate, 4 to 6 have an invalid non-rate feature, and 7 has a null label."""
    invalid_values = [
        {feature: value}
        for feature in ("flow_bytes_s", "idle_max")
        for value in (None, NAN, -INF)
    ]
    return flows(
        spark,
        *(
            make_flow(flow_id, **overrides)
            for flow_id, overrides in enumerate([{}, *invalid_values, {"label": None}])
        ),
    )


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (MissingValuePolicy.CLEANING, [0]),
        (MissingValuePolicy.TRAINING, [0, 2, 4, 5, 6, 7]),
        (MissingValuePolicy.SERVING, list(range(8))),
    ],
)
def test_missing_value_policy_drops_and_fills_expected_rows(spoiled, policy, kept):
    filled_values = [
        (1, 1),
        (0, 1),
        (0, 1),
        (-INF, 1),
        (1, 0),
        (1, 0),
        (1, -INF),
        (1, 1),
    ]
    result_df = apply_policy(spoiled, policy).select(
        "flow_id", "flow_bytes_s", "idle_max"
    )
    assert sorted(collect_rows(result_df)) == [
        (flow_id, *filled_values[flow_id]) for flow_id in kept
    ]


def test_training_data_is_finite_and_treats_null_label_as_attack(spoiled):
    expected = [(0, 0.0), (2, 0.0), (4, 0.0), (5, 0.0), (7, 1.0)]
    assert_same_rows(
        prepare_training_data(spoiled).select("flow_id", "target"), expected
    )


def test_prepare_training_data_fails_fast_on_missing_feature(spoiled):
    with pytest.raises(MissingColumnsError, match="idle_min"):
        prepare_training_data(spoiled.drop("idle_min"))


def test_nullifies_non_finite_values(spoiled):
    assert collect_rows(
        nullify_non_finite(spoiled).filter("idle_max IS NULL").select("flow_id")
    ) == [(4,), (5,), (6,)]


def test_deduplication_keeps_first_row_without_normalizing_signed_zero_or_nan(spark):
    values = [-0.0, 0.0, None, NAN]
    rows = [
        make_flow(flow_id, idle_max=value) for flow_id, value in enumerate(values)
    ] + [make_flow(9, idle_max=NAN, label=None)]
    deduplicated_df = drop_duplicates(flows(spark, *rows)).select("flow_id", "idle_max")
    assert repr(sorted(collect_rows(deduplicated_df))) == repr(
        [(0, -0.0), (2, None), (9, NAN)]
    )


def test_scalers_differ_in_centering_divisor_and_constant_feature_handling(spark):
    column_types = {"x": "double", "constant": "double"}
    train_df = create_small_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1), (5.0, 0.1)], column_types
    )
    test_df = create_small_dataframe(spark, [(7.0, 2.1)], column_types)
    assert_same_rows(
        test_df.select(
            scaling.fit_unit_deviation(train_df, list(column_types)).scaled_features()
        ),
        [([3.5, 0.0],)],
    )
    z_scores = scaling.fit_z_scores(train_df, list(column_types)).scaled_features()
    assert_same_rows(test_df.select(z_scores), [([4 / (8 / 3) ** 0.5, 2.0],)])


def test_metrics_truncate_flag_sums_and_propagate_infinities(spark):
    flows_df = flows(
        spark,
        make_flow(
            0,
            syn_flag_count=-3.9,
            ack_flag_count=INF,
            rst_flag_count=1e19,
            flow_bytes_s=INF,
            flow_packets_s=INF,
        ),
        make_flow(
            1,
            fin_flag_count=None,
            flow_packets_s=-INF,
            flow_duration=NAN,
            fwd_packet_length_max=NAN,
        ),
    )
    metrics_df = compute_flow_metrics(flows_df.withColumn("prediction", col("flow_id")))
    assert_same_rows(
        metrics_df, [(2, 1, 1, -2, None, None, 1, 2, NAN, INF, 1.0, 1.0, 0.5)]
    )


def test_buckets_ignore_session_time_zone_and_round_down_before_epoch(spark):
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        bucket_starts_df = spark.range(-1, 1).select(
            unix_seconds(bucket_start(timestamp_micros("id"), HOUR))
        )
        assert collect_rows(bucket_starts_df) == [(-HOUR,), (0,)]


def test_panel_uses_latest_counts_and_unweighted_means_and_keeps_empty_buckets(spark):
    early_point = make_point(1, 5, total_flows=9, flow_bytes_s=20.0)
    rows = [
        make_point(0, 4.999, total_flows=99),
        early_point,
        early_point,
        make_point(2, 6, flow_bytes_s=10.0),
        make_point(4, 26),
    ]
    rows += [
        make_point(3, 25, tag, total_flows=count, flow_bytes_s=None)
        for tag, count in (("a", 4), ("b", 7))
    ]
    panel = timeseries.Panel(("total_flows", "flow_bytes_s"), lookback_seconds=20)
    series_df = timeseries.build_panel_series(
        points(spark, *rows), panel, as_of=int(at(25).timestamp()) * MICROS
    )
    assert collect_rows(series_df) == [
        (at(0), 1, 15.0),
        (at(10), None, None),
        (at(20), 7, None),
    ]
    assert collect_rows(timeseries.get_latest_values(series_df)) == [
        ("total_flows", at(20), 7),
        ("flow_bytes_s", at(0), 15.0),
    ]


def test_hourly_totals_deduplicate_batches_and_weight_means_by_flow_count(spark):
    replayed_batch = [
        make_point(1, 0, total_flows=50),
        make_point(1, 1, flow_bytes_s=10.0),
    ]
    rows = [*replayed_batch, make_point(1, 2, "b", total_flows=9, flow_bytes_s=20.0)]
    totals_df = timeseries.compute_hourly_totals(points(spark, *rows)).select(
        "source_tag", "total_flows", "flow_bytes_s"
    )
    assert_same_rows(totals_df, [("a", 1, 10.0), ("b", 9, 20.0), (None, 10, 19.0)])


def test_reporting_gap_requires_six_empty_buckets_and_can_span_years(spark):
    three_years = 3 * 365 * 86_400
    rows = [
        make_point(0, seconds)
        for seconds in (9, 60, 130, three_years, three_years + 70)
    ] + [make_point(0, 100, "b")]
    expected = [
        ("a", at(70), at(130), 6),
        ("a", at(140), at(three_years), three_years // 10 - 14),
    ]
    assert_same_rows(
        timeseries.find_reporting_gaps(points(spark, *rows)),
        [*expected, ("a", at(three_years + 10), at(three_years + 70), 6)],
    )
