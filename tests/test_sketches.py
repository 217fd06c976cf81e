"""Tests that approximate queries stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from flowlantern.catalog import FEATURES, RATES
from flowlantern.functions.vectors import to_matrix
from flowlantern.operators import quantiles
from flowlantern.plans.features import feature_bin_edges
from flowlantern.plans.features_sql import STAGE_TRAINING_TABLE
from flowlantern.plans.flows import approx_distinct_flows
from flowlantern.plans.flows_sql import DUPLICATE_FLOW_COUNTS
from flowlantern.plans.messages import stream_rate_percentiles
from flowlantern.plans.shared_sql import DECODED_MESSAGES_CTE, bucket
from tests.comparing import collect_rows, run_sql


def assert_near_quantile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (
        np.mean(values < estimate) <= quantile + rank_error
        and np.mean(values <= estimate) >= quantile - rank_error
    )


def test_bin_edges_are_within_error_bounds_for_every_feature(spark, odd_folder):
    feature_matrix = to_matrix(run_sql(STAGE_TRAINING_TABLE, odd_folder)["features"])
    edges = sorted(collect_rows(feature_bin_edges(spark, odd_folder)))
    assert [edge[:2] for edge in edges] == [
        (feature, edge_no) for feature in sorted(FEATURES) for edge_no in range(1, 32)
    ]
    for feature, edge_no, value in edges:
        assert_near_quantile(
            value, feature_matrix[:, FEATURES.index(feature)], edge_no / 32, 0.002
        )


def test_bin_edges_are_within_error_bounds_when_input_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "_SKETCHES_PER_MERGE", 4)
    ascending_df = spark.range(0, 2_000_000, 1, 16).selectExpr("id / 2e6 AS share")
    edges = sorted(collect_rows(quantiles.compute_bin_edges(ascending_df, ["share"])))
    assert [value for *_, value in edges] == pytest.approx(
        [edge_no / 32 for edge_no in range(1, 32)], abs=0.002
    )


def test_approx_distinct_counts_are_within_error_bounds(spark, odd_folder):
    counts = collect_rows(run_sql(DUPLICATE_FLOW_COUNTS, odd_folder))
    exact_counts = {name: (total, distinct) for name, total, distinct, *_ in counts}
    exact_counts[None] = (
        sum(row[1] for row in counts),
        sum(row[2] - row[4] for row in counts),
    )
    estimates = approx_distinct_flows(spark, odd_folder).collect()
    assert len(estimates) == len(exact_counts)
    for name, total, estimate in estimates:
        assert estimate <= total == exact_counts[name][0]
        assert estimate == pytest.approx(exact_counts[name][1], rel=0.03, abs=1)


def test_rate_percentiles_are_within_error_bounds(spark, odd_folder):
    sql = f"""
        WITH {DECODED_MESSAGES_CTE}, rates AS (SELECT {bucket("arrived_at", 60)} AS minute, {", ".join(RATES)} FROM decoded)
        SELECT minute, name, list(value) FROM (UNPIVOT rates ON {", ".join(RATES)}) WHERE isfinite(value) GROUP BY ALL
    """
    exact_values = {
        (minute, metric): np.array(values)
        for minute, metric, values in collect_rows(run_sql(sql, odd_folder))
    }
    estimates = collect_rows(stream_rate_percentiles(spark, odd_folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in exact_values.items()
    }
    for minute, metric, _, *percentiles in estimates:
        for value, quantile in zip(
            percentiles, quantiles.PERCENTILES.values(), strict=True
        ):
            assert_near_quantile(value, exact_values[minute, metric], quantile, 0.005)
