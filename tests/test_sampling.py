"""Tests for sampling, train/test splits and first-N row selection."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlantern.operators import sampling
from flowlantern.plans.flows import stratified_split
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark):
    return spark.range(-3_000, 9_003).selectExpr(
        "id * 7 AS flow_id",
        "double(id % 10 = 0) AS target",
        "if(id < 1000, 'hot', string(id div 1500)) AS source_file",
    )


@settings(database=None, deadline=None)
@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_holdout_quotas_sum_to_20_percent_and_preserve_class_proportions(
    benign_count, attack_count
):
    total = benign_count + attack_count
    quotas = sampling.allocate_holdout_quotas({0.0: benign_count, 1.0: attack_count})
    assert sum(quotas.values()) == (total + 4) // 5
    assert abs(quotas[1.0] * total - sum(quotas.values()) * attack_count) * 2 <= total


def test_holdout_quota_remainder_goes_to_benign_class_on_tie():
    assert sampling.allocate_holdout_quotas({0.0: 7, 1.0: 7}) == {0.0: 2, 1.0: 1}


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(rows):
    split_rows = sampling.stratified_split(rows).collect()
    holdout_rows = [row for row in split_rows if row.split == "test"]
    assert Counter((row.target, row.class_test_rows) for row in holdout_rows) == {
        (0.0, 2161): 2161,
        (1.0, 240): 240,
    }
    total_counts = Counter(row.source_file for row in split_rows)
    holdout_counts = Counter(row.source_file for row in holdout_rows)
    assert all(
        0.15 < holdout_counts[file] / total < 0.25
        for file, total in total_counts.items()
        if total >= 1_000
    )
    assert_same_rows(sampling.stratified_split(rows.repartition(5)), split_rows)


def test_stratified_split_holds_out_20_percent_of_edge_case_flows(spark, odd_folder):
    split_rows = stratified_split(spark, odd_folder).collect()
    holdout_counts = Counter(
        (row.target, row.class_test_rows) for row in split_rows if row.split == "test"
    )
    assert holdout_counts.total() == math.ceil(len(split_rows) / 5)
    assert all(quota == count for (_, quota), count in holdout_counts.items())


def test_folds_are_balanced_when_class_has_fewer_rows_than_folds(spark):
    df = spark.range(15).selectExpr("id AS flow_id", "double(id < 3) AS target")
    fold_sizes_df = (
        sampling.assign_stratified_folds(df).groupBy("target", "fold").count()
    )
    expected_benign = [(0.0, fold, size) for fold, size in enumerate([3, 3, 2, 2, 2])]
    assert_same_rows(
        fold_sizes_df, [*expected_benign, (1.0, 0, 1), (1.0, 1, 1), (1.0, 2, 1)]
    )


def test_stratified_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.stratified_split(
            spark.range(10).selectExpr("1L AS flow_id", "0d AS target")
        )


def test_sample_and_split_assignments_are_stable_when_flows_are_added(rows):
    def sample_and_split(flows_df):
        return set(collect_rows(sampling.random_split(sampling.sample(flows_df, 50))))

    assert sample_and_split(
        rows.filter("flow_id > 0").repartition(3)
    ) < sample_and_split(rows)


def test_head_per_file_returns_lowest_ids(rows):
    ids_by_file = {}
    for flow_id, _, file in sorted(collect_rows(rows)):
        ids_by_file.setdefault(file, []).append(flow_id)
    expected = [
        (file, row_no, flow_id)
        for file in ids_by_file
        for row_no, flow_id in enumerate(ids_by_file[file][:40], start=1)
    ]
    assert_same_rows(
        sampling.head_per_file(rows, 40).select("source_file", "row_no", "flow_id"),
        expected,
    )


def test_take_shuffled_rows_returns_first_rows_in_hash_order(rows):
    flow_ids = [row.flow_id for row in rows.collect()]
    flow_ids.sort(
        key=lambda flow_id: hashlib.md5(f"shuffle:42:{flow_id}".encode()).hexdigest()
    )
    assert_same_rows(
        sampling.take_shuffled_rows(rows, 25).select("shuffle_no", "flow_id"),
        enumerate(flow_ids[:25], start=1),
    )
