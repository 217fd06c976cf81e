"""Test nearest-neighbour search and SMOTE against brute force."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from flowlantern.functions.vectors import from_matrix, to_matrix
from flowlantern.plans import features
from flowlantern.plans.features_sql import STAGE_TRAINING_TABLE
from flowlantern.plans.shared_sql import FEATURE_LIST, USABLE_FLOWS_CTE
from tests.comparing import run_sql


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def points_to_flows(spark, points: np.ndarray, targets):
    columns = {"flow_id": np.arange(len(points)), "target": np.array(targets, float)}
    return spark.createDataFrame(
        pa.table(columns | {"scaled_features": from_matrix(points)})
    )


def load_standardized_attacks(folder: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the IDs and z-scores of the usable attack flows, and the count of usable benign flows."""
    usable_flows = run_sql(STAGE_TRAINING_TABLE, folder).sort_by("flow_id")
    values = to_matrix(usable_flows["features"])
    is_attack = usable_flows["target"].to_numpy() == 1
    z_scores = (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )
    return (
        usable_flows["flow_id"].to_numpy()[is_attack],
        z_scores[is_attack],
        int((~is_attack).sum()),
    )


def make_cell_rows_and_pivots(
    row_count: int, pivot_count: int, radius: float
) -> tuple[pa.Table, pa.Table]:
    """Build the rows of one cell with search radius ``radius``, and the pivots that partition the cell."""
    rng = np.random.default_rng(5)

    def make_points(size: int, **constants: float) -> pa.Table:
        columns = {
            "id": np.arange(size),
            "vector": from_matrix(rng.normal(size=(size, 76))),
        }
        return pa.table(
            columns | {name: np.full(size, value) for name, value in constants.items()}
        )

    return make_points(
        row_count, cell=0, gap=0.0, from_pivot=0.0, radius=radius
    ), make_points(pivot_count, cell=0, extent=np.inf)


def measure_peak_memory(func, *args) -> tuple[pa.Table, int]:
    """Call ``func`` and return its result and peak NumPy and Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def awkward_points() -> np.ndarray:
    """Return heavy-tailed points plus a tight outlier cluster. A third of all points are identical."""
    rng = np.random.default_rng(1)
    heavy_tailed = rng.standard_t(2, (500, 6))
    outlier_cluster = 1e4 + 1e-4 * rng.normal(size=(100, 6))
    return rng.permutation(
        np.vstack([heavy_tailed, outlier_cluster, np.tile(heavy_tailed[0], (300, 1))])
    )


def test_smote_interpolates_between_attacks_and_nearest_neighbours(spark, folder):
    ids, z_scores, benign_count = load_standardized_attacks(folder)
    synthetic = features.smote_balance(spark, folder).toArrow().sort_by("synthetic_no")
    base_idx, neighbour_idx = (
        np.searchsorted(ids, synthetic[id_col])
        for id_col in ("base_id", "neighbour_id")
    )
    step = synthetic["step_size"].to_numpy()
    distances = pairwise_distances(z_scores)
    assert synthetic["synthetic_no"].to_pylist() == list(
        range(1, benign_count - len(ids) + 1)
    )
    assert set(synthetic["target"].to_pylist()) == {1.0}
    assert (
        np.mean(
            distances[base_idx, neighbour_idx]
            <= np.sort(distances)[base_idx, 4] * (1 + 1e-6)
        )
        > 0.98
    )
    expected = z_scores[base_idx] + step[:, None] * (
        z_scores[neighbour_idx] - z_scores[base_idx]
    )
    np.testing.assert_allclose(
        to_matrix(synthetic["scaled_features"]), expected, atol=1e-9
    )
    for samples in (step, base_idx / len(ids)):
        assert np.abs(np.sort(samples) - np.linspace(0, 1, len(samples))).max() < 0.05


def test_staged_training_set_is_scaled_and_balanced(spark, folder):
    staged = (
        features.stage_balanced_training(spark, folder).toPandas().sort_values("row_id")
    )
    real, synthetic = (
        staged[staged.origin == origin] for origin in ("real", "synthetic")
    )
    sql = f"WITH {USABLE_FLOWS_CTE} SELECT flow_id, {FEATURE_LIST} FROM usable WHERE split = 'train' ORDER BY 1"
    train = run_sql(sql, folder)
    values = to_matrix(train[1])
    z_scores = np.stack(real.scaled_features)
    assert list(real.row_id) == train[0].to_pylist() and list(synthetic.row_id) == list(
        range(1, len(synthetic) + 1)
    )
    std_devs = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
    np.testing.assert_allclose(
        z_scores, (values - values.mean(axis=0)) / std_devs, atol=1e-9
    )
    endpoints = [
        z_scores[np.searchsorted(real.row_id, synthetic[id_col])]
        for id_col in ("base_id", "neighbour_id")
    ]
    distance_sums = sum(
        np.linalg.norm(np.stack(synthetic.scaled_features) - endpoint, axis=1)
        for endpoint in endpoints
    )
    np.testing.assert_allclose(
        distance_sums, np.linalg.norm(endpoints[0] - endpoints[1], axis=1), atol=1e-9
    )
    assert (
        set(staged.class_rows)
        == set(staged.target.value_counts())
        == {len(staged) // 2}
    )
