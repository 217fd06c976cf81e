"""Vectorized traversal of a forest stored as flat arrays, one Arrow batch of flows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowlantern.functions.vectors import to_matrix

# Number of (tree, flow) paths traversed at once, sized so the working arrays fit in the CPU cache.
_PATHS_PER_BLOCK = 16_384

ForestArrays = dict[str, np.ndarray]


def flatten_forest(
    nodes: pa.Table, center: np.ndarray, spread: np.ndarray
) -> ForestArrays:
    """Flatten all trees into position-indexed arrays. Leaves point to themselves, so extra steps are no-ops."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    tree_prefix = columns["tree_no"].astype(np.int64) << 32
    keys = tree_prefix + columns["node_no"]
    is_leaf = columns["feature_index"] < 0
    child_keys = np.column_stack(
        [
            np.where(is_leaf, keys, tree_prefix + columns[side])
            for side in ("left_no", "right_no")
        ]
    )
    if not np.array_equal(
        np.sort(child_keys[~is_leaf], axis=None), keys[columns["node_no"] != 0]
    ):
        raise ValueError(
            "the nodes do not form whole trees: each but a root must have exactly one parent"
        )
    return {
        "center": center,
        "spread": spread,
        "roots": np.flatnonzero(columns["node_no"] == 0),
        "is_leaf": is_leaf,
        "feature": np.maximum(columns["feature_index"], 0).astype(np.intp),
        "threshold": columns["threshold"],
        "children": np.searchsorted(keys, child_keys.ravel()),
        "attack_share": columns["attack_share"],
    }


def predict_tree_probabilities(forest: ForestArrays, flows: pa.Array) -> np.ndarray:
    """Return the leaf attack probabilities as an array of shape (trees, flows)."""
    probs = np.empty((len(forest["roots"]), len(flows)))
    for row_slice, scaled in _iter_scaled_blocks(forest, flows):
        probs[:, row_slice] = (
            forest["attack_share"]
            .take(_descend(forest, scaled))
            .reshape(len(probs), -1)
        )
    return probs


def compute_feature_contributions(forest: ForestArrays, flows: pa.Array) -> np.ndarray:
    """Sum the attack probability changes per split feature over all trees, returning shape (flows, features)."""
    contributions = np.zeros((len(flows), len(forest["center"])))
    probs = forest["attack_share"]
    for row_slice, scaled in _iter_scaled_blocks(forest, flows):
        nodes = np.repeat(forest["roots"], len(scaled))
        row_offsets = np.tile(
            np.arange(0, scaled.size, scaled.shape[1]), len(forest["roots"])
        )
        while not forest["is_leaf"].take(nodes).all():
            indices = row_offsets + forest["feature"].take(nodes)
            children = forest["children"].take(
                2 * nodes + (scaled.take(indices) > forest["threshold"].take(nodes))
            )
            contributions[row_slice] += np.bincount(
                indices, probs.take(children) - probs.take(nodes), scaled.size
            ).reshape(scaled.shape)
            nodes = children
    return contributions


def _iter_scaled_blocks(
    forest: ForestArrays, flows: pa.Array
) -> Iterator[tuple[slice, np.ndarray]]:
    values = to_matrix(flows, len(forest["center"]))
    centered = np.where(np.isnan(values), 0.0, values) - forest["center"]
    with np.errstate(over="ignore"):
        scaled = np.divide(
            centered,
            forest["spread"],
            out=np.zeros_like(centered),
            where=forest["spread"] != 0,
        )
    block_size = max(1, _PATHS_PER_BLOCK // len(forest["roots"]))
    return (
        (slice(i, i + block_size), scaled[i : i + block_size])
        for i in range(0, len(scaled), block_size)
    )


def _descend(forest: ForestArrays, scaled: np.ndarray) -> np.ndarray:
    """Traverse each (tree, flow) path to its leaf level by level, periodically filtering out finished paths."""
    flat_values = scaled.ravel()
    nodes = np.repeat(forest["roots"], len(scaled))
    row_offsets = np.tile(
        np.arange(0, flat_values.size, scaled.shape[1]), len(forest["roots"])
    )
    path_ids = np.arange(len(nodes))
    leaves = np.empty_like(nodes)
    while len(nodes):
        for _ in range(4):
            goes_right = flat_values.take(
                row_offsets + forest["feature"].take(nodes)
            ) > forest["threshold"].take(nodes)
            nodes = forest["children"].take(2 * nodes + goes_right)
        leaves[path_ids] = nodes
        active = np.flatnonzero(~forest["is_leaf"].take(nodes))
        nodes = nodes.take(active)
        row_offsets = row_offsets.take(active)
        path_ids = path_ids.take(active)
    return leaves
