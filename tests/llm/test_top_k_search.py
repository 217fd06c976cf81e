"""Test that M-tree search matches brute force and prunes candidates on clustered data."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlantern.llm.m_tree import MTree, bulk_load
from flowlantern.llm.top_k_search import build_index, quantise, search
from tests.llm.corpora import sort_null_safe

SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def brute_force(ids, vectors, query, k, skip_id):
    scored = [
        (sum(map(math.prod, zip(v, query, strict=False))), i)
        for i, v in zip(ids, vectors, strict=True)
    ]
    return sorted(
        (pair for pair in scored if pair[1] != skip_id),
        key=lambda pair: (-pair[0], pair[1]),
    )[:k]


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=120),
    st.integers(2, 6),
    st.integers(1, 7),
)
def test_tree_search_matches_brute_force(vectors, page_size, k):
    tree = MTree(bulk_load(np.arange(len(vectors)), np.array(vectors), page_size))
    for query_id, query in enumerate(vectors[:10]):
        assert tree.search(np.array(query), k, query_id) == brute_force(
            range(len(vectors)), vectors, query, k, query_id
        )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 32))[rng.integers(0, 40, 8000)] + 0.05 * rng.normal(
        size=(8000, 32)
    )
    vectors = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.int64)
    tree = MTree(bulk_load(np.arange(8000), vectors, 128))
    for query in vectors[:20]:
        assert [score for score, _ in tree.search(query, 5)] == sorted(
            vectors @ query, reverse=True
        )[:5]
    assert tree.computed < 0.2 * 20 * 8000


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.tuples(*[st.integers(-3, 3)] * 3)),
        min_size=1,
        max_size=120,
    ),
    st.integers(2, 6),
    st.integers(1, 7),
)
def test_batch_search_matches_brute_force_with_duplicate_and_null_ids(
    rows, page_size, k
):
    ids, vectors = map(list, zip(*rows, strict=True))
    queries = [*vectors, vectors[0], (0, 0, 0)]
    skip_ids = [*ids, None, None]
    actual = MTree(bulk_load(np.array(ids), np.array(vectors), page_size)).search(
        np.array(queries), k, skip_ids
    )
    assert actual == [
        brute_force(ids, vectors, query, k, skip_id)
        for query, skip_id in zip(queries, skip_ids, strict=True)
    ]


def test_scores_beyond_double_precision_are_exact():
    vectors = [[2**30 + 1, i % 7] for i in range(30)]
    actual = MTree(bulk_load(np.arange(30), np.array(vectors), 4)).search(
        np.array(vectors), 5
    )
    assert actual == [
        brute_force(range(30), vectors, query, 5, None) for query in vectors
    ]


def test_batch_search_shares_page_visits_and_prunes():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-80, 80, (40, 32))[rng.integers(0, 40, 8000)] + rng.integers(
        -3, 4, (8000, 32)
    )
    entries = bulk_load(np.arange(8000), vectors, 128)
    tree = MTree(entries)
    with mock.patch.object(tree, "_scores", wraps=tree._scores) as scores_spy:
        actual = tree.search(vectors[:500], 5)
    np.testing.assert_array_equal(
        np.array(actual)[:, :, 0], -np.sort(-vectors[:500] @ vectors.T)[:, :5]
    )
    assert scores_spy.call_count <= 2 * len(set(entries.page))
    assert tree.computed < 0.2 * 500 * 8000


def test_search_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(i, (rng.integers(-300, 300, 6) / 128).tolist()) for i in range(200)]
    valid_rows += [(i, [1.0] * 6) for i in range(200, 300)]
    valid_rows += [
        (300, []),
        (310, [0.0] * 6),
        (320, [9.0]),
        (330, [1.0] * 9),
        valid_rows[10],
        valid_rows[11],
    ]
    invalid_rows = [
        (340, None),
        (350, [None, 1.0]),
        (360, [math.nan]),
        (370, [math.inf]),
        (380, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        spark.createDataFrame(
            [(*row, "", "") for row in valid_rows + invalid_rows], SCHEMA
        )
    )
    result_df = search(
        build_index(vectors_df, shard_rows=70, page_size=8),
        vectors_df.filter("vec_id % 10 = 0"),
        block_rows=9,
    )
    ids = [row[0] for row in valid_rows]
    quantised = [[math.floor(256 * x) for x in row[1]] for row in valid_rows]
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in dict(zip(ids, quantised, strict=True)).items()
        if query_id % 10 == 0
        for rank, (score, vec_id) in enumerate(
            brute_force(ids, quantised, query, 5, query_id), 1
        )
    ]
    assert sort_null_safe(result_df.collect()) == sort_null_safe(expected)


def test_search_handles_fewer_than_k_candidates(spark):
    for rows, expected in (
        ([], 0),
        ([(0, [1.0], "", "")], 0),
        ([(0, [], "", ""), (1, [], "", "")], 2),
    ):
        vectors_df = quantise(spark.createDataFrame(rows, SCHEMA))
        assert search(build_index(vectors_df), vectors_df).count() == expected
