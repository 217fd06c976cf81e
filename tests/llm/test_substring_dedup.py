"""Test external induced sorting against in-memory sorting, and substring deduplication against brute force."""

from __future__ import annotations

import itertools
import math
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlantern.llm import blocks, shared_passages
from flowlantern.llm.induced_sorting import sorted_suffixes
from flowlantern.llm.spilling import PriorityQueue, SpillConfig, SpillableArray
from flowlantern.llm.substring_dedup import remove_repeated_substrings
from flowlantern.workspace import IntermediateTables
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_rows,
    random_text,
    collect_results,
)


@pytest.fixture(scope="module")
def scratch(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


def assert_suffixes_sorted(data: bytes, depth: int, spill_config: SpillConfig) -> None:
    text = SpillableArray(spill_config, [np.frombuffer(data, np.uint8)], np.uint8)
    actual = [
        pair
        for batch in sorted_suffixes(text, depth, spill_config)
        for pair in zip(*batch, strict=True)
    ]
    text.close()
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    prefixes = [b"", *(data[start : start + depth] for start in order)]
    assert actual == list(
        zip(
            order,
            (len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)),
            strict=True,
        )
    )


@settings(deadline=None, max_examples=150)
@given(
    data=st.binary(max_size=80)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"cab", b"\0", b"\xff"])).map(
        b"".join
    ),
    copies=st.integers(1, 4),
    depth=st.integers(1, 40),
    memory=st.sampled_from([200, 2**20]),
)
def test_suffix_order_and_lcp_match_naive_sort(scratch, data, copies, depth, memory):
    assert_suffixes_sorted(data * copies, depth, SpillConfig(scratch.as_uri(), memory))
    assert not list(scratch.iterdir())


def test_suffix_sort_handles_deep_recursion_on_fibonacci_word(scratch):
    previous, word = b"a", b"ab"
    while len(word) < 4000:
        previous, word = word, word + previous
    assert_suffixes_sorted(word, 300, SpillConfig(scratch.as_uri(), 2**13))


def test_peak_memory_does_not_scale_with_text_length(scratch):
    spill_config = SpillConfig(scratch.as_uri(), 2**18)
    peaks = []
    for size in (2**16, 2**18):
        text = SpillableArray(
            spill_config,
            [np.random.default_rng(0).integers(97, 101, size, np.uint8)],
            np.uint8,
        )
        tracemalloc.start()
        assert sum(
            int(positions.sum())
            for positions, _ in sorted_suffixes(text, 50, spill_config)
        ) == math.comb(size, 2)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        text.close()
    assert peaks[1] < 2 * peaks[0]


def test_priority_queue_merges_spill_files_to_bound_file_count(scratch):
    queue = PriorityQueue(SpillConfig(scratch.as_uri(), 2**10))
    keys = np.random.default_rng(0).integers(0, 500, 20_000)
    for batch in np.split(np.arange(20_000), 400):
        queue.push(keys[batch], batch)
        assert len(list(scratch.iterdir())) <= 33
    drained = np.concatenate(list(queue.drain()), axis=1)
    assert (
        drained[0].tolist() == sorted(keys) == keys[drained[1]].tolist()
        and len(set(drained[1])) == 20_000
    )


def brute_force(rows, length):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts, reverse=True):
        first_seen.update(
            (data[offset : offset + length], sort_key)
            for offset in range(len(data) - length + 1)
        )
    for (doc_id, _), (sort_key, data) in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if first_seen[data[offset : offset + length]] < sort_key:
                removed_mask[offset : offset + length] = True
        boundaries = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        yield doc_id, len(data), int(removed_mask.sum()), spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


def overlapping_rows() -> list[tuple[int, str]]:
    """Build rows with shared excerpts, a frequent passage, single-byte runs, and a match that ends mid-character."""
    rng = random.Random(3)
    source = random_text(1, 3000)
    common_passage = random_text(2, 14)
    texts = [
        source,
        source,
        "x" * 9000,
        "ab" * 300,
        "ba" * 40,
        "q" * 60 + "é",
        "q" * 60 + "è",
    ]
    texts += [source[:49], source[:50]]
    for i in range(90):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        excerpts = [
            source[start : start + rng.choice([30, 49, 50, 51, 200])]
            for start in starts
        ]
        texts.append(
            "|".join(
                [
                    *excerpts,
                    random_text(100 + i, 9),
                    common_passage,
                    random_text(200 + i, 9),
                ]
            )
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(50, 2**22), (50, 2**12), (7, 2**22)]
)
def test_dedup_matches_brute_force_across_blocks_shards_and_spills(
    spark, monkeypatch, length, group_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(shared_passages, "CENSUS_BYTES", 60_000)
    monkeypatch.setattr(shared_passages, "GROUP_BYTES", group_bytes)
    rows = [*overlapping_rows(), *edge_case_rows()]
    result_df = remove_repeated_substrings(
        documents(spark, rows), length=length, shard_bytes=20_000, memory_bytes=2**16
    )
    expected = brute_force(rows, length)
    assert collect_results(
        result_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept"
    ) == sort_null_safe(expected)


def test_passage_in_every_document_does_not_skew_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "GROUP_BYTES", 2**13)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 12)} {random_text(-1, 30)} {random_text(doc_id + 5000, 12)}",
        )
        for doc_id in range(2, 1000)
    ]
    passages_df = shared_passages.find_shared_passages(
        documents(spark, rows), IntermediateTables(spark, "test"), 50
    )
    sizes_df = (
        passages_df.select("group", "content")
        .distinct()
        .groupBy("group")
        .agg(F.sum(F.length("content")).alias("n"))
    )
    assert sizes_df.agg(F.max("n")).first()[0] < 4 * 2**13


def test_dedup_handles_empty_table_and_null_text(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    assert collect_results(
        remove_repeated_substrings(documents(spark, [(1, None)])), "n_bytes", "kept"
    ) == [(0, b"")]
