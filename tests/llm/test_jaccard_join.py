"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from flowlantern.llm import blocks, jaccard_join, shingle_sets
from flowlantern.llm.components import connected_components
from flowlantern.llm.jaccard_join import drop_near_duplicates, near_duplicates
from flowlantern.llm.prefix_signatures import signatures
from flowlantern.workspace import IntermediateTables
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_rows,
    random_text,
    collect_results,
    split_words,
)


def brute_force(rows, width, percent):
    doc_words = [split_words(text) for _, text in rows]
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in doc_words
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(shingles)
            if a
            and j != i
            and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
        ]
        for i, a in enumerate(shingles)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = {row_index}, {row_index}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - visited
        ):
            visited |= frontier
        member_ids = {rows[node][0] for node in visited} - {None}
        yield doc_id, len(shingles[row_index]), min(member_ids, default=None), len(
            neighbours[row_index]
        )


def near_duplicate_rows() -> list[tuple[int, str]]:
    """Build a large near-duplicate cluster, a chain, pairs at the threshold, and texts dominated by a shared passage."""
    rng = random.Random(7)
    base = random_text(1, 120).split()
    chain = random_text(2, 400).split()
    texts = [
        [
            word if rng.random() > 0.015 else random_text(rng.random(), 1)
            for word in base
        ]
        for _ in range(70)
    ]
    texts += [chain[start : start + 60] for start in range(0, 200, 4)]
    texts += [random_text(3, length).split() for length in (84, 104, 130)] + [
        base[:100],
        base[:97],
    ] * 3
    texts += [
        f"{random_text(4, 90)} {random_text(100 + suffix_len, suffix_len)}".split()
        for suffix_len in range(30)
    ]
    texts += [
        ["a", "b"],
        ["A", "B"],
        ["a", "b", "c"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 50,
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_the_threshold_share_an_indexed_signature(percent):
    rng = random.Random(percent)
    for _ in range(1500):
        overlap = rng.randrange(1, 90)
        tokens = [rng.getrandbits(62) for _ in range(overlap * 100 // percent)]
        levels = rng.choice([[1], [5], [12], [1, 5, 12], [5, 6]])
        ordered = sorted((rng.choice(levels), token) for token in tokens)
        # The worst case for prefix filtering is when the rarest tokens are not shared.
        unshared = (
            ordered[: len(tokens) - overlap]
            if rng.random() < 0.5
            else rng.sample(ordered, len(tokens) - overlap)
        )
        only_in_smaller = set(
            rng.sample(unshared, rng.randrange(len(unshared) // 2 + 1))
        )
        set_signatures = []
        for excluded in (set(unshared) - only_in_smaller, only_in_smaller):
            set_levels, set_tokens = zip(
                *(entry for entry in ordered if entry not in excluded), strict=True
            )
            set_signatures.append(
                list(signatures(len(set_tokens), set_tokens, set_levels, percent))
            )
        assert {
            signature for signature, indexed in set_signatures[0] if indexed
        } & dict(set_signatures[1]).keys()


def test_frequent_tokens_produce_only_composite_signatures():
    tokens = [random.Random(seed).getrandbits(62) for seed in range(100)]
    assert dict(signatures(100, tokens, [1] * 100, 80)).keys() == set(tokens[:21])
    assert not dict(signatures(100, tokens, [8] * 100, 80)).keys() & set(tokens)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_links_and_components_match_brute_force_across_blocks_and_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingle_sets, "SHARD_SHINGLES", 9000)
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 1500)
    rows = [*near_duplicate_rows(), *edge_case_rows()]
    actual = near_duplicates(documents(spark, rows), words=width, percent=percent)
    actual = actual.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sort_null_safe(actual) == sort_null_safe(brute_force(rows, width, percent))


def test_keeps_one_document_per_component(spark):
    text = random_text(1, 80)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, "other"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    actual = collect_results(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == sort_null_safe([rows[1], (3, "other"), (7, None), (8, "")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:], strict=False), (301, 300), (400, 400)],
        "node int, other int",
    )
    roots = connected_components(edges_df, IntermediateTables(spark, "test")).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]
