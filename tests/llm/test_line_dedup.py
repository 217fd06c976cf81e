"""Tests for the line-level suffix array and line deduplication against brute-force references."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from flowlantern.llm.line_dedup import remove_repeated_lines
from flowlantern.llm.line_suffixes import build_suffix_array
from flowlantern.workspace import IntermediateTables
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_rows,
    random_text,
    collect_results,
)


def repetitive_rows() -> list[tuple[int, str]]:
    rng = random.Random(4)
    lines = [
        "a",
        "b",
        " b\r",
        "}",
        "",
        "a line of medium size",
        "eleven char",
        random_text(1, 12),
    ]
    texts = [
        [rng.choice([*lines, f"once {rng.random()}"]) for _ in range(rng.randrange(25))]
        for _ in range(40)
    ]
    long_run = [f"line {i}" for i in range(37)]
    texts += [
        long_run,
        long_run,
        long_run[:21] + ["a"] + long_run[22:],
        long_run[5:30],
        ["a"] * 19,
        ["a"] * 11 + ["b"],
    ]
    return list(enumerate(map("\n".join, texts)))


def brute_force(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for start, end in itertools.combinations(range(len(nonblank_lines) + 1), 2):
            line_numbers, run = zip(*nonblank_lines[start:end], strict=True)
            if run in seen and (
                len(run) >= min_lines or len("".join(run)) >= min_chars
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        run_bounds = (
            sorted(i for i in removed if i + step not in removed) for step in (-1, 1)
        )
        runs = [
            {"first": first, "last": last}
            for first, last in zip(*run_bounds, strict=True)
        ]
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed), runs


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(3) for _ in range(rng.randrange(1, 20))] for _ in range(60)
    ]
    sequences += [
        [*range(37)],
        [*range(37)],
        [*range(21), 0, *range(22, 37)],
        [*range(5, 21)],
        [0] * 19,
        [0] * 16,
        [0] * 8,
    ]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "stretch long, symbols array<long>"
    )
    rows = sorted(
        build_suffix_array(sequences_df, IntermediateTables(spark, "test")).collect()
    )
    suffixes = [sequences[row.stretch][row.place :] for row in rows]
    assert [row["index"] for row in rows] == list(range(sum(map(len, sequences))))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in rows] == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([[], *suffixes])
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 20), (5, 10**6)])
def test_removes_duplicate_runs_after_first_occurrence(spark, min_lines, min_chars):
    rows = repetitive_rows()
    deduped_df = remove_repeated_lines(
        documents(spark, rows), min_lines=min_lines, min_chars=min_chars
    )
    expected = brute_force(rows, min_lines, min_chars)
    assert collect_results(
        deduped_df, "doc_id", "text", "n_removed_lines", "removed_runs"
    ) == sort_null_safe(expected)


def test_removes_short_lines_that_meet_document_frequency_threshold(spark):
    cases = [
        (1, "first\nMenu\nHome\nrare", "first\nMenu\nHome\nrare"),
        (2, "Menu\n\nHome\nsecond", "second"),
        (3, "third\nMenu\n\nHome", "third"),
        (4, "Home\nrare\nfourth\nHome\nrare", "rare\nfourth\nrare"),
        (4, "Home\nrare\nfourth\nHome\nrare", "rare\nfourth\nrare"),
        (5, "}\na\n}\nb\n}\nc\n}", "}\na\n}\nb\n}\nc\n}"),
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, [case[:2] for case in cases]), boilerplate_from=3
    )
    assert collect_results(deduped_df, "doc_id", "text") == [
        (doc_id, expected) for doc_id, _, expected in cases
    ]


def test_handles_edge_case_rows_and_very_long_duplicate_run(spark):
    long_text = "\n".join(map(str, range(20_000)))
    rows = [*edge_case_rows(), (1, long_text), (2, f"new\n{long_text}")]
    changed = {(None, dict(rows)[9007]): "", rows[-1]: "new"}
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert collect_results(deduped_df, "doc_id", "text") == sort_null_safe(
        (row[0], changed.get(row, row[1])) for row in rows
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark, monkeypatch):
    plans = []
    original_store = IntermediateTables.store

    def store_and_record_plan(self, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(self, df)

    monkeypatch.setattr(IntermediateTables, "store", store_and_record_plan)
    assert (
        IntermediateTables(spark, "test")
        .store(remove_repeated_lines(documents(spark, [])))
        .collect()
        == []
    )
    assert not [
        keyword
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in plan
    ]
