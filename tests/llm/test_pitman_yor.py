"""Tests for the Pitman-Yor sampler's distribution and the language model's predictive probabilities."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flowlantern.llm.pitman_yor import score_documents
from flowlantern.llm.restaurants import QUOTES, TALLIES, PitmanYor
from flowlantern.llm.seating import sample_table_counts, log_stirling
from flowlantern.workspace import IntermediateTables
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, split_words

FAST_MODEL = PitmanYor(burn_in=1, samples=2, strength=2.0)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, random_text(3, 9, 12)),
    (4, random_text(4, 9, 12)),
    (4, random_text(4, 9, 12)),
    (4, "one"),
]


def score_small_corpus(spark, order=2):
    rows = [*EDGE_CASE_ROWS, *((i, random_text(i, 60, 12)) for i in range(10, 30))]
    model = replace(FAST_MODEL, order=order)
    return score_documents(
        documents(spark, rows),
        col("doc_id") % 3 != 0,
        model,
        shard_tokens=250,
        passes=1,
    )


def test_stirling_numbers_match_sum_over_seating_arrangements():
    weights = Counter()
    for seating in itertools.product(range(5), repeat=5):
        if all(
            table <= max(seating[:i], default=-1) + 1 for i, table in enumerate(seating)
        ):
            table_sizes = Counter(seating).values()
            weights[len(table_sizes)] += math.prod(
                count - 0.3 for size in table_sizes for count in range(1, size)
            )
    np.testing.assert_allclose(
        np.exp(log_stirling(0.3, 5)[5, 1:]),
        [weights[num_tables] for num_tables in range(1, 6)],
    )


@pytest.mark.parametrize("customers", [2, 9, 128, 129, 1500])
@pytest.mark.parametrize("weight", [0.01, 3.0, 80.0, 5000.0])
def test_sampled_table_counts_match_exact_mean_and_stddev(customers, weight):
    counts = np.arange(customers + 1)
    logits = log_stirling(0.8, customers)[customers] + counts * math.log(weight)
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    samples = sample_table_counts(
        np.full(10_000, customers),
        np.full(10_000, weight),
        0.8,
        np.random.default_rng(0),
    )
    assert samples.min() >= 1 and samples.max() <= customers
    assert samples.mean() == pytest.approx(probs @ counts, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (counts - probs @ counts) ** 2), rel=0.15, abs=0.05
    )


def test_token_counts_and_baseline_match_unigram_reference(spark):
    rows = [
        *edge_case_rows(),
        *((i, random_text(i, 50, 30).title()) for i in range(20)),
    ]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    doc_tokens = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for tokens in itertools.compress(doc_tokens, train_mask)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), is_train, tokens in zip(
            rows, train_mask, doc_tokens, strict=True
        )
    ]
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 != 0, FAST_MODEL, shard_tokens=9000
    )
    assert_same_rows(
        scores_df.select(
            "doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )
    assert all(
        -math.inf < row.score < 0 and row.perplexity > 1 for row in scores_df.collect()
    )
    rescored_df = score_documents(
        documents(spark, rows, 7),
        col("doc_id") % 3 != 0,
        FAST_MODEL,
        shard_tokens=9000,
        passes=1,
    )
    assert_same_rows(rescored_df, scores_df)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_probabilities_sum_to_one(spark, order):
    """Training texts are short, so texts of up to eight words (two known, one unknown) hold nearly all the mass."""
    train_texts = ["", "", "", "", "a", "a", "b", "b", "a b", "b a"] * 30 + ["a a b"]
    eval_texts = [
        " ".join(words)
        for length in range(9)
        for words in itertools.product("abz", repeat=length)
    ]
    rows = [*((-1, text) for text in train_texts), *enumerate(eval_texts)]
    model = PitmanYor(order=order, burn_in=1, samples=2, strength=2.0)
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") < 0, model, shard_tokens=30_000, passes=1
    )
    assert (
        0.999
        < sum(10**row.score for row in scores_df.filter("NOT learned").collect())
        < 1.00001
    )


def test_word_order_affects_model_but_not_baseline(spark):
    rows = [
        *[(0, "the cat sat on a mat")] * 30,
        (1, "the cat sat on a mat"),
        (2, "mat a on sat cat the"),
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), col("doc_id") == 0, FAST_MODEL
        ).collect()
    }
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[1].perplexity < 1.5 < 20 < scores[2].perplexity


def test_log_probabilities_are_zero_without_training_data(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a a"), (2, None)]), lit(False), FAST_MODEL
    )
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "base_score", "score"),
        [(1, 3, 0.0, 0.0), (2, 1, 0.0, 0.0)],
    )
    assert score_documents(documents(spark, []), lit(True), FAST_MODEL).collect() == []


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (
            2,
            [
                -11.656167011,
                -10.480529435,
                -10.480529435,
                -2.59474265,
                -1.216558671,
                -1.216558671,
            ],
        ),
        (
            3,
            [
                -11.729867117,
                -8.794118711,
                -8.794118711,
                -2.345889076,
                -1.353337825,
                -1.353337825,
            ],
        ),
    ],
)
def test_seeded_scores_are_deterministic_for_null_empty_and_duplicate_rows(
    spark, order, expected
):
    scores_df = score_small_corpus(spark, order).filter("doc_id IS NULL OR doc_id < 10")
    assert sorted(row.score for row in scores_df.collect()) == pytest.approx(
        expected, abs=1e-8
    )


def test_later_sweeps_and_scoring_do_not_shuffle_shards(spark, monkeypatch):
    plans = []
    original_store = IntermediateTables.store
    tables_before = spark.catalog.listTables()

    def store_and_record_plan(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(self, df)

    monkeypatch.setattr(IntermediateTables, "store", store_and_record_plan)
    score_small_corpus(spark)
    assert [plan.count("Exchange") for plan in plans if "Bucketed: true" in plan] == [
        1
    ] * FAST_MODEL.sweeps
    assert spark.catalog.listTables() == tables_before


@pytest.fixture(scope="module")
def sent_in_later_sweeps(spark):
    """Return the messages sent in each sweep after the first."""
    message_batches = []
    original_store = IntermediateTables.store

    def store_and_record_messages(self, df):
        stored_df = original_store(self, df)
        if stored_df.columns == ["address", "sender", "topic", "content"]:
            message_batches.append(stored_df.collect())
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(IntermediateTables, "store", store_and_record_messages)
        score_small_corpus(spark)
    return message_batches[-FAST_MODEL.sweeps : -1]


def test_shards_stop_sending_messages_after_last_sample(sent_in_later_sweeps):
    all_shards, active_shards, root_shards = (
        {row.sender for row in messages} for messages in sent_in_later_sweeps[-3:]
    )
    assert all_shards > active_shards > root_shards and len(root_shards) == 1
    assert {
        row.address for row in sent_in_later_sweeps[-3] if row.topic == QUOTES
    } <= active_shards


def test_count_messages_contain_no_hashes(sent_in_later_sweeps):
    payload = b"".join(
        row.content
        for messages in sent_in_later_sweeps
        for row in messages
        if row.topic == TALLIES
    )
    assert 0 < np.frombuffer(payload, np.uint64).max() < 2**32
