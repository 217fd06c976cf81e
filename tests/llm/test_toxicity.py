"""Test text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from flowlantern.llm.character_model import SYMBOLS
from flowlantern.llm.deobfuscation import Deobfuscator
from flowlantern.llm.toxicity import (
    train_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from tests.llm.corpora import documents, edge_case_rows, collect_results

HARMLESS = "you are a good friend and the weather is really fine today so we will all meet at the little house".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "l0$3r": "loser",
    "worthle$$": "worthless",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l - o - s - e - r": "loser",
    "stu​pid": "stupid",
    "stuuuuupiiid": "stupid",
    "worthlesssss": "worthless",
    "5 t u p 1 d": "stupid",
    "s t u p i d l o s e r": "stupid loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        rng.choices(HARMLESS, k=20) + rng.sample(INSULTS, doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, 0), (None, 1), (9001, 0), (2, None)]
    docs_df = documents(spark, [*enumerate(map(" ".join, texts)), *edge_case_rows()])
    return train_toxicity_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_labelled=300,
    )


@pytest.fixture(scope="module")
def deobfuscator(model):
    return Deobfuscator(model.character_costs)


def test_character_model_probabilities_sum_to_one(model):
    np.testing.assert_allclose(
        np.exp(-model.character_costs).reshape(-1, SYMBOLS).sum(1), 1, rtol=1e-4
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_words(deobfuscator, disguise):
    assert deobfuscator.restore(["", f"You {disguise}, really!"]) == [
        "",
        f"You {OBFUSCATIONS[disguise]}, really!",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "We meet at 10:30, 2 of us!!!",
        "a really-fine house",
        "good\na\nb\nc",
        "friend$$$",
    ],
)
def test_ordinary_text_is_unchanged(deobfuscator, text):
    assert deobfuscator.restore([text]) == [text]


@pytest.mark.parametrize(
    "stretch", ["1d10t", "l 0 5 3 r", "w1ll1ng", "gooood-fr13nd", "x1*7y"]
)
def test_viterbi_finds_minimum_cost_path(model, deobfuscator, stretch):
    def compute_path_cost(path) -> float:
        total = sum(channel_cost for *_, channel_cost in path)
        history = [0, 0, 0]
        for symbol in [*(symbol for _, symbols, _ in path for symbol in symbols), 0]:
            if symbol or any(history):
                total += model.character_costs.reshape([SYMBOLS] * 4)[
                    (*history, symbol)
                ].item()
            history = [*history[1:], symbol] if symbol else [0, 0, 0]
        return total

    best_path = min(
        itertools.product(*deobfuscator._lattice(stretch)), key=compute_path_cost
    )
    assert deobfuscator.decode(stretch) == "".join(decoded for decoded, *_ in best_path)


def test_only_texts_with_insults_score_as_toxic(spark, model):
    toxic_rows = [
        (doc_id, f"you are a {insult} today")
        for doc_id, insult in enumerate([*OBFUSCATIONS, "IDIOT"])
    ]
    rows = [*toxic_rows, (100, "you are a g00d friend"), *edge_case_rows()]
    actual = collect_results(
        score_toxicity(documents(spark, rows), model), "doc_id", "toxicity"
    )
    assert {doc_id for doc_id, score in actual if score >= 0.5} == set(dict(toxic_rows))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)


def test_deobfuscate_texts_adds_restored_column(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, [(1, "So 5tupid."), (2, None)]), model.character_costs
    )
    assert collect_results(restored_df, "doc_id", "restored") == [
        (1, "So stupid."),
        (2, ""),
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        score_toxicity(documents(spark, [(1, "1d10t")]), empty_model).first().toxicity
        < 0.5
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
