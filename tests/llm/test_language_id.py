"""Tests for hyperdimensional trigram encoding and language identification."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlantern.llm import language_id
from flowlantern.llm.language_id import (
    TrigramEncoder,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, collect_results

ENCODER = TrigramEncoder(100, seed=3)
LABELLED = [
    ("en", "the quick brown fox jumps over the lazy dog and then the others follow"),
    (
        "de",
        "der schnelle braune Fuchs springt über den faulen Hund und die anderen folgen",
    ),
    ("ru", "быстрая коричневая лиса прыгает через ленивую собаку"),
    (None, "zzz zzz"),
    ("xx", None),
    ("yy", "123"),
]


def bundled(text: str) -> np.ndarray:
    delimited = "\0" + "".join(
        f"{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    vector = np.zeros(100)
    for trigram, count in Counter(
        zip(delimited, delimited[1:], delimited[2:], strict=False)
    ).items():
        a, b, c = 1 - 2 * ENCODER.letter_bits(np.array(list(map(ord, trigram)))).astype(
            int
        )
        vector += math.ceil(math.sqrt(count)) * np.roll(a, 2) * np.roll(b, 1) * c
    return vector


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("abÉ漢 1.\n", max_size=30) | st.just(random_text(1, 2000)),
        min_size=1,
        max_size=5,
    )
)
def test_trigram_vectors_match_reference_implementation(texts):
    np.testing.assert_array_equal(
        ENCODER.bundle(texts, np.arange(len(texts))), list(map(bundled, texts))
    )


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(spark):
    profiles = train_language_profiles(
        spark.createDataFrame(LABELLED, "lang string, text string")
    )
    rows = [
        (1, "THE OTHER DOG"),
        (2, "die Hunde und der Fuchs"),
        (3, "ленивая собака"),
        (4, "12 + 3"),
        *edge_case_rows(),
    ]
    actual = collect_results(
        identify_languages(documents(spark, rows), profiles),
        "doc_id",
        "lang_pred",
        "lang_score",
    )
    languages = {doc_id: language for doc_id, language, _ in actual}
    assert profiles.languages == ("de", "en", "ru")
    assert [languages[doc_id] for doc_id in (1, 2, 3, 4, 9001, 9002, 9003)] == [
        "en",
        "de",
        "ru",
        *["und"] * 4,
    ]
    assert len(actual) == len(rows) and all(0 <= score <= 1 for *_, score in actual)


def test_ties_are_broken_alphabetically(spark):
    profiles = train_language_profiles(
        spark.createDataFrame(
            [("b", "same"), ("a", "same")], "lang string, text string"
        )
    )
    predictions_df = identify_languages(documents(spark, [(1, "same")]), profiles)
    assert collect_results(predictions_df, "lang_pred", "lang_score") == [("a", 1.0)]


def test_language_is_undetermined_without_training_data(spark):
    profiles = train_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert collect_results(
        identify_languages(documents(spark, [(1, "text")]), profiles), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            spark.createDataFrame(LABELLED, "lang string, text string")
        )
