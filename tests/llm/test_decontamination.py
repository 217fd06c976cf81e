"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import pytest

from flowlantern.llm.decontamination import flag_contamination
from flowlantern.llm.templates import Canonicaliser
from tests.llm.corpora import documents, edge_case_rows, random_text, collect_results

QUESTION = (
    "{a} walks {x} {unit} to school and {b} walks {y} {unit}. After lunch {c} walks {z} {unit} back while {d} stays "
    "behind. How much farther than {e} does {f} walk?"
)
ORIGINAL = QUESTION.format(
    a="Alice",
    b="Bob",
    c="Alice",
    d="Bob",
    e="Bob",
    f="Alice",
    x=3,
    y=5,
    z=3,
    unit="miles",
)
RENAMED = QUESTION.format(
    a="Jo Ann",
    b="Tom",
    c="Jo Ann",
    d="Tom",
    e="Tom",
    f="Jo Ann",
    x="1,200.5",
    y="twenty-one",
    z="1,200.5",
    unit="km",
)
SCRAMBLED = QUESTION.format(
    a="Ann", b="Ben", c="Cid", d="Dan", e="Eve", f="Fay", x=1, y=2, z=9, unit="miles"
)
PASSAGE = random_text(1, 100)
SHORT = "name the largest moon of any planet"
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, SHORT),
    (4, None),
    (5, ""),
    (6, "one"),
]
ITEMS += [(7, "1 + 2 = 3, 4; 5 6")]
CASES = {
    "verbatim": (f"{random_text(2, 30)} {ORIGINAL} {random_text(3, 30)}", [1], False),
    "renamed": (f"Exercise. {RENAMED}", [1], True),
    "twice with different values": (
        f"{RENAMED} or {RENAMED.replace('Tom', 'Tim')}",
        [1],
        True,
    ),
    "upper case": (ORIGINAL.upper(), [1], False),
    "rewrapped": (ORIGINAL.replace(" ", "  \n"), [1], False),
    "edited": (ORIGINAL.replace("After lunch", "After a late lunch"), [1], False),
    "inconsistent slots": (SCRAMBLED, [], False),
    "long excerpt": (" ".join(PASSAGE.split()[40:65]), [2], False),
    "common phrase": (" ".join(PASSAGE.split()[40:50]), [], False),
    "short item": (f"Please {SHORT}.", [3], False),
    "at the end of a long text": (
        f"{random_text(4, 60_000)} {PASSAGE} {ORIGINAL}",
        [1, 2],
        False,
    ),
    "only numbers": ("7 + 8 = 9, 1; 2 3", [], False),
    "short excerpt of a long item": (" ".join(PASSAGE.split()[40:53]), [2], False),
    "short excerpt with its values": (" ".join(ORIGINAL.split()[:14]), [1], False),
    "short excerpt with other values": (" ".join(RENAMED.split()[:16]), [], False),
    "excerpt among inconsistent slots": (
        " ".join(ORIGINAL.split()[:13] + SCRAMBLED.split()[13:]),
        [1],
        False,
    ),
}


def flagged(spark, rows, items):
    flagged_df = flag_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    return collect_results(
        flagged_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    )


@pytest.fixture(scope="module")
def found(spark):
    return flagged(
        spark,
        [*enumerate(text for text, *_ in CASES.values()), *edge_case_rows()],
        ITEMS,
    )


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(CASES)))
def test_contamination_flags_match_expected(found, doc_id, case):
    _, item_ids, reparameterised = CASES[case]
    assert [row for row in found if row[0] == doc_id] == [
        (doc_id, bool(item_ids), item_ids, reparameterised)
    ]


def test_edge_case_rows_are_preserved_and_not_flagged(found):
    edge_cases = [row for row in found if row[0] not in range(len(CASES))]
    assert len(edge_cases) == len(edge_case_rows()) and not any(
        contaminated for _, contaminated, *_ in edge_cases
    )


def test_rows_with_duplicate_ids_are_flagged_independently_without_broadcasts(
    spark, no_broadcasts
):
    rows = [(1, PASSAGE), (1, "clean"), (None, PASSAGE), (None, PASSAGE)]
    expected = [
        (1, False, [], False),
        (1, True, [], False),
        (None, True, [], False),
        (None, True, [], False),
    ]
    assert flagged(spark, rows, [(None, PASSAGE)]) == expected


def test_mostly_numeric_items_match_only_with_original_values(spark):
    def make_questions(start):
        numbers = [str(number) for number in range(start, start + 16)]
        return [
            "What is {} + {} * {} - {} / {} + {} * {}?".format(*numbers),
            f"Sort the following numbers: {', '.join(reversed(numbers))}",
            f"Find the median: {' '.join(numbers)}",
        ]

    rows = list(
        enumerate(
            f"{random_text(5, 20)} {text} {random_text(6, 20)}"
            for text in make_questions(12) + make_questions(40)
        )
    )
    expected = [(0, True, [0], False), (1, True, [1], False), (2, True, [2], False)]
    expected += [(doc_id, False, [], False) for doc_id in (3, 4, 5)]
    assert flagged(spark, rows, list(enumerate(make_questions(12)))) == expected


def test_handles_empty_corpus_or_benchmark(spark):
    assert flagged(spark, [], ITEMS) == []
    assert flagged(spark, [(1, ORIGINAL)], []) == [(1, False, [], False)]


def test_template_is_independent_of_other_texts_in_batch():
    canonicaliser = Canonicaliser()
    texts = ["pay Ann", "Bob pays $5", "miles to go", "", "he owes 7", "8 she owes"]
    batched = canonicaliser.templates(texts)
    assert batched.tokens.tolist() == [
        token for text in texts for token in canonicaliser.templates([text]).tokens
    ]
