"""Tests that byte-pair encoding matches the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlantern.llm import pieces
from flowlantern.llm.bpe import Merges, decode_documents, encode_documents
from flowlantern.llm.pieces import PieceEncoder, read_tokenizer
from tests.llm.corpora import documents, sort_null_safe, edge_case_rows, collect_results

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer())
MERGES = Merges(json.loads(read_tokenizer()))
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "1",
    ".",
    "!!",
    "$",
]
EDGE_CASE_FRAGMENTS += ["×", "÷", "ß"]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_to_ids(
    texts: list[str], encoder: PieceEncoder | None = None
) -> list[list[int]]:
    token_ids, offsets = (encoder or PieceEncoder(MERGES.encode_all)).encode(
        [text.encode() for text in texts]
    )
    return [
        token_ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "࢏"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(texts):
    assert encode_to_ids(texts) == list(map(library_ids, texts))


@pytest.mark.parametrize("word", ["a" * 7, "=" * 1001, "ab" * 500, "0" * 33])
def test_merge_skips_stale_entries_for_overlapping_pairs(word):
    assert MERGES.merge(word.encode()) == library_ids(word)


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 0)
    encoder = PieceEncoder(MERGES.encode_all)
    assert [encode_to_ids([text], encoder)[0] for text in ("a b", "b c")] == [
        library_ids("a b"),
        library_ids("b c"),
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [*edge_case_rows(), (1, "before<|endoftext|> after")]
    decoded_df = decode_documents(encode_documents(documents(spark, rows)))
    expected = [
        (doc_id, library_ids(text), len(library_ids(text)), text or "")
        for doc_id, text in rows
    ]
    assert collect_results(
        decoded_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == sort_null_safe(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_ids = library_ids("漢")[:1]
    tokens_df = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,), (partial_ids,)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_documents(tokens_df).collect()] == [
        "ab",
        "",
        REFERENCE_TOKENIZER.decode(partial_ids),
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
