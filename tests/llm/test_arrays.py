"""Hashing and packing inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlantern.llm.arrays import distinct_hashes
from flowlantern.llm.parcels import pack, decode_messages, encode_messages, unpack
from flowlantern.llm.texts import row_ranges, hash_words
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.text("aAb\x00é \n\t", max_size=40), min_size=1))
def test_words_hash_alike_exactly_if_they_are_equal(texts):
    hashes, counts = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist(), strict=True)))
    )


def test_long_words_that_defeat_polynomial_hashes_differ():
    word = bytes(97 + place.bit_count() % 2 for place in range(2**14))
    first, second = hash_words([word, word.translate(bytes.maketrans(b"ab", b"ba"))])[0]
    assert first != second


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_distinct_hashes_are_those_of_numpy_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    for found, expected in zip(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True), strict=True
    ):
        np.testing.assert_array_equal(found, expected)


def test_packed_arrays_come_back_as_they_were():
    arrays = {
        "small": np.arange(300),
        "signed": np.array([-1, 2**40]),
        "hashes": np.array([2**64 - 1], np.uint64),
        "none": np.empty(0, np.int64),
        "grid": np.ones((2, 3), np.float32),
    }
    for name, values in unpack(pack(arrays)).items():
        np.testing.assert_array_equal(values, arrays[name], strict=True)


def test_parcels_are_read_in_the_order_of_their_senders():
    rows = [
        encode_messages(np.array([sender, sender + 1]), np.array([7, 7]), sender)
        for sender in (30, 10, 20)
    ]
    records, senders = decode_messages(pa.Table.from_batches(rows), np.int64)
    assert (records.tolist(), senders.tolist()) == (
        [10, 11, 20, 21, 30, 31],
        [10, 10, 20, 20, 30, 30],
    )


def test_slices_hold_every_text_once():
    texts = pa.array([b"", b"x" * 5000, *[b"y" * 100] * 50, b""])
    assert [
        row for rows in row_ranges(texts, 1000) for row in range(len(texts))[rows]
    ] == list(range(len(texts)))
