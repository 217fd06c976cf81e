"""Utilities for processing batches of texts as flat arrays, in slices that fit in the CPU cache."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlantern.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    hash_spans,
    find_true_runs,
)

SLICE_BYTES = 2**18
# Per-row overhead added to each text's size, which limits the number of empty texts in a slice.
_ROW_BYTES = 256


def row_ranges(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into balanced row ranges of up to about ``target_bytes`` each, not counting their last text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    if len(texts):
        num_slices = -(-offsets[-1] // target_bytes)
        boundaries = [
            *np.flatnonzero(
                run_start_mask(offsets[:-1] * num_slices // offsets[-1])
            ).tolist(),
            len(texts),
        ]
        yield from map(slice, boundaries, boundaries[1:])


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each of the batch's ``row_ranges`` together with its texts."""
    return ((rows, texts[rows].to_pylist()) for rows in row_ranges(texts, target_bytes))


def decoded(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, replacing invalid sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]


def concat_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, and return the bytes and the text offsets."""
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), counts_to_offsets(
        [len(text) + 1 for text in texts]
    )


def concat_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, and return the code points and the text offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points.astype(np.intp), counts_to_offsets(
        [len(text) + 1 for text in texts]
    )


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and each text's word count. Splits on ASCII whitespace and lowercases only A-Z."""
    data, offsets = concat_bytes([text.lower() for text in texts])
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


class UnicodeTables:
    """Lookup tables indexed by code point. They take several milliseconds to build, so create them once per task."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.view("<U1")
        self.is_letter = np.char.isalpha(characters)
        self.is_digit = np.char.isdecimal(characters)
        self.is_upper = np.char.isupper(characters)
        self.lower = code_points.copy()
        self.lower[self.is_upper] = [
            ord(character.lower()[0])
            for character in characters[self.is_upper].tolist()
        ]

    def marks(self, characters: str) -> np.ndarray:
        """Return a boolean lookup table that is True for the given characters."""
        table = np.zeros(len(self.lower), bool)
        table[list(map(ord, characters))] = True
        return table

    def caseless(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase the code points and XOR-fold them to 16 bits, which halves the cost of hashing."""
        lower = self.lower[code_points]
        return (lower ^ (lower >> 16 << 11)).astype(np.uint16)
