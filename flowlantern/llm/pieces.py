"""Byte-level BPE vocabulary utilities and a per-task cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from flowlantern.llm.arrays import as_binaries, counts_to_offsets, from_binaries
from flowlantern.llm.texts import decoded

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SLICE_BYTES = 2**22
MAX_TOKENIZER_BYTES = 2**26

_CLOSING_MARKS = b".,;:!?#$%&*"
_MEMO_PIECES, _MEMO_BYTES = 800_000, 2**24


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON of a plain byte-level BPE tokenizer, defaulting to the one in ``$TOKENIZER_DIR``.

    Only the calling process reads the file. Raises ValueError for any other kind of tokenizer.
    """
    text = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )
    if len(text) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"a tokenizer of over {MAX_TOKENIZER_BYTES} bytes is too large to broadcast"
        )
    spec = json.loads(text)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            set(token["content"].encode()) & set(b" " + _CLOSING_MARKS)
            for token in spec["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return text


def build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def build_token_bytes(spec: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    to_bytes = str.maketrans(build_byte_decoder())
    by_id = {
        token_id: token.translate(to_bytes).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
    }
    by_id |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]


class PieceEncoder:
    """Splits texts into pieces at guaranteed token boundaries and caches each piece's token ids.

    ``encode_pieces`` must map a string array to a binary array of token ids, packed as little-endian 32-bit integers.
    """

    def __init__(self, encode_pieces: Callable[[pa.Array], pa.Array]):
        self._encode_pieces = encode_pieces
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if len(self._pieces) > _MEMO_PIECES or self._pieces.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since the pieces seen first tend to be the most frequent.
            self._pieces, self._ids = (
                cached[: len(cached) // 2] for cached in (self._pieces, self._ids)
            )
        texts = [text.encode() for text in decoded(texts)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = counts_to_offsets(list(map(len, texts)))
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, as_binaries(data, split_points)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_pieces(self._pieces[num_cached:].cast(pa.string())),
            ]
        )
        token_ids, piece_offsets = from_binaries(
            self._ids.take(dict_encoded.indices[num_cached:]), np.dtype("<i4")
        )
        return token_ids, piece_offsets[np.searchsorted(split_points, text_offsets)]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which text can be split without changing its tokenization.

    Splits fall before a space adjacent to a visible character, and between a letter and one of ``_CLOSING_MARKS``.
    Only ASCII and Latin-1 characters are recognised; other text simply produces longer pieces.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # All characters with UTF-8 lead byte 0xC3 are letters, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_split_point[1:-1] = is_space[1:] & (is_visible | is_letter)[:-1]
    is_split_point[:-2] |= is_space[:-1] & is_visible[1:]
    word_ends = np.flatnonzero(is_letter[:-1] & is_visible[1:] & ~is_letter[1:]) + 1
    is_split_point[word_ends[np.isin(data[word_ends], list(_CLOSING_MARKS))]] = True
    return is_split_point
