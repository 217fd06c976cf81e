"""Byte-pair encoding and decoding. The encoder uses a priority queue of merge ranks over a doubly linked list."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from flowlantern.llm.arrays import as_lists, from_binaries
from flowlantern.llm.documents import TextBatchFunc, with_text_columns
from flowlantern.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceEncoder,
    build_byte_decoder,
    read_tokenizer,
    build_token_bytes,
)

# Splits text into words for byte-level BPE. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No Unicode version adds letters or digits below this code point.
_STABLE_UNICODE_LIMIT = "\u0370"
_NONE = -1
_DECODE_BATCH_ROWS = 256


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token that appears in the text maps to its own ID. Null or empty text yields no IDs. Needs no shuffle.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def build_encoder() -> TextBatchFunc:
        encoder = PieceEncoder(Merges(json.loads(tokenizer.value)).encode_all)

        def encode(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
            ids, offsets = encoder.encode(texts)
            return as_lists(ids, offsets), np.diff(offsets)

        return encode

    return with_text_columns(
        docs, build_encoder, "token_ids array<int>, n_tokens bigint", PIECE_SLICE_BYTES
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``decoded`` by concatenating the vocabulary strings of ``token_ids``, including special tokens.

    Null and unknown IDs are skipped, a null list yields an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = encoded_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(
            [*build_token_bytes(json.loads(tokenizer.value)), b""], pa.large_binary()
        )
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield _decode_token_ids(
                    batch[start : start + _DECODE_BATCH_ROWS], token_bytes
                )

    return encoded_df.withColumn("decoded", decode(col("token_ids").cast("array<int>")))


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy().view(np.uint32)
    data, token_offsets = from_binaries(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1)), np.uint8
    )
    ends = token_offsets[
        np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    return pa.array(
        [str(text, "utf-8", "replace") for text in np.split(data, ends[:-1])],
        pa.string(),
    )


class Merges:
    """BPE encoder built from the merge rules of a tokenizer file."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        # Merge ranks indexed by left symbol, then right symbol. The last entry is for the ``_NONE`` sentinel.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 2)
        ]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._merged = [vocabulary[left + right] for left, right in pairs]
        self._byte_ids = {
            byte: vocabulary[character]
            for character, byte in build_byte_decoder().items()
        }
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words_are_plain = not any(map(str.isalpha, self._special_ids))
        self._word = regex.compile(_PRETOKENIZE_PATTERN)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of packed 32-bit token IDs."""
        return pa.array(
            [array("i", self.encode(text)).tobytes() for text in texts.to_pylist()],
            pa.binary(),
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token IDs."""
        if (
            text.isascii()
            and text.removeprefix(" ").isalpha()
            and self._words_are_plain
        ):
            return self.merge(text.encode())
        ids = []
        for segment in self._specials.split(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
            else:
                for word in self._words(segment):
                    ids += self.merge(word.encode())
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Apply the lowest-rank merge, leftmost first, until none remain. Runs in O(n log n).

        Each heap entry packs a rank and a position into one integer. Deletion is lazy: an entry stays in the heap
        when a neighbour changes, and is skipped as stale if the pair at its position no longer has its rank.
        """
        ranks, merged_ids = self._ranks, self._merged
        symbols = [*map(self._byte_ids.__getitem__, word), _NONE]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            rank << 32 | pos
            for pos in range(len(word) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> 32, entry & 0xFFFFFFFF
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            symbols[pos] = merged_id = merged_ids[rank]
            symbols[second_pos] = _NONE
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, rank << 32 | left)
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, rank << 32 | pos)
        return [symbol for symbol in symbols if symbol != _NONE]

    def _words(self, text: str) -> list[str]:
        if (
            text.isascii()
            or max(text) < _STABLE_UNICODE_LIMIT
            or "Cn" not in map(unicodedata.category, text)
        ):
            return self._word.findall(text)
        # Unicode versions differ on recently added characters, so classify those with the tokenizer's own tables.
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
