"""A character 4-gram model of the words in a corpus. Model size is fixed, regardless of corpus size."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlantern.llm.documents import text_bytes
from flowlantern.llm.texts import (
    UnicodeTables,
    decoded,
    concat_code_points,
    text_slices,
)

# The symbols are the word boundary (0), a to z, and five buckets shared by all other letters.
SYMBOL_BITS, ORDER = 5, 4
SYMBOLS = 2**SYMBOL_BITS

_LATIN_END = 0x250


def build_symbol_table(unicode: UnicodeTables) -> np.ndarray:
    """Build a lookup table from code point to symbol, folding case and stripping accents from Latin letters."""
    folded = unicode.lower.copy()
    folded[:_LATIN_END] = [
        ord(unicodedata.normalize("NFD", chr(code_point))[0])
        for code_point in folded[:_LATIN_END].tolist()
    ]
    symbols = np.where(
        (folded >= ord("a")) & (folded <= ord("z")), folded % SYMBOLS, 27 + folded % 5
    )
    return (symbols * unicode.is_letter).astype(np.uint8)


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train on all texts and return each symbol's negative log probability, in nats, given the previous three.

    A 4-gram's index is its symbols read as base-``SYMBOLS`` digits, left-padded with boundaries at word starts.
    Lower orders are interpolated by Witten-Bell smoothing, so an empty corpus gives a uniform distribution.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = build_symbol_table(UnicodeTables())
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                np.add.at(
                    counts,
                    _encode_ngrams(symbol_table[concat_code_points(decoded(texts))[0]]),
                    1,
                )
        ngrams = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts_df = docs.select(text_bytes()).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("count")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    counts, probabilities = counts.reshape([SYMBOLS] * ORDER), np.full(
        SYMBOLS, 1 / SYMBOLS
    )
    for num_summed_axes in reversed(range(ORDER)):
        marginals = counts.sum(tuple(range(num_summed_axes)))
        num_distinct = np.maximum(np.count_nonzero(marginals, -1, keepdims=True), 1)
        probabilities = (marginals + num_distinct * probabilities) / (
            marginals.sum(-1, keepdims=True) + num_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode the 4-gram ending at each symbol as an integer. A boundary following a boundary encodes to 0."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged = np.roll(symbols, lag)
        in_word &= lagged > 0
        ngrams |= (lagged * in_word).astype(np.int32) << SYMBOL_BITS * lag
    return ngrams
