"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1 values. A trigram is encoded by binding its letters: their
vectors are rotated by two, one and zero positions and multiplied element-wise. A text's vector bundles (sums) its
trigram vectors, and a language prototype bundles that language's text vectors. Each text is assigned to the
prototype with the highest cosine similarity.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from flowlantern.llm.arrays import run_start_mask, hash_pairs, counts_to_run_ids
from flowlantern.llm.documents import TextBatchFunc, text_bytes, with_text_columns
from flowlantern.llm.texts import (
    UnicodeTables,
    decoded,
    concat_code_points,
    text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_SLICE_BYTES = 2**19
_TRIGRAMS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages``, each with a unit-norm row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def train_language_profiles(
    docs: DataFrame, *, dimensions: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Train prototypes on all texts with a non-null ``lang`` and at least one letter. Rows are not deduplicated.

    Each task pre-aggregates its texts, so it emits one vector per language however common that language is. Raises
    ValueError if there are more than ``MAX_LANGUAGES`` languages.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrigramEncoder(dimensions, seed)
        totals = defaultdict(int)
        for batch in batches:
            for rows, texts in text_slices(batch["text"], _SLICE_BYTES):
                languages = batch["lang"][rows].dictionary_encode()
                vectors = encoder.bundle(decoded(texts), languages.indices.to_numpy())
                for language, vector in zip(
                    languages.dictionary.to_pylist(), vectors, strict=True
                ):
                    totals[language] += vector.astype(np.int64)
        for language, vector in totals.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes()
    )
    language_vectors = sorted(
        labelled.mapInArrow(sum_by_language, "lang string, vector array<bigint>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_vectors) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([vector for _, vector in language_vectors], float).reshape(
        -1, dimensions
    )
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(language for language, _ in language_vectors), prototypes, seed
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language from the text alone, adding ``lang_pred`` and ``lang_score`` without a shuffle.

    The score is the cosine similarity to the predicted language's prototype, clipped at 0. Ties go to the language
    that sorts first. Texts with no letters, or all texts if ``profiles`` has no languages, get ``und`` and 0.
    """

    def make_predictor() -> TextBatchFunc:
        encoder = TrigramEncoder(profiles.prototypes.shape[1], profiles.seed)

        def predict(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
            if not profiles.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            vectors = encoder.bundle(decoded(texts), np.arange(len(texts))).astype(
                float
            )
            norms = np.linalg.norm(vectors, axis=1)
            dot_products = vectors @ profiles.prototypes.T
            labels = np.where(
                norms > 0,
                np.array(profiles.languages, object)[dot_products.argmax(1)],
                UNDETERMINED,
            )
            return labels.tolist(), np.clip(
                dot_products.max(1) / np.maximum(norms, 1), 0, 1
            ).round(9)

        return predict

    return with_text_columns(
        docs, make_predictor, "lang_pred string, lang_score double", _SLICE_BYTES
    )


class TrigramEncoder:
    """Encodes texts as vectors, ignoring case and collapsing each run of non-letters to a single space."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        unicode = UnicodeTables()
        self._letter_of = np.where(unicode.is_letter, unicode.lower, 0).astype(np.intp)

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return a bit vector per code point (0 denotes a space). A set bit means -1, so XOR acts as multiplication."""
        lanes = np.arange(
            math.ceil(self._dimensions / 64), dtype=np.uint64
        ) + np.uint64(self._seed << 32)
        hashes = hash_pairs(letters.astype(np.uint64)[:, None], lanes)
        return np.unpackbits(
            hashes.view(np.uint8), axis=1, count=self._dimensions
        ).view(np.int8)

    def bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text vectors by group, where ``group_ids`` gives each text's output row.

        Each trigram is weighted by the square root of its count in the text, rounded up, so that frequent trigrams
        do not dominate. The sum is a matrix product of these weights and the distinct trigram vectors.
        """
        vectors = np.zeros((group_ids.max() + 1, self._dimensions), np.float32)
        alphabet, trigrams, text_ids, counts = self._count_trigrams(texts)
        bits = self.letter_bits(alphabet)
        first_bits = np.roll(bits, 2, axis=1)
        second_bits = np.roll(bits, 1, axis=1)
        is_run_start = run_start_mask(trigrams)
        weights = np.ceil(np.sqrt(counts))
        starts = np.append(np.flatnonzero(is_run_start), len(trigrams))
        column = np.cumsum(is_run_start) - 1
        for offset in range(0, len(starts) - 1, _TRIGRAMS_AT_ONCE):
            run_bounds = starts[offset : offset + _TRIGRAMS_AT_ONCE + 1]
            entries = slice(run_bounds[0], run_bounds[-1])
            width = len(run_bounds) - 1
            a, b, c = np.unravel_index(trigrams[run_bounds[:-1]], [len(alphabet)] * 3)
            flat_idx = group_ids[text_ids[entries]] * width + column[entries] - offset
            matrix = (
                np.bincount(flat_idx, weights[entries], len(vectors) * width)
                .reshape(-1, width)
                .astype(np.float32)
            )
            vectors += matrix @ (
                1 - 2 * (first_bits[a] ^ second_bits[b] ^ bits[c])
            ).astype(np.float32)
        return vectors

    def _count_trigrams(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet in use, followed by trigram, text index and count arrays sorted by trigram.

        Each trigram is encoded as an integer with one digit per letter, using the alphabet size as the base.
        """
        code_points, offsets = concat_code_points(["", *texts])
        letters = self._letter_of[code_points]
        is_letter = letters > 0
        symbol_idx = np.flatnonzero(is_letter | run_start_mask(is_letter))
        letters = letters[symbol_idx]
        in_alphabet = np.bincount(letters) > 0
        digits = (np.cumsum(in_alphabet) - 1)[letters]
        base = int(in_alphabet.sum())
        # Assign each trigram to the text of its middle symbol, and drop trigrams centered on a text's trailing space.
        offsets = np.searchsorted(symbol_idx, offsets[1:])
        text_bits = len(texts).bit_length()
        keys = (
            (digits[:-2] * base + digits[1:-1]) * base + digits[2:]
        ) << text_bits | counts_to_run_ids(np.diff(offsets))[:-1]
        boundary_idx = offsets[(offsets > 1) & (offsets < len(symbol_idx))] - 2
        keys = np.sort(np.delete(keys, boundary_idx))
        starts = np.flatnonzero(run_start_mask(keys))
        distinct = keys[starts]
        counts = np.diff(starts, append=len(keys))
        return (
            np.flatnonzero(in_alphabet),
            distinct >> text_bits,
            distinct & (2**text_bits - 1),
            counts,
        )
