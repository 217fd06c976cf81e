"""Scores texts for toxicity after reversing obfuscation intended to evade filters.

The features are the terms of the deobfuscated text: its words and their stems. Spark selects the terms associated with
the toxic label (stored as ``cues``), and a sparse logistic regression weights them, so the toxic vocabulary is learned
from the labels in any language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    try_divide,
    xxhash64,
)

from flowlantern.llm.arrays import (
    HashIndex,
    as_lists,
    run_start_mask,
    hash_spans,
    counts_to_run_ids,
    sum_by_index,
    find_true_runs,
)
from flowlantern.llm.character_model import train_character_model
from flowlantern.llm.deobfuscation import Deobfuscator
from flowlantern.llm.documents import TextBatchFunc, text_bytes, with_text_columns
from flowlantern.llm.texts import (
    UnicodeTables,
    decoded,
    concat_code_points,
    row_ranges,
    text_slices,
)
from flowlantern.workspace import IntermediateTables

# Lengths of the word prefixes used as stems.
STEM_LENGTHS = (4, 5, 7)
# A term must occur in at least MIN_SUPPORT toxic texts, at a rate at least MIN_LIFT times its rate in clean texts.
MIN_SUPPORT, MIN_LIFT = 2, 3.0

_COUNT_BATCH_BYTES = 2**22
_FIT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, the selected term hashes (``cues``) with their ``weights``, a length weight and a bias."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated text, which is empty for null text."""
    costs = docs.sparkSession.sparkContext.broadcast(character_costs)

    def make_batch_func() -> TextBatchFunc:
        deobfuscator = Deobfuscator(costs.value)
        return lambda texts: [deobfuscator.restore(decoded(texts))]

    return with_text_columns(docs, make_batch_func, "restored string")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 30_000,
    max_terms: int = 1024,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Train the character model on all ``docs``, and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is fitted on at most ``max_labelled`` labelled documents, sampled by a hash of their ids, using the
    ``max_terms`` most informative terms. These two limits bound how much data is broadcast and collected.
    ``l1_penalty`` regularises the term weights, which suppresses terms that co-occur with toxic ones only by chance.

    Null ids and labels are ignored, an id with conflicting labels is toxic, and duplicate rows count once. If there
    are no toxic examples, all texts score below 0.5.
    """
    intermediates = IntermediateTables(docs.sparkSession, "toxicity")
    costs = train_character_model(docs)
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    matched_labels = deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = intermediates.store(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    # Keep one text per id, so that max_labelled also limits the row count.
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = intermediates.store(
        deobfuscate_texts(labelled, costs).select(
            "doc_id", "toxic", col("restored").alias("text")
        )
    )
    terms = _select_top_terms(examples, max_terms)

    def make_batch_func() -> TextBatchFunc:
        unicode = UnicodeTables()
        vocabulary = HashIndex(terms)

        def extract_features(
            texts: list[bytes],
        ) -> tuple[pa.Array, pa.Array, np.ndarray]:
            text_idx, term_idx, values, lengths = _build_term_features(
                decoded(texts), unicode, vocabulary
            )
            offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
            return (
                as_lists(term_idx.astype(np.int32), offsets),
                as_lists(values.astype(np.float32), offsets),
                lengths,
            )

        return extract_features

    features = with_text_columns(
        examples,
        make_batch_func,
        "cues array<int>, strengths array<float>, length double",
    )
    weights = _fit_logistic_regression(
        features.drop("text").toArrow().sort_by("doc_id"), len(terms), l1_penalty
    )
    intermediates.release(sampled_labels, examples)
    nonzero_idx = np.flatnonzero(weights[:-2])
    return ToxicityModel(
        costs, terms[nonzero_idx], weights[nonzero_idx], *weights[-2:].tolist()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the full deobfuscated text. Requires no shuffle.

    A null or empty text is scored as a text with no matching terms.
    """
    costs = docs.sparkSession.sparkContext.broadcast(model.character_costs)
    terms = model.cues
    weights = model.weights
    length_weight = model.length_weight
    bias = model.bias

    def make_batch_func() -> TextBatchFunc:
        deobfuscator = Deobfuscator(costs.value)
        vocabulary = HashIndex(terms)

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            text_idx, term_idx, values, lengths = _build_term_features(
                deobfuscator.restore(decoded(texts)), deobfuscator.unicode, vocabulary
            )
            return [
                _sigmoid(
                    np.bincount(text_idx, weights[term_idx] * values, len(texts))
                    + length_weight * lengths
                    + bias
                )
            ]

        return score_batch

    return with_text_columns(docs, make_batch_func, "toxicity double")


def _extract_terms(
    texts: Sequence[str], unicode: UnicodeTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and each text's word count."""
    code_points, offsets = concat_code_points(texts)
    lowercased, (starts, ends) = unicode.caseless(code_points), find_true_runs(
        unicode.is_letter[code_points]
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_idx = counts_to_run_ids(word_counts)
    terms = [(text_idx, hash_spans(lowercased, starts, ends))]
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > length)
        terms.append(
            (
                text_idx[longer_words],
                hash_spans(
                    lowercased, starts[longer_words], starts[longer_words] + length
                ),
            )
        )
    return *map(np.concatenate, zip(*terms, strict=True)), word_counts


def _build_term_features(
    texts: Sequence[str], unicode: UnicodeTables, vocabulary: HashIndex
) -> tuple[np.ndarray, ...]:
    """Return sparse (text index, term index, sqrt term frequency) entries sorted by text, and per-text length features."""
    text_idx, hashes, word_counts = _extract_terms(texts, unicode)
    positions, term_idx = vocabulary.find(hashes)
    pairs, counts = np.unique(text_idx[positions] << 32 | term_idx, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, np.sqrt(counts), np.sqrt(word_counts) / 30


def _select_top_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the terms most predictive of the label by likelihood ratio, breaking ties by the smaller hash."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unicode = UnicodeTables()
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in row_ranges(batch["text"], _COUNT_BATCH_BYTES)
        ):
            extracted = [
                (rows.start, *_extract_terms(decoded(texts), unicode))
                for rows, texts in text_slices(chunk["text"])
            ]
            encoded = pa.array(
                np.concatenate([hashes for _, _, hashes, _ in extracted]).view(np.int64)
            ).dictionary_encode()
            text_idx = np.concatenate(
                [first_row + text_idx for first_row, text_idx, _, _ in extracted]
            )
            pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy())
            pairs = pairs[run_start_mask(pairs)]
            term_idx = pairs & 0xFFFFFFFF
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
            num_terms = len(encoded.dictionary)
            counts = {
                "toxic": sum_by_index(term_idx, is_toxic, num_terms),
                "clean": sum_by_index(term_idx, ~is_toxic, num_terms),
            }
            yield pa.record_batch({"cue": encoded.dictionary, **counts})

    def entropy(first: Column, second: Column) -> Column:
        return -sum(
            coalesce(count * log(try_divide(count, first + second)), lit(0))
            for count in (first, second)
        )

    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = examples.agg(count_if(toxic), count_if(~toxic)).first()
    top_terms = (
        examples.select("toxic", text_bytes())
        .mapInArrow(count_doc_frequencies, "cue bigint, toxic bigint, clean bigint")
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic >= MIN_SUPPORT)
            & (toxic * total_clean >= MIN_LIFT * clean * total_toxic)
        )
        .orderBy(
            entropy(toxic, clean) + entropy(total_toxic - toxic, total_clean - clean),
            "cue",
        )
        .limit(max_terms)
    )
    return np.array([row.cue for row in top_terms.collect()], np.int64).view(np.uint64)


def _fit_logistic_regression(
    examples: pa.Table, num_terms: int, l1_penalty: float
) -> np.ndarray:
    """Fit with projected Adam, and return the non-negative term weights followed by the length weight and the bias."""
    text_idx = counts_to_run_ids(pc.list_value_length(examples["cues"]).to_numpy())
    term_idx, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "strengths")
    )
    # Append one empty, non-toxic example to keep the bias finite, and negative when the labels carry no information.
    lengths, labels = (
        np.append(examples[name].to_numpy(), 0) for name in ("length", "toxic")
    )
    weights, first_moment, second_moment = np.zeros((3, num_terms + 2))
    for step in range(1, _FIT_STEPS + 1):
        logits = (
            np.bincount(text_idx, weights[term_idx] * values, len(labels))
            + weights[-2] * lengths
            + weights[-1]
        )
        errors = _sigmoid(logits) - labels
        gradients = (
            np.bincount(term_idx, errors[text_idx] * values, num_terms) + l1_penalty
        )
        gradients = np.append(gradients, [errors @ lengths + weights[-2], errors.sum()])
        first_moment = 0.9 * first_moment + 0.1 * gradients
        second_moment = 0.95 * second_moment + 0.05 * gradients**2
        weights -= (
            0.3
            * (1 - step / (_FIT_STEPS + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights[:-2], 0, out=weights[:-2])
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
