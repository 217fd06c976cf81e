"""Detects benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalized to templates, and windows of template tokens are joined on their hashes. Windows that
match an item at the same document offset form an alignment. An alignment is accepted if its slots are consistent:
values that repeat in the item repeat in the document, and distinct values stay distinct. A window with unchanged
slots is a verbatim match and is accepted regardless of its context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowlantern.llm.arrays import as_lists
from flowlantern.llm.documents import (
    KEY_TYPE,
    document_key,
    text_bytes,
    join_document_results,
)
from flowlantern.llm.templates import Canonicaliser, Templates
from flowlantern.llm.texts import decoded, text_slices
from flowlantern.operators.joins import join_lookup
from flowlantern.workspace import IntermediateTables

WINDOW_TOKENS = 8

# The Bloom filter drops most corpus windows before the join. Its size is fixed at 4 MiB for any benchmark.
_BLOOM_FILTER_BITS = 2**25
_WINDOW_SCHEMA = "window bigint, place bigint, slots array<bigint>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_TOKENS,
    min_item_tokens: int = 6,
    min_coverage: float = 0.5,
    enough_tokens: int = 20,
    verbatim_tokens: int = 13,
    min_consistency: float = 0.75,
    match_ends: bool = False,
) -> DataFrame:
    """Return one row per ``document`` and matching ``item_id`` from ``benchmark`` (``item_id``, ``text``).

    A document matches an item if its consistent alignments cover at least ``min_coverage`` of the item's tokens, or
    at least ``enough_tokens`` tokens. An alignment's consistency is the smaller of the two sides' distinct slot value
    counts, divided by the number of distinct value pairs, so a one-to-one substitution scores 1.
    An item of any length also matches if verbatim windows cover at least ``verbatim_tokens`` of its tokens.

    Use ``match_ends`` for texts that have been through line deduplication: an item's first and last lines then count
    as the whole item if they appear consecutively and verbatim.

    The result also has ``doc_id``, ``coverage`` and ``reparameterised``, which is true if slot values were changed.
    An item shorter than ``window`` must appear in full. Null and empty items, and those with fewer than
    ``min_item_tokens`` words and numbers, are too generic to match. Items that fall below that length only as
    templates, and windows that are more than two-thirds slots, match only with their original values.
    """
    steps = IntermediateTables(docs.sparkSession, "decontamination")
    item_windows_df = steps.store(
        _extract_item_windows(benchmark, window, min_item_tokens, match_ends)
    )
    candidates_df = steps.store(
        _extract_candidate_windows(docs, item_windows_df, min(window, min_item_tokens))
    )
    is_verbatim = col("item_slots") == col("slots")
    matches_df = join_lookup(
        candidates_df, item_windows_df, ["window"], spread_by="document"
    ).filter(col("whole") | is_verbatim)
    slot_bindings = F.filter("bindings", lambda binding: binding["item_slots"] != 0)
    positions = sequence("item_place", col("item_place") + size("slots") - 1)
    alignments_df = (
        matches_df.groupBy(
            "document",
            "item_id",
            "form",
            "item_tokens",
            col("place") - col("item_place"),
        )
        .agg(
            _collect_array_union(positions).alias("covered"),
            _collect_array_union(when(is_verbatim, positions)).alias("unchanged"),
            flatten(collect_set(arrays_zip("item_slots", "slots"))).alias("bindings"),
        )
        .withColumn("bindings", slot_bindings)
    )
    item_values = col("bindings.item_slots")
    doc_values = col("bindings.slots")
    pair_hashes = transform("bindings", lambda binding: xxhash64(binding))
    is_consistent = least(
        _kinds(item_values), _kinds(doc_values)
    ) >= min_consistency * _kinds(pair_hashes)
    best_matches_df = (
        alignments_df.withColumn("consistent", is_consistent)
        .filter(col("consistent") | (size("unchanged") > 0))
        .groupBy("document", "item_id", "form", "item_tokens")
        .agg(
            size(
                _collect_array_union(
                    when(col("consistent"), col("covered")).otherwise(col("unchanged"))
                )
            ).alias("tokens"),
            (size(_collect_array_union(col("unchanged"))) >= verbatim_tokens).alias(
                "quoted"
            ),
            bool_or(col("consistent") & (item_values != doc_values)).alias(
                "reparameterised"
            ),
        )
        .withColumn("coverage", col("tokens") / col("item_tokens"))
        .filter(
            col("quoted")
            | (col("coverage") >= min_coverage)
            | (col("tokens") >= enough_tokens)
        )
        .groupBy("document", "item_id")
        .agg(
            F.max(
                struct("coverage", (~col("reparameterised")).alias("verbatim"))
            ).alias("best")
        )
    )
    is_reparameterised = ~col("best.verbatim")
    return steps.store(
        best_matches_df.select(
            "document",
            "document.doc_id",
            "item_id",
            "best.coverage",
            is_reparameterised.alias("reparameterised"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, their maximum ``coverage``, and ``reparameterised``.

    Clean documents, including null or empty ones, get false, no IDs and 0. See ``find_contamination`` for ``options``.
    """
    contamination_df = (
        find_contamination(docs, benchmark, **options)
        .groupBy("document")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "coverage": coalesce(result["coverage"], lit(0.0)),
            "reparameterised": coalesce(result["reparameterised"], lit(False)),
        }

    return join_document_results(docs, contamination_df, build_columns, few=True)


def _extract_item_windows(
    benchmark: DataFrame, window: int, min_tokens: int, match_ends: bool
) -> DataFrame:
    """Extract windows from each item as written and in lowercase, so that lowercased copies also match."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, templates in _iter_templates(batches):
            lengths = np.diff(templates.bounds)
            items = rows.append_column("item_tokens", pa.array(lengths))
            widths = np.where(
                templates.word_counts < min_tokens, 0, np.minimum(lengths, window)
            )
            for width in np.unique(widths[widths > 0]).tolist():
                hashes = templates.windows(width, exact=width < min(window, min_tokens))
                positions = np.flatnonzero(
                    np.repeat(widths == width, lengths)[: len(hashes)]
                )
                yield _build_window_batch(items, templates, hashes, positions, width)

    texts_df = benchmark.select("item_id", lit(True).alias("whole"), "text")
    if match_ends:
        outer_lines = regexp_replace("text", r"(?s)\n.*\n", "\n")
        texts_df = texts_df.union(
            benchmark.filter(outer_lines != col("text")).select(
                "item_id", lit(False), outer_lines
            )
        )
    variants_df = texts_df.withColumn(
        "text", explode(array("text", lower("text")))
    ).distinct()
    schema = f"item_id {dict(variants_df.dtypes)['item_id']}, whole boolean, form bigint, item_tokens bigint, {_WINDOW_SCHEMA}"
    windows_df = variants_df.select(
        "item_id", "whole", xxhash64("text").alias("form"), text_bytes()
    ).mapInArrow(extract_windows, schema)
    return windows_df.withColumnsRenamed({"place": "item_place", "slots": "item_slots"})


def _extract_candidate_windows(
    docs: DataFrame, item_windows_df: DataFrame, min_template_width: int
) -> DataFrame:
    """Extract the document windows that pass a Bloom filter built from ``item_windows_df``."""
    widths = [
        width
        for (width,) in item_windows_df.select(size("item_slots")).distinct().collect()
    ]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df)
    )

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bits = hashes.view(np.int64) & (_BLOOM_FILTER_BITS - 1)
        return (bloom.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).view(bool)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, templates in _iter_templates(batches):
            for width in widths:
                hashes = templates.windows(width, exact=width < min_template_width)
                positions = np.flatnonzero(is_bit_set(hashes))
                yield _build_window_batch(
                    rows,
                    templates,
                    hashes,
                    positions[is_bit_set(hashes[positions] >> np.uint64(32))],
                    width,
                )

    keyed_df = docs.select(document_key().alias("document"), text_bytes())
    return keyed_df.mapInArrow(
        extract_windows, f"document {KEY_TYPE}, {_WINDOW_SCHEMA}"
    )


def _build_bloom_filter(item_windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits per window, one from each half of its hash."""
    hash_halves = explode(array("window", shiftrightunsigned("window", 32))).alias(
        "half"
    )
    bits_df = item_windows_df.select(hash_halves).select(
        col("half").bitwiseAND(_BLOOM_FILTER_BITS - 1).cast("int").alias("bit")
    )
    nonzero_words = (
        bits_df.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_BITS // 64, "<i8")
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset.view(np.uint8)


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Templates]]:
    canonicaliser = Canonicaliser()
    for batch in batches:
        for row_range, texts in text_slices(batch["text"]):
            yield batch[row_range].drop_columns(["text"]), canonicaliser.templates(
                decoded(texts)
            )


def _build_window_batch(
    rows: pa.RecordBatch,
    templates: Templates,
    hashes: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    positions, row_indices, slot_values = templates.usable(positions, width)
    return (
        rows.take(row_indices)
        .append_column("window", pa.array(hashes[positions].view(np.int64)))
        .append_column("place", pa.array(positions - templates.bounds[row_indices]))
        .append_column(
            "slots",
            as_lists(
                slot_values.view(np.int64).ravel(),
                width * np.arange(len(positions) + 1),
            ),
        )
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _kinds(values: Column) -> Column:
    return size(array_distinct(values))
