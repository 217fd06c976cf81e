"""Build each document's set of word shingles, ordered by ascending document frequency across the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlantern.llm.arrays import (
    as_binaries,
    as_lists,
    counts_to_offsets,
    run_start_mask,
    hash_windows,
    mix64,
    counts_to_run_ids,
    positions_within_runs,
    sum_by_index,
)
from flowlantern.llm.blocks import (
    Block,
    encode_words,
    read_blocks,
    store_blocks,
    apply_with_messages,
    get_word_hashes,
)
from flowlantern.llm.documents import KEY_TYPE, document_key
from flowlantern.llm.parcels import (
    MESSAGE_SCHEMA,
    get_destination,
    decode_messages,
    build_records,
    encode_messages,
    assign_shards,
)
from flowlantern.workspace import IntermediateTables

SHARD_SHINGLES = 2**20

# A 32-bit fingerprint is enough within a shard: a collision only overestimates the frequency of two shingles.
_SIGHTING = np.dtype([("fingerprint", "<u4"), ("documents", "<u2")])
_SETS = f"document {KEY_TYPE}, digest binary, size bigint, shingles array<bigint>, levels array<tinyint>"


def build_shingle_sets(
    docs: DataFrame, steps: IntermediateTables, words: int, percent: int
) -> DataFrame:
    """Return each row's ``document`` key with the ``size`` and 128-bit ``digest`` of its shingle set.

    ``shingles`` holds the hashes of shingles that may also occur in another row, and ``levels`` the log2 of their
    document frequencies. Both are sorted by level, then hash. They are empty if less than ``percent`` percent of
    the set is shared, since the row cannot then reach that similarity with any other.
    """
    blocks, total_size = store_blocks(steps, docs, document_key(), encode_words)
    n_shards = max(1, math.ceil(total_size / SHARD_SHINGLES))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            distinct_shingles, _, shingle_idx = _extract_shingles(block, words)
            doc_counts = np.minimum(np.bincount(shingle_idx), 2**16 - 1)
            partial_counts = build_records(
                _SIGHTING, distinct_shingles.astype(np.uint32), doc_counts
            )
            yield encode_messages(
                partial_counts,
                assign_shards(distinct_shingles, n_shards),
                block.address,
            )

    def compute_levels(shard: pa.Table) -> pa.Table:
        partial_counts, senders = decode_messages(shard, _SIGHTING)
        fingerprints, inverse = np.unique(
            partial_counts["fingerprint"], return_inverse=True
        )
        levels = np.log2(
            sum_by_index(inverse, partial_counts["documents"], len(fingerprints))
        ).astype(np.int8)
        return pa.Table.from_batches(
            [encode_messages(levels[inverse], senders, get_destination(shard))]
        )

    def build_block_sets(block: Block, responses: pa.Table) -> pa.Table:
        distinct_shingles, row_idx, shingle_idx = _extract_shingles(block, words)
        shingles = distinct_shingles[shingle_idx]
        levels = decode_messages(responses, np.int8)[0][shingle_idx]
        n_rows = len(block.rows)
        sizes = np.bincount(row_idx, minlength=n_rows)
        digests = np.zeros((n_rows, 2), np.uint64)
        for half, hashes in enumerate((shingles, mix64(shingles))):
            digests[sizes > 0, half] = np.add.reduceat(
                hashes, counts_to_offsets(sizes[sizes > 0])[:-1]
            )
        is_candidate = (
            100 * sum_by_index(row_idx, levels > 0, n_rows) >= percent * sizes
        )
        shared_idx = np.flatnonzero((levels > 0) & is_candidate[row_idx])
        shared_idx = shared_idx[np.lexsort((levels[shared_idx], row_idx[shared_idx]))]
        offsets = np.searchsorted(row_idx[shared_idx], np.arange(n_rows + 1))
        return pa.table(
            {
                "document": block.rows,
                "digest": as_binaries(digests.ravel(), 2 * np.arange(n_rows + 1)),
                "size": sizes,
                "shingles": as_lists(shingles[shared_idx].view(np.int64), offsets),
                "levels": as_lists(levels[shared_idx], offsets),
            }
        )

    levels = steps.store(
        blocks.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA)
        .groupBy("address")
        .applyInArrow(compute_levels, MESSAGE_SCHEMA)
    )
    shingle_sets = steps.store(
        apply_with_messages(blocks, levels, build_block_sets, _SETS)
    )
    steps.release(blocks, levels)
    return shingle_sets


def _extract_shingles(
    block: Block, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, and its sorted distinct (row, shingle index) pairs as two arrays.

    Each text is zero-padded, so a non-empty text with too few words yields a single padded shingle.
    """
    lengths = block.content["lengths"]
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    row_idx = counts_to_run_ids(counts)
    hashes = hash_windows(get_word_hashes(block, np.zeros(words - 1, np.uint64)), words)
    distinct_shingles, inverse = np.unique(
        hashes[
            counts_to_offsets(lengths + words - 1)[row_idx]
            + positions_within_runs(counts)
        ],
        return_inverse=True,
    )
    pairs = np.sort(row_idx << 32 | inverse)
    pairs = pairs[run_start_mask(pairs)]
    return distinct_shingles, pairs >> 32, pairs & 0xFFFFFFFF
