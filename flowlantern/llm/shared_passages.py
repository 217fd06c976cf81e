"""Extract passages that may contain duplicate substrings, grouped so that equal substrings are always co-located.

The *minimizer* of a string is the minimum hash over its substrings of a shorter, fixed length, so equal strings
have equal minimizers. A corpus-wide count tells each block which of its minimizers also occur in another document,
and assigns each a group: the corpus region of its first occurrence. Consecutive substrings in the same group form
a passage, so a long duplicate stays contiguous and lands in the same partition as its original. Substrings that
are known to be unique are then filtered out of each group.

The higher a minimizer's document frequency, the smaller its regions, which bounds the group size. For the most
frequent minimizers, each substring becomes its own passage, grouped by content so that duplicates collapse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from flowlantern.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    run_start_mask,
    distinct_hashes,
    sliding_uint64,
    from_binaries,
    hash_pairs,
    mix64,
    counts_to_run_ids,
    positions_within_runs,
    sum_by_index,
)
from flowlantern.llm.blocks import Block, read_blocks, store_blocks, apply_with_messages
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

# Approximate maximum bytes per group, and bytes of text per shard when counting minimizers.
GROUP_BYTES, CENSUS_BYTES = 2**22, 2**23

# Granularity of the offsets reported within a block, and maximum span of a region or passage.
_UNIT_BYTES, _LONGEST_BYTES = 2**7, 2**12
_SIGHTING = np.dtype([("fingerprint", "<u4"), ("unit", "<u2"), ("documents", "<u2")])
_PASSAGE = f"document {KEY_TYPE}, group bigint, start bigint, content binary"
_UNSHARED, _BY_CONTENT = 0, 1
_STRINGS_AT_ONCE = 2**15
# Odd multipliers for mixing eight bytes into a hash.
_SPREAD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def find_shared_passages(
    docs: DataFrame, steps: IntermediateTables, length: int
) -> DataFrame:
    """Return candidate passages with columns ``document``, ``start``, ``content`` and ``group``.

    If two documents share a substring of ``length`` bytes, both occurrences fall within passages of the same group.
    """
    blocks, total_bytes = store_blocks(steps, docs, document_key(), _encode_bytes)
    n_shards = max(1, math.ceil(total_bytes / CENSUS_BYTES))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            minimizers, inverse, row_idx, starts, _ = _find_minimizer_runs(
                block, length
            )
            first_offsets = np.full(len(minimizers), len(block.content["bytes"]))
            np.minimum.at(first_offsets, inverse, starts)
            pairs = np.sort(inverse << 32 | row_idx)
            doc_counts = np.minimum(
                np.bincount(pairs[run_start_mask(pairs)] >> 32), 2**16 - 1
            )
            unit_offsets = (first_offsets // _UNIT_BYTES).astype(np.uint16)
            partial_counts = build_records(
                _SIGHTING, minimizers.astype(np.uint32), unit_offsets, doc_counts
            )
            yield encode_messages(
                partial_counts, assign_shards(minimizers, n_shards), block.address
            )

    def extract_passages(block: Block, responses: pa.Table) -> pa.Table:
        _, inverse, row_idx, starts, ends = _find_minimizer_runs(block, length)
        groups = decode_messages(responses, np.uint32)[0][inverse]
        is_run_start = run_start_mask(groups) | run_start_mask(row_idx)
        first_idx, last_idx = (
            np.flatnonzero(mask & (groups != _UNSHARED))
            for mask in (is_run_start, np.roll(is_run_start, -1))
        )
        row_idx, groups, starts, ends = (
            row_idx[first_idx],
            groups[first_idx],
            starts[first_idx],
            ends[last_idx],
        )
        strides = np.where(groups == _BY_CONTENT, 1, _LONGEST_BYTES)
        counts = -((starts - ends) // strides)
        run_idx = counts_to_run_ids(counts)
        starts = starts[run_idx] + strides[run_idx] * positions_within_runs(counts)
        ends = np.minimum(starts + strides[run_idx], ends[run_idx]) + length - 1
        return pa.table(
            {
                "document": block.rows.take(row_idx[run_idx]),
                "group": groups[run_idx].astype(np.int64),
                **_extract_spans(
                    block.content["bytes"],
                    counts_to_offsets(block.content["lengths"])[row_idx[run_idx]],
                    starts,
                    ends,
                ),
            }
        )

    def trim_shard(shard: pa.Table) -> pa.Table:
        return _trim_passages(shard, length)

    groups = steps.store(
        blocks.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA)
        .groupBy("address")
        .applyInArrow(_assign_minimizer_groups, MESSAGE_SCHEMA)
    )
    is_content_keyed = col("group") == _BY_CONTENT
    shard_key = pmod(
        when(is_content_keyed, xxhash64("document")).otherwise(col("group")),
        lit(2 * n_shards),
    )
    passages = apply_with_messages(
        blocks, groups, extract_passages, _PASSAGE
    ).withColumn("shard", shard_key)
    passages = passages.groupBy("shard").applyInArrow(trim_shard, _PASSAGE)
    group_key = when(is_content_keyed, xxhash64("content")).otherwise(col("group"))
    passages = steps.store(passages.withColumn("group", group_key))
    steps.release(blocks, groups)
    return passages


def _encode_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = from_binaries(texts, np.uint8)
    return {"bytes": data, "lengths": np.diff(offsets)}


def _assign_minimizer_groups(shard: pa.Table) -> pa.Table:
    """Reply to each partial count with its minimizer's group. Fingerprint collisions only add extra candidates."""
    partial_counts, senders = decode_messages(shard, _SIGHTING)
    fingerprints, inverse = distinct_hashes(partial_counts["fingerprint"])
    doc_counts = sum_by_index(inverse, partial_counts["documents"], len(fingerprints))
    shared_idx = np.flatnonzero(doc_counts[inverse] > 1)
    minimizer_idx, positions = np.unique(inverse[shared_idx], return_index=True)
    first_idx = shared_idx[positions]
    doc_counts = doc_counts[minimizer_idx]
    span = np.minimum(GROUP_BYTES // doc_counts, _LONGEST_BYTES) // _UNIT_BYTES
    scale = np.log2(np.maximum(span, 1)).astype(np.uint64)
    regions = hash_pairs(
        senders[first_idx].view(np.uint64),
        partial_counts["unit"][first_idx] >> scale << np.uint64(8) | scale,
    )
    groups = np.full(len(fingerprints), _UNSHARED, np.uint32)
    groups[minimizer_idx] = np.where(
        span > 0, np.maximum(regions >> np.uint64(32), _BY_CONTENT + 1), _BY_CONTENT
    )
    return pa.Table.from_batches(
        [encode_messages(groups[inverse], senders, get_destination(shard))]
    )


def _find_minimizer_runs(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct minimizers and, per run of equal minimizers, its index in them, row, start and end."""
    data = block.content["bytes"]
    offsets = counts_to_offsets(block.content["lengths"])
    # Exclusive upper bound on substring start positions for each document.
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[limits] = True
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - length + 1, _STRINGS_AT_ONCE):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _STRINGS_AT_ONCE + length - 1], length
        )
        run_starts = np.flatnonzero(
            run_start_mask(minimizers)
            | is_boundary[batch_start : batch_start + len(minimizers)]
        )
        positions.append(batch_start + run_starts)
        hashes.append(mix64(minimizers[run_starts]))
    starts = np.concatenate(positions)
    ends = np.append(starts[1:], len(data) - length + 1)
    row_idx = counts_to_run_ids(np.diff(np.searchsorted(starts, offsets)))
    valid_idx = np.flatnonzero(starts < limits[row_idx])
    distinct_minimizers, inverse = distinct_hashes(np.concatenate(hashes)[valid_idx])
    return (
        distinct_minimizers,
        inverse,
        row_idx[valid_idx],
        starts[valid_idx],
        ends[valid_idx],
    )


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, return the minimum hash over its substrings of about 80% of that length."""
    width = min(length, 8 * max(1, length // 10))
    min_hashes = _hash_substrings(data, width)
    covered = 1
    window_size = length - width + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a fast hash of every substring of ``width`` bytes."""
    words = sliding_uint64(data)[: len(data)] << np.uint64(8 * max(0, 8 - width))
    words *= _SPREAD[0]
    words ^= words >> np.uint64(29)
    count = len(data) - width + 1
    hashes = words[:count] * _SPREAD[1]
    for offset in (min(offset, width - 8) for offset in range(8, width, 8)):
        hashes += words[offset : offset + count]
        hashes *= _SPREAD[1]
    return hashes


def _trim_passages(passages: pa.Table, length: int) -> pa.Table:
    """Drop substrings with a unique hash, such as those around a duplicate. ``passages`` must hold complete groups."""
    data, offsets = from_binaries(passages["content"], np.uint8)
    is_candidate = _repeated_substring_mask(data, offsets, length)
    # Always keep substrings that are grouped by content, because their duplicates are in other shards.
    is_candidate[offsets[:-1][passages["group"].to_numpy() == _BY_CONTENT]] = True
    is_run_start = run_start_mask(is_candidate)
    is_run_start[offsets[:-1]] = True
    starts, last_starts = (
        np.flatnonzero(mask & is_candidate)
        for mask in (is_run_start, np.roll(is_run_start, -1))
    )
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = _extract_spans(
        data,
        offsets[row_idx] - passages["start"].to_numpy()[row_idx],
        starts,
        last_starts + length,
    )
    return pa.table(
        {
            "document": passages["document"].take(row_idx),
            "group": passages["group"].take(row_idx),
            **spans,
        }
    )


def _repeated_substring_mask(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Mark the start of every substring that fits within its passage and whose hash occurs more than once."""
    in_bounds = np.ones(len(data), bool)
    for distance in range(1, length):
        in_bounds[offsets[1:] - distance] = False
    batch_starts = range(0, len(data) - length + 1, _STRINGS_AT_ONCE)
    batches = (
        (
            start,
            _hash_substrings(
                data[start : start + _STRINGS_AT_ONCE + length - 1], length
            ),
        )
        for start in batch_starts
    )
    hashes = np.concatenate(
        [
            mix64(batch[in_bounds[start : start + len(batch)]])
            for start, batch in batches
        ]
    )
    sorted_hashes = np.sort(hashes)
    is_run_start = run_start_mask(sorted_hashes)
    is_repeated = np.ones(len(hashes), bool)
    is_repeated[
        HashIndex(sorted_hashes[is_run_start & np.roll(is_run_start, -1)]).find(hashes)[
            0
        ]
    ] = False
    mask = np.zeros(len(data), bool)
    mask[in_bounds] = is_repeated
    return mask


def _extract_spans(
    data: np.ndarray, doc_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Return ``start`` and ``content`` columns for spans of ``data``, with ``start`` relative to ``doc_offsets``."""
    raw_bytes = data.tobytes()
    spans = map(slice, starts.tolist(), ends.tolist())
    return {
        "start": starts - doc_offsets,
        "content": pa.array([raw_bytes[span] for span in spans], pa.binary()),
    }
