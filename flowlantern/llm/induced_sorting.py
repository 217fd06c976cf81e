"""Suffix and LCP arrays by induced sorting in external memory (Bingmann, Fischer and Osipov, 2013).

A suffix is L-type if it is larger than the next one and S-type otherwise. An LMS suffix is an S-type suffix that
follows an L-type suffix. Seeded with the sorted LMS suffixes, an ascending scan induces all L-type suffixes and a
descending scan all S-type suffixes: whenever a suffix is popped from the priority queue, the suffix starting one
symbol earlier is pushed, keyed by its first symbol and the time at which its successor was popped. The same two
scans first name the LMS substrings, and the reduced string of names is sorted recursively to order the LMS suffixes.

Each queue entry has the key (symbol, seed flag for this scan, time) and the value (LCP, position). All arrays and
sorting queues can spill to disk, so memory usage depends on the ``SpillConfig`` rather than the text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from flowlantern.llm.arrays import run_start_mask
from flowlantern.llm.spilling import PriorityQueue, SpillConfig, SpillableArray

MAX_LENGTH = 2**31 - 2

_SEED_FLAG = 2**31
_LOW_MASK = _SEED_FLAG - 1
_BYTE_VALUES = 256
# Limits on in-batch induction: the maximum number of generations and the maximum batch growth factor.
_GENERATIONS, _GROWTH = 256, 4

# Batches of (positions, ranks, LCP with the previous seed in rank order).
Seeds = Iterable[tuple[np.ndarray, np.ndarray | int, np.ndarray | int]]


class _SuffixBatch(NamedTuple):
    """A batch of suffixes popped from a queue. Suffixes that compare equal so far share the same time."""

    keys: np.ndarray
    positions: np.ndarray
    times: np.ndarray
    common: np.ndarray
    induces: np.ndarray


def sorted_suffixes(
    text: SpillableArray, depth: int, config: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return batches of (positions, LCP) for all suffixes of a byte array, in descending suffix order.

    Each LCP value is the length of the prefix shared with the previous suffix, capped at ``depth``.
    """
    if text.size > MAX_LENGTH:
        raise ValueError(f"a text may have {MAX_LENGTH} bytes at most")
    by_rank = PriorityQueue(config)
    for positions, ranks, _ in _rank_lms_suffixes(text, config):
        by_rank.push(ranks, positions)

    def iter_seeds() -> Seeds:
        prev_pos = text.size
        for ranks, positions in by_rank.drain():
            yield positions, ranks, _compute_pairwise_lcp(
                text, positions, np.append(prev_pos, positions[:-1]), depth
            )
            prev_pos = positions[-1]

    return (
        (batch.positions, batch.common)
        for batch in _induce(text, iter_seeds(), config, depth)
    )


def _rank_lms_suffixes(text: SpillableArray, config: SpillConfig) -> Seeds:
    """Yield the LMS positions in text order, each with its rank among the LMS suffixes."""
    by_position, num_lms, num_names, last_time = PriorityQueue(config), 0, 0, -1
    for batch in _induce(
        text,
        ((positions, 0, 0) for positions in _find_lms_positions(text)),
        config,
        whole=False,
    ):
        lms_idx = np.flatnonzero(
            (batch.keys & _SEED_FLAG == 0) & ~batch.induces & (batch.positions > 0)
        )
        if len(lms_idx):
            desc_ranks = num_names + np.cumsum(
                np.diff(batch.times[lms_idx], prepend=last_time) > 0
            )
            by_position.push(batch.positions[lms_idx], desc_ranks)
            num_lms, num_names, last_time = (
                num_lms + len(lms_idx),
                desc_ranks[-1],
                batch.times[lms_idx[-1]],
            )
    ranks = SpillableArray(
        config,
        (num_names - desc_ranks for _, desc_ranks in by_position.drain()),
        np.int32,
    )
    if num_names < num_lms:
        for batch in _induce(ranks, _rank_lms_suffixes(ranks, config), config):
            by_position.push(batch.positions, num_lms - batch.times)
        ranks.close()
        ranks = SpillableArray(
            config, (rank for _, rank in by_position.drain()), np.int32
        )
    offset = 0
    for positions in _find_lms_positions(text):
        yield positions, ranks.read(offset, offset + len(positions)).astype(np.int64), 0
        offset += len(positions)
    ranks.close()


def _find_lms_positions(text: SpillableArray) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value decreases and its next change is an increase."""
    offset = 0
    last_symbol = -1
    last_pos = 0
    last_is_descent = False
    for page in text.pages():
        diffs = np.diff(page.astype(np.int64), prepend=last_symbol)
        changes = np.flatnonzero(diffs)
        positions = np.append(last_pos, offset + changes)
        is_descent = np.append(last_is_descent, diffs[changes] < 0)
        if len(lms_positions := positions[:-1][is_descent[:-1] & ~is_descent[1:]]):
            yield lms_positions
        offset = offset + len(page)
        last_symbol = int(page[-1])
        last_pos = positions[-1]
        last_is_descent = is_descent[-1]


def _induce(
    text: SpillableArray,
    seeds: Seeds,
    config: SpillConfig,
    depth: int = 0,
    whole: bool = True,
) -> Iterator[_SuffixBatch]:
    """Yield suffixes in descending order: all if ``whole``, otherwise only S-type suffixes and their inducers.

    The second scan inverts symbols and times so that both scans can use a min-priority queue.
    """
    if not text.size:
        return
    asc_queue = PriorityQueue(config)
    desc_queue = PriorityQueue(config)
    last_pos = np.array([text.size - 1])
    for positions, ranks, lcp in seeds:
        asc_queue.push(
            text.gather(positions).astype(np.int64) << 32 | _SEED_FLAG | ranks,
            lcp << 32 | positions,
        )
    # The empty suffix sorts first and induces the suffix at the last position.
    asc_queue.push(text.gather(last_pos).astype(np.int64) << 32, last_pos)
    # The descending scan needs each L-type suffix's LCP with the next larger one, so buffer each batch's last suffix.
    keys = positions = np.empty(0, np.int64)
    for batch in _scan(text, asc_queue, 0, config, depth):
        if len(
            induced := np.flatnonzero(
                (batch.keys & _SEED_FLAG == 0) & (whole | ~batch.induces)
            )
        ):
            inverted = (
                (batch.keys[induced] >> 32 ^ _LOW_MASK) << 32
                | _SEED_FLAG
                | batch.times[induced] ^ _LOW_MASK
            )
            lcp = batch.common[induced[1 - len(keys) :]]
            keys = np.append(keys, inverted)
            positions = np.append(positions, batch.positions[induced])
            desc_queue.push(keys[:-1], lcp << 32 | positions[:-1])
            keys, positions = keys[-1:], positions[-1:]
    desc_queue.push(keys, positions)
    yield from _scan(text, desc_queue, _LOW_MASK, config, depth)


def _scan(
    text: SpillableArray,
    queue: PriorityQueue,
    xor_mask: int,
    config: SpillConfig,
    depth: int,
) -> Iterator[_SuffixBatch]:
    """Drain the queue in batches, pushing the suffixes that each batch induces."""
    lcp_inducer = _LcpInducer(text, depth) if depth else None
    batch_size = config.page_items
    time = 0
    last_key = -1
    while queue:
        head = queue.peek(batch_size)
        # LCP values depend on the final order, so every suffix must go through the queue when they are computed.
        batch = _next_batch(
            text, head, xor_mask, 0 if depth else _GENERATIONS, time, last_key
        )
        keys, values, buckets, times, expanded = batch
        queue.discard(keys[-1])
        batch_size = (
            min(config.page_items, 2 * batch_size)
            if 2 * len(keys) > head.shape[1]
            else batch_size // 2 + 1
        )
        positions = values & _LOW_MASK
        lcp = values >> 32
        induced_lcp = 0
        inducers = np.flatnonzero((buckets >= 0) & ~expanded)
        if lcp_inducer:
            lcp = lcp_inducer.settle(
                keys ^ np.append(last_key, keys[:-1]), positions, lcp
            )
            induced_lcp = lcp_inducer.carry(
                lcp, inducers, (buckets[inducers] >> 32).astype(np.uint8)
            )
        queue.push(
            buckets[inducers] | times[inducers],
            induced_lcp << 32 | positions[inducers] - 1,
        )
        time, last_key = times[-1], keys[-1]
        yield _SuffixBatch(keys, positions, times, lcp, buckets >= 0)


def _next_batch(
    text: SpillableArray,
    head: np.ndarray,
    xor_mask: int,
    max_generations: int,
    time: int,
    last_key: int,
) -> tuple[np.ndarray, ...]:
    """Build the next batch from the queue's smallest entries (``head``) and the induced suffixes that sort among them.

    Induction runs for up to ``max_generations``, and the batch ends before the first suffix left pending. Returns
    keys, values, the bucket each suffix induces into (or -1), times, and whether it was expanded within the batch.
    """
    (keys, values), max_key = head, np.uint64(head[0, -1])
    generations = []
    successors = np.full(len(keys), -1)
    offset = 0
    while (
        len(keys)
        and len(generations) <= max_generations
        and offset < _GROWTH * head.shape[1] + max_generations
    ):
        prev_positions = (values & _LOW_MASK) - 1
        buckets = (text.gather(prev_positions).astype(np.int64) ^ xor_mask) << 32
        buckets |= ((buckets | _LOW_MASK) - keys | prev_positions) >> 63
        in_range = ((buckets | _LOW_MASK).view(np.uint64) < max_key).nonzero()[0]
        # Induced suffixes get a later time than any queued entry, unless they continue the previous batch's last key.
        times = (
            _LOW_MASK
            if generations
            else np.where(keys[in_range] == last_key, time, _LOW_MASK)
        )
        generations.append((keys, values, buckets, successors))
        successors = offset + in_range
        offset = offset + len(keys)
        keys = buckets[in_range] | times
        values = prev_positions[in_range]
    if len(generations) == 1:
        size = head[0].searchsorted(keys.min()) if len(keys) else offset
        keys, values, buckets = (column[:size] for column in generations[0][:3])
        return (
            keys,
            values,
            buckets,
            time - (keys[0] == last_key) + np.cumsum(run_start_mask(keys)),
            np.zeros(size, bool),
        )
    unexpanded = successors
    keys, values, buckets, successors = map(
        np.concatenate, zip(*generations, strict=True)
    )
    order, ranks = _rank_chains(
        keys, np.where(keys & (_SEED_FLAG | _LOW_MASK) == _LOW_MASK, successors, -1)
    )
    order = order[ranks[order] < ranks[unexpanded].min(initial=_LOW_MASK)]
    expanded = np.zeros(len(keys) + 1, bool)
    expanded[successors[order]] = True
    return (
        keys[order],
        values[order],
        buckets[order],
        time - (keys[0] == last_key) + ranks[order],
        expanded[order],
    )


def _rank_chains(
    keys: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort items by key, breaking ties along their successor chains. Return the order and 1-based dense ranks."""
    order = keys.argsort(kind="stable")
    ranks = np.zeros(len(keys) + 1, np.int64)
    successors = np.append(successors, -1)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    while successors.max() >= 0:
        rank_pairs = (ranks << 32 | ranks[successors])[order]
        pair_order = rank_pairs.argsort(kind="stable")
        order = order[pair_order]
        successors = successors[successors]
        ranks[order] = np.cumsum(run_start_mask(rank_pairs[pair_order]))
    return order, ranks


class _LcpInducer:
    """Induces LCP values alongside the suffixes during one scan over bytes (Fischer, 2011)."""

    def __init__(self, text: SpillableArray, depth: int):
        self._text = text
        self._depth = depth
        self._last_position = text.size
        # Minimum LCP per bucket since the last suffix that induced into that bucket.
        self._least = np.zeros(_BYTE_VALUES, np.int64)

    def settle(
        self, key_changes: np.ndarray, positions: np.ndarray, induced_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's LCP with the previous one. Bytes are compared only at a bucket's first seed."""
        lcp = np.where(key_changes >> 32 == 0, induced_lcp, 0)
        if len(seed_starts := np.flatnonzero(key_changes >> 31 == 1)):
            prev_positions = np.append(self._last_position, positions)[seed_starts]
            lcp[seed_starts] = _compute_pairwise_lcp(
                self._text, positions[seed_starts], prev_positions, self._depth
            )
        self._last_position = positions[-1]
        return lcp

    def carry(
        self, lcp: np.ndarray, inducers: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of adjacent induced suffixes in a bucket: 1 + the minimum LCP between their successors."""
        order = buckets.argsort(kind="stable")
        ends = inducers[order] + 1
        buckets = buckets[order]
        is_bucket_start = run_start_mask(buckets)
        is_bucket_end = np.roll(is_bucket_start, -1)
        padded = np.append(lcp, self._depth).astype(np.int32)
        ranges = np.column_stack(
            [np.where(is_bucket_start, 0, np.roll(ends, 1)), ends]
        ).ravel()
        min_lcp = np.minimum.reduceat(padded, ranges)[::2]
        min_lcp[is_bucket_start] = np.minimum(
            min_lcp[is_bucket_start], self._least[buckets[is_bucket_start]]
        )
        reverse_cummin = np.minimum.accumulate(padded[::-1])[::-1]
        np.minimum(self._least, reverse_cummin[0], out=self._least)
        self._least[buckets[is_bucket_end]] = reverse_cummin[ends[is_bucket_end]]
        induced_lcp = np.empty(len(order), np.int64)
        induced_lcp[order] = np.minimum(min_lcp + 1, self._depth)
        return induced_lcp


def _compute_pairwise_lcp(
    text: SpillableArray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at ``depth``."""
    mismatches = text.strings(left, depth + 1) != text.strings(right, depth + 1)
    mismatches[:, depth] = True
    return np.minimum(mismatches.argmax(1), text.size - np.maximum(left, right))
