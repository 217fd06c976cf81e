"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix64(mix64(first + _GOLDEN) + second)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(0, len(hashes) - width + 1)
    total = hashes[:count] + np.uint64(width)
    for offset in range(1, width):
        total *= _GOLDEN
        total += hashes[offset : offset + count]
    return mix64(total)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte of ``data``, the eight that start there as one number. Zeros follow the end."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, however long."""
    chunks, starts, sizes = (
        sliding_uint64(data),
        starts * data.itemsize,
        (ends - starts) * data.itemsize,
    )
    total = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN
    )
    long = np.flatnonzero(sizes > 8)
    if len(long):
        counts = (sizes[long] - 1) >> 3
        span = np.repeat(long, counts)
        offset = 8 * positions_within_runs(counts) + 8
        rest = (
            chunks[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
        )
        total[long] += np.add.reduceat(
            mix64(rest ^ offset.astype(np.uint64) * _GOLDEN),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(total)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """The number of its run for each element of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of unsigned ``hashes``, and the place of each hash among them.

    Sorting values is much faster than sorting indexes, so each index rides in the low bits of its hash.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = (
        hashes.astype(np.uint64) << np.uint64(64 - 8 * hashes.itemsize) & ~index_mask
    )
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        moves = ordered.argsort(kind="stable")
        order, ordered = order[moves], ordered[moves]
    is_new = run_start_mask(ordered)
    places = np.empty(len(hashes), np.int32)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ordered.compress(is_new), places.astype(np.int64)


def sum_by_index(places: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """The sum of the integer ``amounts`` for each of ``size`` places."""
    return np.bincount(places, amounts, size).astype(np.int64)


class HashIndex:
    """Finds the few members of a small set among many hashes."""

    def __init__(self, members: np.ndarray):
        self._order = np.argsort(members)
        self._sorted = members[self._order]
        self._mask = np.uint64(2 ** max(17, len(members).bit_length() + 3) - 1)
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[members & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a member, and the number of the member at each."""
        places = np.flatnonzero(self._maybe[(hashes & self._mask).view(np.int64)])
        slots = np.searchsorted(self._sorted, hashes[places], "right") - 1
        found = self._sorted[slots] == hashes[places]
        return places[found], self._order[slots[found]]


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow array whose lists are ``values`` cut at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """An Arrow array of the raw bytes of ``values`` cut at ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def from_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that ``as_binaries`` was given."""
    binaries = binaries.cast(pa.large_binary())
    size = np.dtype(dtype).itemsize
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    if not len(binaries):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", dtype, (bounds[-1] - bounds[0]) // size, bounds[0]),
        (bounds - bounds[0]) // size,
    )
