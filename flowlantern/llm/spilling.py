"""An array and a priority queue that spill to shared storage when they exceed their memory limit within a task."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowlantern.sources import files

# Number of pages that fit in a data structure's memory limit, and maximum number of spill files a queue reads from.
_PAGES = 32
_FAN_IN = 8


@dataclass(frozen=True)
class SpillConfig:
    """The spill directory URI (``folder``) and the memory limit for each data structure."""

    folder: str
    memory_bytes: int

    @property
    def page_items(self) -> int:
        """The number of items (pairs of 64-bit values) per page."""
        return max(2, self.memory_bytes // (16 * _PAGES))


class SpillableArray:
    """A write-once array built from ``chunks``. Above the memory limit, it spills to a file and is read in pages."""

    def __init__(self, config: SpillConfig, chunks: Iterable[np.ndarray], dtype: type):
        self._dtype = np.dtype(dtype)
        self._page = 2 * config.page_items
        self._file = None
        chunks = iter(chunks)
        buffered = [np.empty(0, dtype)]
        self.size = 0
        for chunk in chunks:
            buffered.append(chunk.astype(dtype))
            self.size += len(chunk)
            if self.size * self._dtype.itemsize > config.memory_bytes:
                self._overflow(config, buffered, chunks)
                return
        self._values = np.concatenate(buffered)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the values in the index range ``[start, end)``."""
        if self._file is None:
            return self._values[start:end]
        itemsize = self._dtype.itemsize
        return np.frombuffer(
            self._file.read_at(
                (min(end, self.size) - start) * itemsize, start * itemsize
            ),
            self._dtype,
        )

    def pages(self) -> Iterator[np.ndarray]:
        """Iterate over all values in order, one page at a time."""
        return (
            self.read(start, start + self._page)
            for start in range(0, self.size, self._page)
        )

    def gather(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, clipping each index to the array bounds."""
        if self._file is None:
            return self._values.take(indices, mode="clip")
        return self.strings(np.clip(indices, 0, self.size - 1), 1)[:, 0]

    def strings(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a row of ``length`` values per start, zero-padded past the end. Each segment is read at most once."""
        segment_size = self._page * _PAGES if self._file else self.size + 1
        segment_idx = starts // segment_size
        rows = np.zeros((len(starts), length), self._dtype)
        for offset in (
            segment_size * np.flatnonzero(np.bincount(segment_idx))
        ).tolist():
            values = self.read(offset, offset + segment_size + length)
            row_idx = np.flatnonzero(segment_idx == offset // segment_size)
            in_bounds = starts[row_idx] + length <= self.size
            if in_bounds.any():
                rows[row_idx[in_bounds]] = sliding_window_view(values, length)[
                    starts[row_idx[in_bounds]] - offset
                ]
            for row in row_idx[~in_bounds].tolist():
                rows[row, : self.size - starts[row]] = values[starts[row] - offset :]
        return rows

    def close(self) -> None:
        """Release the in-memory values or delete the spill file."""
        if self._file is not None:
            self._file.close()
            self._file_system.delete_file(self._path)
        self._file = self._values = None

    def _overflow(
        self,
        config: SpillConfig,
        buffered: list[np.ndarray],
        remaining: Iterator[np.ndarray],
    ) -> None:
        self._file_system, self._path = files.resolve_arrow_path(
            f"{config.folder}/spill-{uuid.uuid4().hex}"
        )
        with self._file_system.open_output_stream(self._path) as sink:
            while buffered:
                sink.write(buffered.pop(0))
            for chunk in remaining:
                sink.write(chunk.astype(self._dtype))
                self.size += len(chunk)
        self._file = self._file_system.open_input_file(self._path)


class _SortedRun:
    """Items sorted by key: an in-memory buffer (``head``) and, if the run was spilled, further pages in ``tape``."""

    def __init__(
        self, head: np.ndarray | None = None, tape: SpillableArray | None = None
    ):
        self.head, self.tape = head, tape
        if tape:
            self._pages = tape.pages()
            self.refill()

    def refill(self) -> bool:
        """Load the next page into ``head``, returning False if there is none."""
        page = next(self._pages, None) if self.tape else None
        if page is not None:
            self.head = np.ascontiguousarray(page.reshape(-1, 2).T)
        elif self.tape:
            self.tape.close()
        return page is not None


class PriorityQueue:
    """A priority queue of 64-bit keys and 64-bit values that operates on batches of shape (2, count).

    Each push adds a sorted run. Small, similarly sized runs are merged; when memory is full, they spill as one run.
    """

    def __init__(self, config: SpillConfig, runs: Iterable[_SortedRun] = ()):
        self._spill = config
        self._runs = list(runs)
        self._shown = 0

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of key-value pairs."""
        if not len(keys):
            return
        order = keys.argsort()
        spilled = [run for run in self._runs if run.tape]
        buffered = [
            *(run.head for run in self._runs if not run.tape),
            np.array([keys[order], values[order]]),
        ]
        buffered.sort(key=np.size, reverse=True)
        if sum(items.nbytes for items in buffered) > self._spill.memory_bytes:
            spilled, buffered = [*spilled, self._spilled([_merge_sorted(buffered)])], []
        while len(buffered) >= _FAN_IN and buffered[-_FAN_IN].size <= sum(
            map(np.size, buffered[1 - _FAN_IN :])
        ):
            buffered[-_FAN_IN:] = [_merge_sorted(buffered[-_FAN_IN:])]
        if len(spilled) > _PAGES:
            spilled = [self._spilled(PriorityQueue(self._spill, spilled).drain())]
        self._runs = [*spilled, *map(_SortedRun, buffered)]

    def peek(self, count: int) -> np.ndarray:
        """Return the smallest items in key order without removing them: at least one, up to about ``2 * count``."""
        self._shown = count
        while True:
            heads = [run.head[:, : self._shown] for run in self._runs]
            may_have_more = (
                run.tape or run.head.shape[1] > self._shown for run in self._runs
            )
            max_key = min(
                (head[0, -1] for head in itertools.compress(heads, may_have_more)),
                default=2**63 - 1,
            )
            heads = [
                head[:, : head[0].searchsorted(max_key, "right")] for head in heads
            ]
            if (
                self._shown == 1
                or (total := sum(head.shape[1] for head in heads)) <= 2 * count
            ):
                return _merge_sorted(heads)
            self._shown = max(1, self._shown * count // total)

    def discard(self, last_key: int) -> None:
        """Remove the items returned by the latest ``peek`` whose keys are at most ``last_key``."""
        for run in self._runs:
            run.head = run.head[
                :, run.head[0, : self._shown].searchsorted(last_key, "right") :
            ]
        self._runs = [run for run in self._runs if run.head.shape[1] or run.refill()]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all items in batches, in key order."""
        while self:
            items = self.peek(self._spill.page_items)
            self.discard(items[0, -1])
            yield items

    def _spilled(self, chunks: Iterable[np.ndarray]) -> _SortedRun:
        page_size = self._spill.page_items
        pages = (
            items[:, i : i + page_size].T.ravel()
            for items in chunks
            for i in range(0, items.shape[1], page_size)
        )
        return _SortedRun(tape=SpillableArray(self._spill, pages, np.int64))


def _merge_sorted(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs by key. Uses NumPy's stable sort because it is faster on presorted runs."""
    items = np.concatenate(runs, axis=1)
    return items.take(items[0].argsort(kind="stable"), axis=1, mode="clip")
