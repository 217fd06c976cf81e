"""Store a shard of token ids as a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Tokens are dictionary-encoded in descending order of frequency. Bit plane 0 holds the most significant bit of
every code; each subsequent plane holds the next bit, with the codes stably partitioned so that those with a 0 in
the previous plane come first. Rank and select on the planes support access, count and locate queries without
decoding the shard.

A file consists of ``MAGIC``, the size of the index as a little-endian 64-bit integer, the index, and the pages.
A page is ``PAGE_BITS`` bits of a plane, compressed with Zstandard, so a query reads only the pages it needs.
The index is a single-row Arrow stream with these list columns:

- ``doc_ids`` and ``doc_bounds``: the document ids and their start and end token offsets;
- ``alphabet``: the token id for each code;
- ``page_ones`` and ``page_sizes``: the set-bit count and compressed byte size of each page, ordered by plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowlantern.llm.arrays import counts_to_offsets, run_start_mask

MAGIC = b"TOKENWM1"
PAGE_BITS = 2**16

_HEADER_BYTES = len(MAGIC) + 8


def write_shard(
    sink: pa.NativeFile, tokens: np.ndarray, doc_ids: pa.Array, doc_bounds: np.ndarray
) -> None:
    """Write tokens and their document metadata as a shard. ``tokens`` must not be empty."""
    vocab_size = int(tokens.max()) + 1
    counts = sum(np.bincount(page, minlength=vocab_size) for page in _pages(tokens))
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet) - 1))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate([token_to_code[page] for page in _pages(tokens)])
    pages = []
    page_ones = []
    for shift in reversed(range(_count_bit_planes(alphabet))):
        zero_chunks, one_chunks = [], []
        for page in _pages(codes):
            bits = (page & (1 << shift)) != 0
            zero_chunks.append(page.compress(~bits))
            one_chunks.append(page.compress(bits))
            page_ones.append(len(one_chunks[-1]))
            pages.append(pa.compress(np.packbits(bits), "zstd", asbytes=True))
        np.concatenate(zero_chunks + one_chunks, out=codes)
    index = {
        "doc_ids": doc_ids.to_pylist(),
        "doc_bounds": doc_bounds,
        "alphabet": alphabet,
        "page_ones": page_ones,
        "page_sizes": list(map(len, pages)),
    }
    table = pa.table(
        {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in index.items()
        }
    )
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        buffer, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    serialized_index = buffer.getvalue().to_pybytes()
    sink.write(
        b"".join(
            [
                MAGIC,
                len(serialized_index).to_bytes(8, "little"),
                serialized_index,
                *pages,
            ]
        )
    )


class WaveletMatrix:
    """Query interface for a file written by ``write_shard``. Positions are relative to the start of the shard."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(_HEADER_BYTES, 0)
        if not header.startswith(MAGIC):
            raise ValueError("this is not a token shard")
        index_size = int.from_bytes(header[len(MAGIC) :], "little")
        table = pa.ipc.open_stream(source.read_at(index_size, _HEADER_BYTES)).read_all()
        index = {name: table[name][0].values for name in table.column_names}
        self.doc_ids = index["doc_ids"]
        self.doc_bounds = index["doc_bounds"].to_numpy()
        self.size = int(self.doc_bounds[-1])
        self.alphabet = index["alphabet"].to_numpy().astype("<i4")
        self._source, self._planes = source, _count_bit_planes(self.alphabet)
        self._page_bounds = (
            _HEADER_BYTES
            + index_size
            + counts_to_offsets(index["page_sizes"].to_numpy())
        )
        self._ones_before = [
            counts_to_offsets(ones)
            for ones in index["page_ones"].to_numpy().reshape(self._planes, -1)
        ]
        self._bits_before = np.append(np.arange(0, self.size, PAGE_BITS), self.size)
        self._zeros = [self.size - ones[-1] for ones in self._ones_before]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        lower, upper = self._descend(
            self._bits_of(token), start, self.size if end is None else end
        )
        return upper - lower

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        bits = self._bits_of(token)
        positions = np.arange(*self._descend(bits, 0, self.size))
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def numbers(self) -> np.ndarray:
        """Decode every token's ``alphabet`` index by inverting each plane's partitioning, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet) - 1))
        buffer = np.empty_like(codes)
        for shift, plane in enumerate(reversed(range(self._planes))):
            ones_before = self._ones_before[plane]
            zero_offsets = self._bits_before - ones_before
            one_offsets = self._zeros[plane] + ones_before
            codes[one_offsets[0] :] |= 1 << shift
            for page, output in enumerate(_pages(buffer)):
                bits = self._page(plane, page)
                output[np.flatnonzero(~bits)] = codes[
                    zero_offsets[page] : zero_offsets[page + 1]
                ]
                output[np.flatnonzero(bits)] = codes[
                    one_offsets[page] : one_offsets[page + 1]
                ]
            codes, buffer = buffer, codes
        return codes

    def _bits_of(self, token: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token is not in the shard."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._planes))
        ]

    def _descend(self, bits: list[int], start: int, end: int) -> tuple[int, int]:
        """Map the tokens in ``[start, end)`` that match ``bits`` to their range after the last plane."""
        if not bits or start >= end:
            return 0, 0
        bounds = np.clip([start, end], 0, self.size)
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return int(bounds[0]), int(bounds[1])

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        ranks = np.empty_like(positions)
        for page, indices in _group_by_page(
            np.minimum(positions, self.size - 1) // PAGE_BITS
        ):
            local_ranks = counts_to_offsets(self._page(plane, page))[
                positions[indices] - page * PAGE_BITS
            ]
            ranks[indices] = self._ones_before[plane][page] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before[plane]
            if bit
            else self._bits_before - self._ones_before[plane]
        )
        positions = np.empty_like(ranks)
        for page, indices in _group_by_page(
            np.searchsorted(prefix_counts, ranks, "right") - 1
        ):
            offsets = np.flatnonzero(self._page(plane, page) == bool(bit))[
                ranks[indices] - prefix_counts[page]
            ]
            positions[indices] = page * PAGE_BITS + offsets
        return positions

    def _page(self, plane: int, page: int) -> np.ndarray:
        bit_count = int(self._bits_before[page + 1] - self._bits_before[page])
        flat_index = plane * (len(self._bits_before) - 1) + page
        start, end = self._page_bounds[flat_index : flat_index + 2].tolist()
        packed = pa.decompress(
            self._source.read_at(end - start, start),
            (bit_count + 7) // 8,
            "zstd",
            asbytes=True,
        )
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=bit_count).view(
            bool
        )


def _count_bit_planes(alphabet: np.ndarray) -> int:
    return max(1, (len(alphabet) - 1).bit_length())


def _pages(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + PAGE_BITS] for start in range(0, len(values), PAGE_BITS)
    )


def _group_by_page(pages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct page number with its indices in ``pages``."""
    order = np.argsort(pages, kind="stable")
    starts = np.flatnonzero(run_start_mask(pages[order]))
    return zip(pages[order[starts]].tolist(), np.split(order, starts[1:]), strict=False)
