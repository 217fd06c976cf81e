"""Batches small records for shuffling, using one message row per sender and destination address.

A corpus has hundreds of n-grams per kilobyte, so one row per n-gram would be many times larger than the text.
Instead, each task packs all records for an address into one binary value, which ``groupBy("address")`` routes.
Responses need no join keys: a task that sends its records in address order receives the responses in the same order.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlantern.llm.arrays import as_binaries, run_start_mask, from_binaries

MESSAGE_SCHEMA = "address bigint, sender bigint, topic int, content binary"


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that shard ids preserve hash order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def encode_messages(
    records: np.ndarray, addresses: np.ndarray, sender: int, topic: int = 0
) -> pa.RecordBatch:
    """Encode records as one message per destination address. Equal addresses must be adjacent."""
    starts = np.flatnonzero(run_start_mask(addresses))
    return _build_message_batch(
        addresses[starts],
        sender,
        topic,
        as_binaries(records, np.append(starts, len(records))),
    )


def decode_messages(
    messages: pa.Table, dtype: np.dtype | type, topic: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records for ``topic``, sorted by sender, along with each record's sender."""
    rows = np.flatnonzero(messages["topic"].to_numpy() == topic)
    senders = messages["sender"].to_numpy()[rows]
    order = np.argsort(senders)
    records, offsets = from_binaries(messages["content"].take(rows[order]), dtype)
    return records, np.repeat(senders[order], np.diff(offsets))


def keep(arrays: Mapping[str, np.ndarray], address: int, topic: int) -> pa.RecordBatch:
    """Encode ``arrays`` as a self-addressed message that carries state to a later step."""
    return _build_message_batch(
        np.array([address]), address, topic, pa.array([pack(arrays)], pa.binary())
    )


def kept(messages: pa.Table, topic: int) -> dict[str, np.ndarray]:
    """Restore the arrays that ``keep`` encoded under ``topic``."""
    return unpack(
        messages["content"][pc.index(messages["topic"], topic).as_py()].as_py()
    )


def get_destination(messages: pa.Table) -> int:
    """Return the destination address shared by a group of messages."""
    return messages["address"][0].as_py()


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize and compress named arrays, byte-shuffling them first since most high-order bytes are zero."""
    header, buffers = [], []
    for name, values in arrays.items():
        can_downcast = values.dtype.kind in "iu" and values.size and values.min() >= 0
        compact = values.astype(
            np.min_scalar_type(values.max()) if can_downcast else values.dtype,
            copy=False,
        ).ravel()
        planes = np.ascontiguousarray(
            compact.view(np.uint8).reshape(-1, compact.itemsize).T
        )
        buffers.append(pa.compress(planes.ravel(), "zstd", asbytes=True))
        header.append(
            (
                name,
                values.dtype.str,
                compact.dtype.str,
                values.shape,
                planes.size,
                len(buffers[-1]),
            )
        )
    return b"".join([json.dumps(header).encode(), b"\n", *buffers])


def unpack(packed: bytes) -> dict[str, np.ndarray]:
    """Deserialize the named arrays serialized by ``pack``."""
    stream, arrays = io.BytesIO(packed), {}
    for name, dtype, storage_dtype, shape, size, compressed_size in json.loads(
        stream.readline()
    ):
        itemsize = np.dtype(storage_dtype).itemsize
        planes = np.frombuffer(
            pa.decompress(stream.read(compressed_size), size, "zstd", asbytes=True),
            np.uint8,
        )
        values = (
            np.stack(planes.reshape(itemsize, size // itemsize), axis=1)
            .ravel()
            .view(storage_dtype)
        )
        arrays[name] = values.astype(dtype, copy=False).reshape(shape)
    return arrays


def _build_message_batch(
    addresses: np.ndarray, sender: int, topic: int, payloads: pa.Array
) -> pa.RecordBatch:
    num_rows = len(addresses)
    return pa.record_batch(
        [
            addresses.astype(np.int64),
            np.full(num_rows, sender, np.int64),
            np.full(num_rows, topic, np.int32),
            payloads,
        ],
        ["address", "sender", "topic", "content"],
    )
