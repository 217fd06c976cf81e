"""Stores a corpus in blocks of a few megabytes, for operators that exchange messages between tasks.

Responses are routed to a block by its address. Blocks are materialized because a retried task might receive
different documents than the first attempt, which would invalidate the responses.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlantern.llm.arrays import as_lists
from flowlantern.llm.documents import text_bytes
from flowlantern.llm.parcels import pack, unpack
from flowlantern.llm.texts import row_ranges, text_slices, hash_words
from flowlantern.workspace import IntermediateTables

BLOCK_BYTES = 2**23


@dataclass(frozen=True)
class Block:
    """A batch of encoded documents. ``rows`` and ``content["lengths"]`` each have one entry per document."""

    address: int
    rows: pa.StructArray
    content: dict[str, np.ndarray]


def store_blocks(
    steps: IntermediateTables,
    docs: DataFrame,
    row_struct: Column,
    encode: Callable[[pa.Array], dict[str, np.ndarray]],
) -> tuple[DataFrame, int]:
    """Materialize each document's ``row_struct`` and encoded text. Return the blocks and the sum of ``lengths``."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_range in row_ranges(batch["text"], BLOCK_BYTES):
                content = encode(batch["text"][row_range])
                rows = batch["row"][row_range]
                yield pa.record_batch(
                    {
                        "block": [next(addresses)],
                        "rows": as_lists(rows, np.array([0, len(rows)])),
                        "length": [int(content["lengths"].sum())],
                        "content": [pack(content)],
                    }
                )

    input_df = docs.select(row_struct.alias("row"), text_bytes())
    schema = f"block bigint, rows array<{dict(input_df.dtypes)['row']}>, length bigint, content binary"
    blocks_df = steps.store(input_df.mapInArrow(to_blocks, schema))
    return blocks_df, blocks_df.agg(F.sum("length")).first()[0] or 0


def read_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Block]:
    """Deserialize blocks from the rows of a table written by ``store_blocks``."""
    for batch in batches:
        for address, rows, content in zip(
            batch["block"], batch["rows"], batch["content"], strict=True
        ):
            yield Block(address.as_py(), rows.values, unpack(content.as_py()))


def apply_with_messages(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks and messages by address, and apply ``func`` to each block and its messages."""

    def process_block(block_table: pa.Table, messages: pa.Table) -> pa.Table:
        return func(next(read_blocks([block_table])), messages)

    return (
        blocks_df.groupBy("block")
        .cogroup(messages_df.groupBy("address"))
        .applyInArrow(process_block, schema)
    )


def encode_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Dictionary-encode texts as a vocabulary of word hashes, an index for each word, and per-text word counts."""
    hashes, lengths = zip(
        *(hash_words(chunk) for _, chunk in text_slices(texts)), strict=True
    )
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    return {
        "vocabulary": encoded.dictionary.to_numpy(),
        "words": encoded.indices.to_numpy(),
        "lengths": np.concatenate(lengths),
    }


def get_word_hashes(block: Block, separator: np.ndarray) -> np.ndarray:
    """Return the word hashes of a block encoded by ``encode_words``, with ``separator`` after every document."""
    content = block.content
    ends = np.cumsum(content["lengths"])
    hashes = content["vocabulary"][content["words"]]
    return np.insert(
        hashes, np.repeat(ends, len(separator)), np.tile(separator, len(ends))
    )
