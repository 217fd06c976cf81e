"""Stores a tokenized corpus as wavelet-matrix shards that can be read, counted and searched in place."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flowlantern.llm.arrays import (
    as_binaries,
    as_lists,
    counts_to_offsets,
    from_binaries,
)
from flowlantern.llm.documents import document_key, text_bytes
from flowlantern.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceEncoder,
    read_tokenizer,
    build_token_bytes,
)
from flowlantern.llm.texts import text_slices
from flowlantern.llm.wavelet_matrix import WaveletMatrix, write_shard
from flowlantern.operators.relational import add_running_totals
from flowlantern.session import SHUFFLE_PARTITIONS, temporary_settings
from flowlantern.sources import files

_SHARD = "shard bigint, file string, n_documents bigint, n_tokens bigint"
_PIECES_PER_PHRASE, _PHRASES_PER_CALL = 64, 32
# Larger partitions give fuller shards and fewer piece cache misses per byte. Small Arrow batches limit memory use.
_LARGE_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
_DOCUMENTS_PER_BATCH = 512

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    eos_id: int = 0,
    shard_tokens: int = 2**23,
) -> TokenStore:
    """Tokenize each text with the ``tokenizers`` library, append ``eos_id``, and write the result in ``doc_id`` order.

    A null or empty text is encoded as just the EOS token. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort last. A shard holds whole documents and is closed once it reaches ``shard_tokens``.

    Each task attempt writes its own files, and only those listed in the manifest are part of the store. The manifest
    is written last, so the commit is atomic. Raises ``FileExistsError`` if ``folder`` already contains a store.
    """
    spark = docs.sparkSession
    store = TokenStore(docs.sparkSession, folder)
    if files.exists(spark, store.manifest_path):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    uri = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.resolve_arrow_path(uri)
        slices = _encode_batches(
            batches, tokenizer.value, eos_id, min(PIECE_SLICE_BYTES, shard_tokens)
        )
        first_shard_id = TaskContext.get().partitionId() << 24
        for shard_id, (doc_ids, lengths, tokens) in enumerate(
            _coalesce_slices(slices, shard_tokens), first_shard_id
        ):
            file_name = f"shard-{shard_id:012x}-{uuid.uuid4().hex[:12]}.wm"
            with file_system.open_output_stream(f"{root}/{file_name}") as sink:
                write_shard(sink, tokens, doc_ids, counts_to_offsets(lengths))
            entry = {
                "shard": shard_id,
                "file": file_name,
                "n_documents": len(doc_ids),
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])

    keyed_docs = docs.select(document_key().alias("document"), text_bytes())
    sorted_docs = (
        keyed_docs.repartitionByRange("document")
        .sortWithinPartitions("document")
        .select("document.doc_id", "text")
    )
    # Materialize the shard metadata first: running totals read their input twice, and shards must be written only once.
    staging_path = f"{folder}/_written-{uuid.uuid4().hex}"
    with temporary_settings(spark, _LARGE_TASKS):
        sorted_docs.mapInArrow(write_partition, _SHARD).write.parquet(staging_path)
    shards = add_running_totals(
        spark.read.schema(_SHARD).parquet(staging_path),
        ["shard"],
        {"end": col("n_tokens")},
    )
    manifest = shards.withColumn("start", col("end") - col("n_tokens")).drop(
        "end", "end_total"
    )
    manifest.write.parquet(store.manifest_path)
    files.delete_path(spark, staging_path)
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reads a store written by ``write_token_store``. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    folder: str

    @property
    def manifest_path(self) -> str:
        """Path of the shard manifest."""
        return f"{self.folder}/manifest"

    def manifest(self) -> DataFrame:
        """Return one row per shard, with its ``file``, ``n_documents``, ``n_tokens`` and ``start`` position."""
        return self.spark.read.schema(f"{_SHARD}, start bigint").parquet(
            self.manifest_path
        )

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

        ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """

        def read_shard(shard: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            codes = shard.numbers()
            for first_doc in range(0, len(shard.doc_ids), _DOCUMENTS_PER_BATCH):
                offsets = shard.doc_bounds[
                    first_doc : first_doc + _DOCUMENTS_PER_BATCH + 1
                ]
                ids = shard.alphabet[codes[offsets[0] : offsets[-1]]]
                yield {
                    "doc_id": shard.doc_ids[
                        first_doc : first_doc + _DOCUMENTS_PER_BATCH
                    ],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": (as_binaries if packed else as_lists)(
                        ids, offsets - offsets[0]
                    ),
                }

        ids_type = "binary" if packed else "array<int>"
        return self._ask(
            self.manifest(),
            read_shard,
            f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each ``position``. Out-of-range positions are omitted."""
        requested = np.array(positions, np.int64)

        def read_shard(shard: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            matched = requested[
                (requested >= shard_start) & (requested < shard_start + shard.size)
            ]
            yield {"position": matched, "token_id": shard.access(matched - shard_start)}

        shards = self._overlapping(
            min(positions, default=0), max(positions, default=0) + 1
        )
        return self._ask(shards, read_shard, "position bigint, token_id int")

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**62
    ) -> DataFrame:
        """Count ``occurrences`` of each ``token_id`` in ``[start, end)``. Empty if no shard overlaps that range."""
        unique_ids = sorted(set(token_ids))

        def read_shard(shard: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            counts = [
                shard.count(token, start - shard_start, end - shard_start)
                for token in unique_ids
            ]
            yield {
                "token_id": pa.array(unique_ids, pa.int32()),
                "occurrences": pa.array(counts, pa.int64()),
            }

        counts = self._ask(
            self._overlapping(start, end),
            read_shard,
            "token_id int, occurrences bigint",
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def read_shard(shard: WaveletMatrix, shard_start: int) -> Iterator[dict]:
            positions = shard.locate(token_id)
            doc_idx = np.searchsorted(shard.doc_bounds, positions, "right") - 1
            offsets = positions - shard.doc_bounds[doc_idx]
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": offsets,
            }

        return self._ask(
            self.manifest(), read_shard, "position bigint, doc_id bigint, offset bigint"
        )

    def _overlapping(self, start: int, end: int) -> DataFrame:
        return self.manifest().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )

    def _ask(
        self,
        shards: DataFrame,
        read_shard: Callable[[WaveletMatrix, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        uri = files.qualify_path(self.spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = files.resolve_arrow_path(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                    yield from map(
                        pa.record_batch,
                        read_shard(WaveletMatrix(source), entry["start"]),
                    )

        # Each manifest row represents a whole file, so the manifest's own size must not determine the parallelism.
        num_partitions = int(self.spark.conf.get(SHUFFLE_PARTITIONS))
        return shards.repartitionByRange(num_partitions, "start").mapInArrow(
            read_partition, schema
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    eos_id: int,
    slice_bytes: int,
) -> Iterator[EncodedBatch]:
    """Yield the document ids, token counts and tokens for each slice of documents."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = np.array(
        list(map(len, build_token_bytes(json.loads(tokenizer_json))))
    )

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        data, offsets = from_binaries(pieces, np.uint8)
        # The tokenizer is faster on multi-piece phrases, and re-splits them before each space followed by visible ASCII.
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_phrase_start = (
            (first_byte != 0x20) | (second_byte <= 0x20) | (second_byte >= 0x7F)
        )
        is_phrase_start[::_PIECES_PER_PHRASE] = True
        phrases = (
            as_binaries(data, offsets[np.append(is_phrase_start, True)])
            .cast(pa.string())
            .to_pylist()
        )
        token_ids = []
        for batch_start in range(0, len(phrases), _PHRASES_PER_CALL):
            inputs = [phrases[batch_start : batch_start + _PHRASES_PER_CALL]]
            token_ids += tokenizer.encode_batch_fast(
                inputs, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, "<i4")
        return as_binaries(
            ids, np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets)
        )

    encoder = PieceEncoder(encode_pieces)
    token_dtype = np.min_scalar_type(max(len(token_lengths), eos_id))
    for batch in batches:
        for rows, texts in text_slices(batch["text"], slice_bytes):
            ids, offsets = encoder.encode(texts)
            doc_ids = pa.array(batch["doc_id"][rows].to_pylist(), pa.int64())
            yield doc_ids, np.diff(offsets) + 1, np.insert(
                ids.astype(token_dtype), offsets[1:], eos_id
            )


def _coalesce_slices(
    slices: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate consecutive slices into batches of at least ``shard_tokens`` tokens. The last may be smaller."""

    def flush() -> EncodedBatch:
        doc_ids, lengths, tokens = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(tokens),
        )

    buffer: list[EncodedBatch] = []
    for encoded in slices:
        buffer.append(encoded)
        if sum(len(tokens) for *_, tokens in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()
