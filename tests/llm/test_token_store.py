"""Test wavelet matrix queries against array scans, and token store round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from flowlantern.llm import token_store
from flowlantern.llm.token_store import write_token_store
from flowlantern.llm.wavelet_matrix import PAGE_BITS, WaveletMatrix, write_shard
from tests.llm.corpora import documents, sort_null_safe, edge_case_rows, random_text
from tests.llm.test_bpe import library_ids

ROWS = [
    *edge_case_rows(),
    (3, "a<|endoftext|>b, c!"),
    *((doc_id, random_text(doc_id, 60)) for doc_id in range(50, 10, -1)),
]


def make_shard(tokens: np.ndarray) -> tuple[WaveletMatrix, int]:
    sink = pa.BufferOutputStream()
    write_shard(sink, tokens, pa.array([1]), np.array([0, len(tokens)]))
    buffer = sink.getvalue()
    return WaveletMatrix(pa.BufferReader(buffer)), buffer.size


@pytest.mark.parametrize(
    ("size", "kinds"),
    [(1, 1), (9, 2), (5000, 256), (PAGE_BITS, 257), (5 * PAGE_BITS + 3, 90_000)],
)
def test_access_count_and_locate_match_array_scan(size, kinds):
    rng = np.random.default_rng(size)
    tokens = rng.integers(0, kinds, size).astype(np.uint32)
    shard = make_shard(tokens)[0]
    positions = np.append(rng.integers(0, size, 50), [0, size - 1])
    assert (shard.alphabet[shard.numbers()] == tokens).all()
    assert (shard.access(positions) == tokens[positions]).all()
    for token in [*tokens[positions[:3]].tolist(), kinds]:
        assert shard.locate(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert shard.count(token) == (tokens == token).sum()
        assert (
            shard.count(token, size // 3, size // 2)
            == (tokens[size // 3 : size // 2] == token).sum()
        )


def test_skewed_tokens_compress_to_under_half_of_raw_size():
    tokens = np.minimum(np.random.default_rng(0).zipf(1.5, 200_000), 50_000).astype(
        np.uint16
    )
    assert make_shard(tokens)[1] < tokens.nbytes / 2


def test_rejects_invalid_shard_file():
    with pytest.raises(ValueError, match="not a token shard"):
        WaveletMatrix(pa.BufferReader(b"x" * 64))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_token_store(
        documents(spark, ROWS),
        str(tmp_path_factory.mktemp("tokens")),
        shard_tokens=2000,
    )


def test_documents_round_trip_in_id_order_with_contiguous_offsets(store):
    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    assert store.manifest().count() > 3
    assert sort_null_safe(
        (row.doc_id, row.token_ids) for row in stored_docs
    ) == sort_null_safe((doc_id, [*library_ids(text), 0]) for doc_id, text in ROWS)
    assert [row.doc_id for row in stored_docs] == sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda x: (x is None, x)
    )
    assert [row.start for row in stored_docs] == np.cumsum(
        [0, *(row.n_tokens for row in stored_docs)]
    )[:-1].tolist()


def test_store_queries_match_full_scan(store):
    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    token_rows = [
        (row.doc_id, offset, token)
        for row in stored_docs
        for offset, token in enumerate(row.token_ids)
    ]
    tokens = [token for *_, token in token_rows]
    positions = [0, 1999, 2500, len(token_rows) - 1]
    assert dict(store.tokens_at([-1, *positions, len(token_rows)]).collect()) == {
        pos: tokens[pos] for pos in positions
    }
    assert dict(store.count([0, 50_000], 100, 5000).collect()) == {
        0: tokens[100:5000].count(0),
        50_000: 0,
    }
    expected = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(token_rows)
        if token == 0
    ]
    assert sort_null_safe(store.occurrences(0).collect()) == sort_null_safe(expected)


def test_ignores_orphan_files_from_failed_task_attempts(
    spark, store, tmp_path, monkeypatch
):
    def write_then_fail_first_attempt(*args):
        write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_store, "write_shard", write_then_fail_first_attempt)
    retried_store = write_token_store(documents(spark, ROWS), str(tmp_path))
    assert len(list(tmp_path.glob("*.wm"))) > retried_store.manifest().count()
    assert sort_null_safe(retried_store.documents().collect()) == sort_null_safe(
        store.documents().collect()
    )


def test_rejects_overwriting_existing_store(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ROWS), store.folder)


def test_empty_table_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path)).documents().collect()
        == []
    )
