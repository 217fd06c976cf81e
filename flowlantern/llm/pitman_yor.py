"""Scores texts with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the same corpus.

Each block of documents sends its distinct n-grams to their shards. The shards run Gibbs sweeps to sample seating
arrangements and return the counts to the blocks, which average predictions over the samples. Shard state is written
once to a bucketed table, so each sweep shuffles only the messages between shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, struct

from flowlantern.llm.arrays import (
    counts_to_offsets,
    distinct_hashes,
    hash_pairs,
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
from flowlantern.llm.parcels import (
    MESSAGE_SCHEMA,
    decode_messages,
    build_records,
    encode_messages,
)
from flowlantern.llm.restaurants import (
    ROUTES,
    SAMPLES,
    NGRAM_COUNT_DTYPE,
    STATE,
    PitmanYor,
    Restaurants,
)
from flowlantern.operators.relational import union_by_name
from flowlantern.workspace import IntermediateTables

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_SHARDS_PER_BUCKET = 2
_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
_END_TOKEN = np.ones(1, np.uint64)
_SCORE_SCHEMA = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_train: Column,
    model: PitmanYor | None = None,
    *,
    shard_tokens: int = 2**20,
    passes: int = 3,
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, then score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended; null or empty text has only the
    end token. All out-of-vocabulary words share one extra vocabulary entry. Duplicate rows count once per occurrence
    in training. If the training set is empty, every token has probability 1. The result has only these columns:

    - ``doc_id`` and ``learned`` (whether the row was used for training);
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total over all training rows);
    - ``base_score``: the text's log10 probability under the smoothed unigram baseline;
    - ``score`` (log10 probability) and ``perplexity`` under the model, averaging each token's prediction over samples.

    Each task holds the n-grams of about ``shard_tokens`` tokens. Counting and scoring each run in ``passes``
    sequential passes, which reduces the scratch space needed without changing the result.
    """
    model, tables = model or PitmanYor(), IntermediateTables(
        docs.sparkSession, "pitman-yor"
    )
    row = struct(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(is_train, lit(False)).alias("learned"),
    )
    blocks, num_words = store_blocks(tables, docs, row, encode_words)
    restaurants = Restaurants(model, max(1, math.ceil(num_words / shard_tokens)))
    counts_by_pass = [
        tables.store(_count_ngrams(blocks, restaurants, pass_id, passes))
        for pass_id in range(passes)
    ]
    counts = union_by_name(counts_by_pass)
    topic = col("topic")
    is_unigram = (topic == STATE) & (floor(col("address") / restaurants.shards) == 1)
    train_tokens, vocab_size = (
        total or 0
        for total in counts.filter(is_unigram)
        .agg(F.sum("total"), F.sum("seen"))
        .first()
    )
    responses = tables.store(
        _sample_ngram_counts(
            tables, counts.drop("total", "seen"), restaurants, train_tokens, vocab_size
        )
    )
    tables.release_all_but(blocks, responses)

    def run_scoring_pass(pass_id: int) -> DataFrame:
        inputs = (
            df.filter(pmod(F.hash(df[0]), lit(passes)) == pass_id)
            for df in (blocks, responses)
        )
        return apply_with_messages(
            *inputs,
            lambda block, messages: _score_block(block, messages, model, vocab_size),
            _SCORE_SCHEMA,
        )

    scores = union_by_name(
        [tables.store(run_scoring_pass(pass_id)) for pass_id in range(passes)]
    )
    tables.release(blocks, responses)
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


def _count_ngrams(
    blocks: DataFrame, restaurants: Restaurants, pass_id: int, passes: int
) -> DataFrame:
    """Count the n-grams of the shards assigned to this pass. Each block emits one record per distinct n-gram."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            is_train = (
                block.rows.field("learned")
                .to_numpy(zero_copy_only=False)
                .repeat(block.content["lengths"] + 1)
            )
            for length, (is_valid, context, parent, ngrams) in enumerate(
                _iter_ngrams(block, restaurants.model.order)
            ):
                positions = np.flatnonzero(
                    is_valid
                    & (restaurants.addresses(ngrams, length) % passes == pass_id)
                )
                distinct, inverse = distinct_hashes(ngrams[positions])
                representatives = np.empty(len(distinct), np.int64)
                representatives[inverse] = positions
                counts = sum_by_index(inverse, is_train[positions], len(distinct))
                records = build_records(
                    NGRAM_COUNT_DTYPE,
                    context[representatives],
                    parent[representatives],
                    counts,
                )
                yield encode_messages(
                    records, restaurants.addresses(distinct, length), block.address
                )

    def merge_counts(shard: pa.Table) -> pa.Table:
        return restaurants.census(shard)

    shards = blocks.mapInArrow(emit_partial_counts, MESSAGE_SCHEMA).groupBy("address")
    return shards.applyInArrow(
        merge_counts, f"{MESSAGE_SCHEMA}, total bigint, seen bigint"
    )


def _sample_ngram_counts(
    tables: IntermediateTables,
    counts: DataFrame,
    restaurants: Restaurants,
    train_tokens: int,
    vocab_size: int,
) -> DataFrame:
    """Run the Gibbs sweeps and return messages containing the sampled n-gram counts for each block."""
    model, topic = restaurants.model, col("topic")
    num_buckets = min(
        math.ceil(restaurants.shards / _SHARDS_PER_BUCKET),
        int(tables.spark.conf.get(_MAX_BUCKETS)),
    )

    def make_sweep_fn(sweep: int) -> Callable[[pa.Table], pa.Table]:
        return lambda shard: restaurants.sweep(shard, sweep, train_tokens, vocab_size)

    def is_active(sweep: int) -> Column:
        """Match shards still active in ``sweep``. A shard of order n draws its last sample n sweeps before the end."""
        return col("address") < (model.sweeps - sweep + 1) * restaurants.shards

    shards = (
        counts.filter(topic != ROUTES)
        .repartition(num_buckets, "address")
        .groupBy("address")
    )
    output = tables.store_bucketed(
        shards.applyInArrow(make_sweep_fn(1), MESSAGE_SCHEMA), "sender", num_buckets
    )
    states, samples = output.filter(topic == STATE), []
    for sweep in range(2, model.sweeps + 1):
        messages = output.filter((topic != STATE) & (topic < SAMPLES))
        sweep_result = _apply_to_shard_states(
            states.filter(is_active(sweep)), messages, make_sweep_fn(sweep)
        )
        previous_output = output
        output = tables.store(
            sweep_result.filter(is_active(sweep + 1) | (topic >= SAMPLES))
        )
        if sweep > 2 and not samples:
            tables.release(previous_output)
        if model.sample_at(sweep, model.order) >= 0:
            samples.append(output.filter(topic >= SAMPLES))
    return _apply_to_shard_states(
        states,
        union_by_name([counts.filter(topic == ROUTES), *samples]),
        restaurants.answer,
    )


def _apply_to_shard_states(
    states: DataFrame, messages: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Cogroup each shard's state with its incoming messages and apply ``func`` to the combined table."""

    def process_shard(state: pa.Table, incoming: pa.Table) -> pa.Table:
        return func(pa.concat_tables([state, incoming]))

    return (
        states.groupBy("sender")
        .cogroup(messages.groupBy("address"))
        .applyInArrow(process_shard, MESSAGE_SCHEMA)
    )


def _iter_ngrams(block: Block, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-token arrays (validity mask, context, parent, hash) for each n-gram length from 0 to ``order``.

    The mask is true where an n-gram of that length ends. Each document's end token also serves as the next
    document's start token, and no context extends back past it.
    """
    tokens = get_word_hashes(block, _END_TOKEN)
    positions = positions_within_runs(block.content["lengths"] + 1)
    zero_hash = np.zeros(1, np.uint64)
    zeros, ngrams = (
        np.broadcast_to(value, tokens.shape)
        for value in (zero_hash, hash_pairs(zero_hash, zero_hash))
    )
    yield positions >= 0, zeros, zeros, ngrams
    for length in range(1, order + 1):
        context = np.roll(ngrams, 1)
        parent = ngrams if length > 1 else tokens
        ngrams = hash_pairs(context, parent)
        yield positions >= length - 2, context, parent, ngrams


def _score_block(
    block: Block, messages: pa.Table, model: PitmanYor, vocab_size: int
) -> pa.Table:
    doc_lengths = block.content["lengths"] + 1
    starts = counts_to_offsets(doc_lengths)[:-1]
    lower_order = None
    probabilities = np.full((model.samples, doc_lengths.sum()), 1 / (vocab_size + 1))
    for length, (is_valid, _, _, ngrams) in enumerate(_iter_ngrams(block, model.order)):
        stats = decode_messages(messages, model.answer_type(length), length)[0]
        inverse = np.zeros(len(ngrams), np.int64)
        if length == 0:
            total = stats["occurrences"][0] + BASE_SMOOTHING * (vocab_size + 1)
        else:
            inverse[is_valid] = distinct_hashes(ngrams[is_valid])[1]
            context_stats, context_idx = lower_order
            masses = np.broadcast_to(stats["mass"], (len(stats), model.samples))
            for sample, probability in enumerate(probabilities):
                num_customers, num_tables = (
                    context_stats[name][:, sample].take(context_idx)
                    for name in ("seated", "opened")
                )
                predicted = model.predict(
                    masses[:, sample].take(inverse),
                    num_customers,
                    num_tables,
                    probability,
                )
                np.copyto(probability, predicted, where=is_valid)
        if length == 1:
            known_counts = np.add.reduceat(
                (stats["occurrences"] > 0)[inverse], starts, dtype=np.int64
            )
            base_scores = np.add.reduceat(
                np.log10((stats["occurrences"] + BASE_SMOOTHING) / total)[inverse],
                starts,
            )
        lower_order = stats, np.roll(inverse, 1)
    return pa.table(
        {
            "doc_id": block.rows.field("doc_id"),
            "learned": block.rows.field("learned"),
            "n_tokens": doc_lengths,
            "n_known": known_counts,
            "base_score": base_scores,
            "score": np.add.reduceat(np.log10(probabilities.mean(0)), starts),
        }
    )
