"""Per-shard n-gram counting, Gibbs sampling and count lookups for a hierarchical Pitman-Yor model.

In Chinese restaurant process terms, an n-gram is a dish in the restaurant of its *context* (its first n - 1 words).
Each of its tables contributes a customer to its *parent* (its last n - 1 words). An n-gram is also the context of
longer n-grams and stores that restaurant's totals. The empty n-gram is the root restaurant.

N-grams are partitioned by their own hash, so even the largest restaurant causes no skew. Only n-grams that occur
at least twice are stored, because a single customer always occupies one table. In each sweep, a shard resamples its
table counts using the auxiliary variables and probabilities (``QUOTES``) that its contexts and parents sent in the
previous sweep, and replies with count adjustments (``TALLIES``). It sends the hashes of those contexts and parents
(``LINKS``) only once; the adjustments in every sweep follow the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowlantern.llm.arrays import distinct_hashes, hash_pairs, sum_by_index
from flowlantern.llm.parcels import (
    get_destination,
    keep,
    kept,
    decode_messages,
    build_records,
    encode_messages,
    assign_shards,
)
from flowlantern.llm.seating import sample_table_counts

# Message topics. Each sample has its own topic, starting at ``SAMPLES``.
STATE, ROUTES, LINKS, TALLIES, QUOTES, TOTALS, SAMPLES = range(7)

# An n-gram's hash combines its context and parent hashes. A unigram uses the word's own hash as the parent.
NGRAM_COUNT_DTYPE = np.dtype([("context", "<u8"), ("parent", "<u8"), ("count", "<u4")])
# Amounts to subtract from an n-gram's occurrences to get each of these counts, because longer n-grams share tables.
_SEATING_COUNTS_DTYPE = np.dtype(
    [("customers", "<i8"), ("seated", "<i8"), ("opened", "<i8")]
)
# An n-gram's predictive probability, and the auxiliary variable (``pull``) of the restaurant it is the context of.
_PARENT_PROBABILITY_DTYPE = np.dtype([("probability", "<f4"), ("pull", "<f4")])
# A restaurant's total customers (``seated``) and tables (``opened``). Only dishes that are also parents need them.
_SEATING_TOTALS_DTYPE = np.dtype([("seated", "<f4"), ("opened", "<f4")])
_EPSILON = 1e-35


@dataclass(frozen=True)
class PitmanYor:
    """A model of n-grams of up to ``order`` words that collects ``samples`` Gibbs samples after ``burn_in`` sweeps."""

    order: int = 2
    discount: float = 0.8
    strength: float = 50.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and min(self.order, self.samples, self.burn_in + 1) > 0
        ):
            raise ValueError(f"{self} is not a valid model")

    @property
    def sweeps(self) -> int:
        """The number of sweeps needed for the last sample to propagate to the root."""
        return 1 + self.burn_in + self.samples + self.order

    def sample_at(self, sweep_number: int, length: int) -> int:
        """Return the index of the sample that n-grams of ``length`` words record in the given sweep.

        Each length lags the next longer one by one sweep, so within a sample every parent's customer count
        equals the total table count of its children.
        """
        return sweep_number - 2 - self.burn_in - (self.order - length)

    def answer_type(self, length: int) -> np.dtype:
        """Return the dtype of an n-gram's scoring statistics. ``mass`` is ``customers - discount * tables``.

        Highest-order n-grams need only their mean mass, as predictions are linear in it with a fixed denominator.
        """
        if length == self.order > 1:
            return np.dtype([("mass", "<f4", (1,))])
        sample_fields = [
            (name, "<f4", (self.samples,)) for name in ("mass", "seated", "opened")
        ]
        return np.dtype([*sample_fields, ("occurrences", "<i8")])

    def predict(
        self,
        mass: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its restaurant's total ``customers`` and ``tables``."""
        return (mass + (self.strength + self.discount * tables) * parent_prob) / (
            self.strength + customers
        )


@dataclass(frozen=True)
class Restaurants:
    """Per-shard operations on the model. The n-grams of each length are split into ``shards`` partitions."""

    model: PitmanYor
    shards: int

    def addresses(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the shard address of each n-gram of the given length."""
        return length * self.shards + assign_shards(ngrams, self.shards)

    def census(self, messages: pa.Table) -> pa.Table:
        """Aggregate partial counts, initialise the state of repeated n-grams, and record each block's requests.

        Every row also carries the shard's occurrence count (``total``) and number of observed n-grams (``seen``).
        """
        address = get_destination(messages)
        length = address // self.shards
        partial_counts, senders = decode_messages(messages, NGRAM_COUNT_DTYPE)
        ngrams, inverse = distinct_hashes(
            hash_pairs(partial_counts["context"], partial_counts["parent"])
        )
        occurrences = sum_by_index(inverse, partial_counts["count"], len(ngrams))
        repeated_idx = np.flatnonzero(occurrences > 1)
        slots = occurrences.copy()
        slots[repeated_idx] = 2 + np.arange(len(repeated_idx))
        record_idx = np.empty(len(ngrams), np.int64)
        record_idx[inverse] = np.arange(len(inverse))
        records = partial_counts[record_idx[repeated_idx]]
        link_hashes = np.concatenate(
            [records["context"], records["parent" if length > 1 else "context"]]
        )
        links, link_idx = distinct_hashes(link_hashes)
        context_idx, parent_idx = np.split(link_idx, 2)
        owners = self.addresses(links, length - 1)
        state = {
            "occurrences": occurrences[repeated_idx],
            "homes": owners,
            "context": context_idx,
            "parent": parent_idx,
        }
        if length < self.model.order:
            state["grams"] = ngrams[repeated_idx]
        batches = [
            keep(state, address, STATE),
            keep(
                {"slots": slots[inverse], "steps": np.diff(senders, prepend=0)},
                address,
                ROUTES,
            ),
            *self._tallies(
                address,
                state,
                state["occurrences"],
                self._first_tables(state["occurrences"]),
            ),
        ]
        if length > 0:
            batches.append(encode_messages(links, owners, address, LINKS))
        result = pa.Table.from_batches(batches)
        for name, value in (
            ("total", occurrences.sum()),
            ("seen", np.count_nonzero(occurrences)),
        ):
            result = result.append_column(name, pa.array(np.full(len(result), value)))
        return result

    def sweep(
        self, messages: pa.Table, sweep_number: int, n_tokens: int, vocab_size: int
    ) -> pa.Table:
        """Run one Gibbs sweep, resampling the table count of every n-gram in the shard.

        The root sends the uniform probability. Other n-grams send their share of the ``n_tokens`` training tokens until
        they receive a parent probability. Only the first sweep returns the shard's state, as no later sweep changes it.
        """
        model = self.model
        address = get_destination(messages)
        state = kept(messages, STATE)
        if sweep_number == 1:
            links, _ = decode_messages(messages, np.uint64, LINKS)
            state["asked"] = np.searchsorted(state.pop("grams", links), links)
        length = address // self.shards
        occurrences = state["occurrences"]
        request_idx = state["asked"]
        rng = np.random.default_rng([model.seed, address, sweep_number])
        deltas, senders = decode_messages(messages, _SEATING_COUNTS_DTYPE, TALLIES)
        customers, total_customers, total_tables = (
            occurrences - sum_by_index(request_idx, deltas[name], len(occurrences))
            for name in ("customers", "seated", "opened")
        )
        link_params, _ = decode_messages(messages, _PARENT_PROBABILITY_DTYPE, QUOTES)
        if len(link_params):
            parent_prob = link_params["probability"][state["parent"]].astype(float)
            auxiliary = link_params["pull"][state["context"]].astype(float)
            tables = sample_table_counts(
                customers, auxiliary * parent_prob, model.discount, rng
            )
        else:
            tables = self._first_tables(customers)
        batches = self._tallies(address, state, customers, tables)
        counts = {"tables": tables}
        if length < model.order:
            counts |= {
                "customers": customers,
                "seated": total_customers,
                "opened": total_tables,
            }
            if len(link_params):
                context_totals = decode_messages(
                    messages, _SEATING_TOTALS_DTYPE, TOTALS
                )[0][state["context"]]
                mass = customers - model.discount * tables
                prob = model.predict(
                    mass,
                    context_totals["seated"],
                    context_totals["opened"],
                    parent_prob,
                )
            else:
                prob = occurrences / n_tokens / (1 if length else vocab_size + 1)
            auxiliary = model.discount * rng.standard_gamma(
                model.strength / model.discount + total_tables
            )
            params = build_records(
                _PARENT_PROBABILITY_DTYPE,
                np.maximum(prob, _EPSILON),
                np.maximum(auxiliary, _EPSILON),
            )
            batches.append(
                encode_messages(params[request_idx], senders, address, QUOTES)
            )
            if length + 1 < model.order:
                batches.append(
                    encode_messages(
                        build_records(
                            _SEATING_TOTALS_DTYPE, total_customers, total_tables
                        )[request_idx],
                        senders,
                        address,
                        TOTALS,
                    )
                )
        if 0 <= (sample_idx := model.sample_at(sweep_number, length)) < model.samples:
            batches.append(keep(counts, address, SAMPLES + sample_idx))
        if sweep_number == 1:
            batches.append(keep(state, address, STATE))
        return pa.Table.from_batches(batches)

    def answer(self, messages: pa.Table) -> pa.Table:
        """Send each block the sampled counts of the n-grams it requested."""
        model = self.model
        address = get_destination(messages)
        length = address // self.shards
        state = kept(messages, STATE)
        routes = kept(messages, ROUTES)
        samples = [
            kept(messages, SAMPLES + sample_idx) for sample_idx in range(model.samples)
        ]

        def stack_samples(name: str) -> np.ndarray:
            """Return a slot-by-sample matrix. Slots 0 and 1 represent all unseen and singleton n-grams respectively."""
            columns = (counts.get(name, state["occurrences"]) for counts in samples)
            return np.column_stack([np.append([0, 1], column) for column in columns])

        mass = stack_samples("customers") - model.discount * stack_samples("tables")
        dtype = model.answer_type(length)
        if dtype.names == ("mass",):
            responses = build_records(dtype, mass.mean(1, keepdims=True))
        else:
            responses = build_records(
                dtype,
                mass,
                stack_samples("seated"),
                stack_samples("opened"),
                stack_samples("occurrences")[:, 0],
            )
        return pa.Table.from_batches(
            [
                encode_messages(
                    responses.take(routes["slots"]),
                    np.cumsum(routes["steps"]),
                    address,
                    length,
                )
            ]
        )

    def _first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts that approximate the power-law growth of the Pitman-Yor process."""
        return np.round(customers**self.model.discount).astype(np.int64)

    def _tallies(
        self,
        address: int,
        state: dict[str, np.ndarray],
        customers: np.ndarray,
        tables: np.ndarray,
    ) -> list[pa.RecordBatch]:
        length = address // self.shards
        owners = state["homes"]
        occurrences = state["occurrences"]
        if length == 0:
            return []
        deltas = (
            sum_by_index(state[link], occurrences - count, len(owners))
            for link, count in (
                ("parent", tables),
                ("context", customers),
                ("context", tables),
            )
        )
        return [
            encode_messages(
                build_records(_SEATING_COUNTS_DTYPE, *deltas), owners, address, TALLIES
            )
        ]
