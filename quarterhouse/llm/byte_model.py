"""Score texts with a byte-level context-mixing language model.

Fitting scans the corpus once. Spark counts the distinct events (a byte with its history) and
derives next-byte counts for every context. The events are hash-partitioned into shards of a fixed
target size, each shard trains a mixer online, and the mixers are averaged. The fitted model is
frozen during scoring, so a score depends only on its text, not on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    xxhash64,
)

from quarterhouse.llm.contexts import ContextCounts, unpack_states
from quarterhouse.llm.frames import (
    DOCUMENT_KEY,
    attach,
    document_key,
    map_texts,
    checkpoint_to_scratch,
    text,
)
from quarterhouse.llm.mixing import HISTORY_BYTES, CONTEXT_ORDERS, NUM_PARAMETERS, Mixer
from quarterhouse.llm.texts import (
    RaggedArray,
    TextBatch,
    counts_to_bounds,
    chunks,
    concat_ranges,
)
from quarterhouse.operators.joins import join_totals

# This byte never occurs in UTF-8. It pads the initial history and marks the end of a text.
_BOUNDARY = b"\xff"
_CHUNK_BYTES = 1 << 19
_CACHE_BITS = 21
_BYTES_PER_COST = 12
# Costs are quantized to this step so that their sum is order-independent.
_COST_STEP = np.float32(2**-24)


@dataclass(frozen=True)
class ByteModel:
    """A fitted model: context `counts`, training events with their states (`seen`) and a mixer."""

    counts: ContextCounts
    seen: DataFrame
    mixer: Mixer

    @classmethod
    def fit(cls, docs: DataFrame, shard_events: int = 400_000) -> ByteModel:
        """Fit the model on every byte of every text, after ASCII lowercasing.

        Counts are kept per context and stay distributed. Each task holds about `shard_events`
        distinct events. With no documents, the model assigns every byte a cost of eight bits.
        """
        texts = docs.select(text().alias("text"))
        partial_counts = texts.mapInArrow(_count_events, "event long, times long")
        events = checkpoint_to_scratch(
            partial_counts.groupBy("event").agg(F.sum("times").alias("times"))
        )
        counts = ContextCounts.of(events, shard_events)
        training_events = checkpoint_to_scratch(counts.look_up(events))
        return cls(
            counts,
            training_events,
            _train_averaged_mixer(training_events, shard_events),
        )

    def score(self, docs: DataFrame, broadcast_bytes: int = 24 << 20) -> DataFrame:
        """Add `score` (the log10 probability of the text and its end marker) and `bits_per_byte`.

        The end marker counts as a byte, so both are defined for an empty or null text. Costs of the
        most frequent events, up to `broadcast_bytes`, are summed map-side. All other events are
        joined to their context counts, which gives the same costs.

        Rows are scored independently and without truncation, so duplicate rows get identical scores
        and empty input gives empty output. Other columns pass through unless their names collide
        with an output column.
        """
        frequent_costs = (
            self._costs(self._frequent(broadcast_bytes)).toArrow().sort_by("event")
        )
        scorer = _Scorer(
            frequent_costs["event"].to_numpy(), frequent_costs["bits"].to_numpy()
        )
        score_struct = map_texts(
            scorer, "bits double, size long, rare array<long>", text(), _CHUNK_BYTES
        )
        partial_costs = checkpoint_to_scratch(
            docs.select(*document_key(), inline(array(score_struct)))
        )

        rare_events = partial_costs.select(
            *DOCUMENT_KEY, explode("rare").alias("event")
        )
        rare_counts = checkpoint_to_scratch(
            rare_events.groupBy("event").agg(count("*").alias("times"))
        )
        rare_costs = join_totals(
            rare_events,
            checkpoint_to_scratch(self._costs(self.counts.look_up(rare_counts))),
            ["event"],
        )
        all_costs = partial_costs.drop("rare").unionByName(
            rare_costs.drop("event"), allowMissingColumns=True
        )
        # Each copy of a document contributes one non-null size, so this corrects for duplicates.
        bits = F.sum("bits") / count("size")
        scores = all_costs.groupBy(*DOCUMENT_KEY).agg(
            (-bits * log10(2)).alias("score"),
            (bits / F.max("size")).alias("bits_per_byte"),
        )
        return attach(docs, checkpoint_to_scratch(scores))

    def _frequent(self, budget_bytes: int) -> DataFrame:
        """Return the most frequent training events whose costs fit in `budget_bytes`."""
        buckets = self.seen.groupBy(length(F.bin("times")) - 1).count().collect()
        min_count = 2**63 - 1
        for bucket, n_events in sorted(buckets, reverse=True):
            budget_bytes -= n_events * _BYTES_PER_COST
            if budget_bytes >= 0:
                min_count = 1 << bucket
        return self.seen.where(col("times") >= min_count)

    def _costs(self, event_states: DataFrame) -> DataFrame:
        """Return the coding cost of each `event`, in `bits`."""
        mixer = self.mixer

        def compute_costs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = mixer.cost(
                    unpack_states(batch["states"]), batch["event"].to_numpy()
                )
                bits = np.rint(bits / _COST_STEP) * _COST_STEP
                yield pa.record_batch({"event": batch["event"], "bits": bits})

        return event_states.select("event", "states").mapInArrow(
            compute_costs, "event long, bits float"
        )


class _EventCache:
    """A direct-mapped cache keyed by event. Most events repeat, so few miss and need sorting."""

    def __init__(self, value_type: type):
        self.events = np.full(1 << _CACHE_BITS, -1)
        self.values = np.zeros(1 << _CACHE_BITS, value_type)

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's slot and whether it is a cache hit."""
        slots = events.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            64 - _CACHE_BITS
        )
        return slots.view(np.int64), self.events.take(slots.view(np.int64)) == events


@dataclass
class _Scorer:
    """Computes each text's cost for `frequent` events, total event count and rare event list."""

    frequent: np.ndarray
    bits: np.ndarray

    @cached_property
    def _costs(self) -> _EventCache:
        return _EventCache(np.float32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        events = _extract_events(column)
        cache = self._costs
        slots, is_cached = cache.find(events.values)
        costs = cache.values.take(slots)
        misses, inverse = np.unique(events.values[~is_cached], return_inverse=True)
        miss_costs = self._find(misses)
        costs[~is_cached] = miss_costs[inverse]
        slots, _ = cache.find(misses)
        cache.events[slots], cache.values[slots] = misses, miss_costs
        rare_indices = np.flatnonzero(np.isnan(costs))
        costs[rare_indices] = 0
        bits = RaggedArray(costs.astype(np.float64), events.bounds).reduce(np.add)
        bounds = rare_indices.searchsorted(events.bounds).astype(np.int32)
        return (
            bits,
            events.sizes,
            pa.ListArray.from_arrays(bounds, events.values[rare_indices]),
        )

    def _find(self, events: np.ndarray) -> np.ndarray:
        """Look up each event's cost in bits, returning NaN for events that are not frequent."""
        if not len(self.frequent):
            return np.full(len(events), np.nan)
        positions = self.frequent.searchsorted(events).clip(max=len(self.frequent) - 1)
        return np.where(
            self.frequent[positions] == events, self.bits[positions], np.nan
        )


def _extract_events(column: pa.Array) -> RaggedArray:
    """Return each text's events: one per byte, plus one for the end marker."""
    lowercased = pc.ascii_lower(column).cast(pa.binary())
    texts = TextBatch(
        pc.binary_join_element_wise(
            _BOUNDARY * HISTORY_BYTES, lowercased, _BOUNDARY, b""
        )
    )
    is_event_start = np.ones(len(texts.data), bool)
    is_event_start[
        concat_ranges(
            texts.bounds[1:] - HISTORY_BYTES, np.full(len(texts), HISTORY_BYTES)
        )
    ] = False
    events = texts.octets[is_event_start].view(np.int64)
    events &= (1 << 8 * (HISTORY_BYTES + 1)) - 1
    return RaggedArray(events, counts_to_bounds(texts.sizes - HISTORY_BYTES))


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial event counts: per chunk for cache misses, and at task end for cache hits.

    The first event to occupy a cache slot is never evicted.
    """
    cache = _EventCache(np.int64)
    for batch in batches:
        for rows in chunks(batch["text"], _CHUNK_BYTES):
            events = _extract_events(batch["text"][rows]).values
            slots, is_cached = cache.find(events)
            np.add.at(cache.values, slots[is_cached], 1)
            misses, counts = np.unique(events[~is_cached], return_counts=True)
            yield pa.record_batch({"event": misses, "times": counts})
            slots, _ = cache.find(misses)
            is_free = cache.events[slots] < 0
            cache.events[slots[is_free]] = misses[is_free]
    has_hits = cache.values > 0
    yield pa.record_batch(
        {"event": cache.events[has_hits], "times": cache.values[has_hits]}
    )


def _train_averaged_mixer(training_events: DataFrame, shard_events: int) -> Mixer:
    """Train a mixer on each shard's shuffled events, and collect only the averaged parameters."""
    n_events = training_events.count()

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        events, counts, sort_keys = (
            shard[name].to_numpy() for name in ("event", "times", "draw")
        )
        order = np.lexsort((events, sort_keys))
        # States dominate a shard's memory, so reorder them chunk by chunk to avoid an extra copy.
        states = np.empty((len(CONTEXT_ORDERS), 8, len(events)), np.int16)
        positions = np.argsort(order)
        state_chunks = shard["others"].chunks
        for chunk, start in zip(
            state_chunks, counts_to_bounds(list(map(len, state_chunks)))
        ):
            states[..., positions[start : start + len(chunk)]] = unpack_states(chunk)
        mixer = Mixer.untrained()
        mixer.learn(states, events[order], counts[order])
        weighted_params = mixer.parameters.astype(np.float64) * len(events) / n_events
        yield pa.record_batch(
            {"parameter": np.arange(NUM_PARAMETERS), "share": weighted_params}
        )

    shard_id = pmod(xxhash64("event"), lit(max(ceil(n_events / shard_events), 1)))
    shards = training_events.drop("states").withColumns(
        {"shard": shard_id, "draw": F.hash("event")}
    )
    weighted_params = shards.groupBy("shard").applyInArrow(
        train_shard, "parameter long, share double"
    )
    parameters = np.zeros(NUM_PARAMETERS, np.float32)
    for param_index, mean in (
        weighted_params.groupBy("parameter").sum("share").collect()
    ):
        parameters[param_index] = mean
    return Mixer(parameters)
