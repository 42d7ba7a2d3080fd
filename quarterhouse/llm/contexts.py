"""Exact next-byte counts per context, stored in a table that grows with the corpus.

Each context is keyed by its own bytes, so there are no collisions and unseen contexts have no
count. For lookups, events are range-partitioned into shards by history, and each shard is joined to
the contexts it needs. Adjacent histories share their low-order contexts, so few counts are
replicated across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from quarterhouse.llm.frames import checkpoint_to_scratch
from quarterhouse.llm.mixing import HISTORY_BYTES, CONTEXT_ORDERS, encode_states
from quarterhouse.llm.texts import TextBatch, counts_to_bounds

_HISTORY_BITS = 8 * HISTORY_BYTES
_HISTORY_MASK = (1 << _HISTORY_BITS) - 1
_BATCH_EVENTS = 1 << 12


@dataclass(frozen=True)
class ContextCounts:
    """Counts (`times`) per (`context`, `byte`). Each task looks up about `shard_events` events."""

    table: DataFrame
    shard_events: int

    @classmethod
    def of(cls, events: DataFrame, shard_events: int) -> ContextCounts:
        """Build the table by summing each event's `times` into its contexts of every order."""
        byte = shiftright("event", _HISTORY_BITS).alias("byte")
        grouped = events.select(_explode_contexts(), byte, "times").groupBy(
            "context", "byte"
        )
        return cls(
            checkpoint_to_scratch(grouped.agg(F.sum("times").alias("times"))),
            shard_events,
        )

    def look_up(self, events: DataFrame) -> DataFrame:
        """Return each distinct `event` with its `times` and packed per-bit `states`.

        `others` holds the leave-one-out states, which apply only to events included in the counts.
        Decode both columns with `unpack_states`.
        """
        num_shards = max(ceil(events.count() / self.shard_events), 1)
        sharded_df = events.repartitionByRange(num_shards, _history())
        sharded_df = checkpoint_to_scratch(
            sharded_df.withColumn("shard", spark_partition_id())
        )
        contexts_df = (
            sharded_df.select("shard", _explode_contexts())
            .distinct()
            .join(self.table, "context")
        )
        key = shiftleft("context", 8) + col("byte")
        counts_df = contexts_df.select(
            "shard", key.alias("key"), "times", lit(False).alias("asked")
        )
        shards = counts_df.union(
            sharded_df.select("shard", "event", "times", lit(True))
        ).groupBy("shard")
        schema = "event long, times long, states binary, others binary"
        return shards.applyInArrow(_look_up_shard, schema)


def unpack_states(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a binary column of states into an array indexed by (order, bit, event)."""
    return (
        TextBatch(column)
        .data.view(np.int16)
        .reshape(-1, len(CONTEXT_ORDERS), 8)
        .transpose(1, 2, 0)
    )


def _pack_states(states: np.ndarray) -> pa.Array:
    row_type = pa.binary(states[0].nbytes)
    return pa.Array.from_buffers(
        row_type, len(states), [None, pa.py_buffer(states)]
    ).cast(pa.binary())


def _history() -> Column:
    return col("event").bitwiseAND(_HISTORY_MASK)


def _explode_contexts() -> Column:
    """Explode an event into one `context` row per order.

    A context has its order in the high bits and the most recent history bytes in the low bits.
    """
    context_keys = [
        shiftright(_history(), 8 * (HISTORY_BYTES - order)) + (order << _HISTORY_BITS)
        for order in CONTEXT_ORDERS
    ]
    return explode(array(*context_keys)).alias("context")


def _look_up_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the states of the events in one shard.

    In query rows (`asked` is true), `key` is an event. In count rows, it is `context << 8 | byte`.
    """
    shard = pa.Table.from_batches(batches)
    keys, counts, is_query = (
        shard[name].to_numpy() for name in ("key", "times", "asked")
    )
    query_indices = np.flatnonzero(is_query)
    count_indices = np.flatnonzero(~is_query)
    query_indices = query_indices[np.argsort(keys[query_indices] & _HISTORY_MASK)]
    shard = pa.table({"event": keys[query_indices], "times": counts[query_indices]})
    count_indices = count_indices[np.argsort(keys[count_indices])]
    keys = keys[count_indices]
    prefix_sums = counts_to_bounds(counts[count_indices])

    for batch in shard.to_batches(_BATCH_EVENTS):
        events = batch["event"].to_numpy()
        states, leave_one_out = np.empty(
            (2, len(events), len(CONTEXT_ORDERS), 8), np.int16
        )
        for i, order in enumerate(CONTEXT_ORDERS):
            contexts = (events & _HISTORY_MASK) >> 8 * (
                HISTORY_BYTES - order
            ) | order << _HISTORY_BITS
            query_keys, inverse = np.unique(
                contexts << 8 | events >> _HISTORY_BITS, return_inverse=True
            )
            bit_counts = _count_bits(keys, prefix_sums, query_keys)
            one_hot_bits = np.unpackbits(query_keys.astype(np.uint8)).reshape(
                -1, 8, 1
            ) == np.arange(2)
            states[:, i] = encode_states(bit_counts)[inverse]
            leave_one_out[:, i] = encode_states(
                np.maximum(bit_counts - one_hot_bits, 0)
            )[inverse]
        yield batch.append_column("states", _pack_states(states)).append_column(
            "others", _pack_states(leave_one_out)
        )


def _count_bits(
    keys: np.ndarray, prefix_sums: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Count the zeros and ones that followed each bit prefix of each query key.

    The result is indexed by (key, bit, bit value). Keys with a common prefix form a contiguous
    range of the sorted `keys`, so each count is a difference of two `prefix_sums`.
    """
    counts = np.empty((len(query_keys), 8, 2), np.float32)
    low, high = (
        prefix_sums[keys.searchsorted((query_keys & ~255) + offset)]
        for offset in (0, 256)
    )
    for bit, shift in enumerate(range(7, -1, -1)):
        middle = prefix_sums[keys.searchsorted((query_keys >> shift | 1) << shift)]
        counts[:, bit, 0], counts[:, bit, 1] = middle - low, high - middle
        is_one = query_keys >> shift & 1
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return counts
