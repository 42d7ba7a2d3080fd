"""Measure each filter's removals and redundancy across all permutations of a filter cascade.

A row's outcome at any step of any permutation depends only on the set of filters it fails. Spark
therefore counts rows by that bitmask, which reduces each part to a few rows regardless of its size.
Each mask maps to one packed big integer with a 64-bit field per counter and step. Summing a part's
integers sums all of its counters at once, and no field can carry into the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    regexp_count,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import LongType, StructType

from quarterhouse.llm.expressions import words
from quarterhouse.llm.frames import (
    document_key,
    checkpoint_to_scratch,
    text,
    with_steps,
)
from quarterhouse.operators.joins import join_totals

STANDARD_FILTERS = ("A", "B", "C", "D", "E")

# Seven filters give 35,280 steps across all permutations, or 2 MB of packed counters per mask.
MAX_FILTERS = 7
MAX_MASK_BITS = 9

# Number of buckets to spread one text's duplicates over. Spark splits any that are still too large.
_SALT_BUCKETS = 256
_COUNTER_DTYPE = np.dtype("<i8")


def evaluate_standard_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """Return each row's `doc_id`, `part` and a failure flag for each of five common filters.

    - `A`: the text has fewer than 50 words. Words are case-sensitive and split on ASCII whitespace.
    - `B`: fewer than 65% of its words are distinct.
    - `C`: more than 5% of its characters are uppercase ASCII letters.
    - `D`: it contains any of the characters `#$%&*|`.
    - `E`: it duplicates the text of a row with a smaller ID, in any part.

    Null text is treated as empty, and long text is not truncated. Null IDs sort last. Rows with the
    same ID and text do not count as duplicates of each other. No other columns are read.
    """
    hashed_df = docs.select(
        "doc_id",
        col(part).alias("part"),
        document_key()[0].alias("order"),
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
        text().alias("text"),
    )
    word_count = size("words").cast("long")
    uppercase_count = regexp_count("text", lit("[A-Z]"))
    failure_flags = {
        "A": word_count < 50,
        "B": 100 * size(array_distinct("words")).cast("long") < 65 * word_count,
        "C": 100 * uppercase_count.cast("long") > 5 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
    }
    flagged_df = with_steps(hashed_df, {"words": words(col("text"))}).withColumns(
        failure_flags
    )
    with_first_df = _with_first_occurrence(
        checkpoint_to_scratch(flagged_df.drop("text", "words"))
    )
    return with_first_df.select(
        "doc_id", "part", *failure_flags, (col("order") > col("first")).alias("E")
    )


def audit_filters(
    df: DataFrame,
    filters: Sequence[str] = STANDARD_FILTERS,
    losses: Mapping[str, Column] | None = None,
    part: str = "part",
    separator: str = "",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with its `filter` and counts.

    `filters` names boolean columns that are true when a row fails. `filter_order` is a permutation
    of those names joined by `separator`. Rows are counted within each part:

    - `kept`: rows remaining after the step.
    - `removed`: rows removed by the step.
    - `redundant`: rows that fail this filter but were removed by an earlier step.
    - `unique_fails`: rows that fail only this filter.
    - One column per entry in `losses`: rows removed by the step that satisfy that condition.
    - `shapley`: the filter's `removed` summed over all permutations. Divide by the number of
      permutations to get its Shapley value, the share of all removed rows attributed to it.

    A null part becomes the empty string, and a null flag or condition is treated as false.
    Duplicate rows are counted separately, and empty input gives empty output. No other columns
    are read.
    """
    losses = losses or {}
    flags = [*map(col, filters), *losses.values()]
    if not 0 < len(filters) <= MAX_FILTERS or len(flags) > MAX_MASK_BITS:
        raise ValueError(
            f"Audit 1 to {MAX_FILTERS} filters, or {MAX_MASK_BITS} with the losses"
        )
    mask = sum(when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
    part_key = coalesce(col(part).cast("string"), lit(""))
    mask_counts_df = df.groupBy(part_key.alias("part"), mask.alias("mask")).count()
    parts_df = mask_counts_df.groupBy("part").agg(
        collect_list(struct("mask", "count")).alias("masks")
    )

    counters = PackedCounters(tuple(filters), tuple(losses), separator)
    schema = StructType.fromDDL("part string, filter_order string, step int")
    for counter_name in counters.names:
        schema.add(counter_name, LongType())
    return parts_df.mapInArrow(counters.report, schema.add("filter", "string"))


@dataclass
class PackedCounters:
    """Audit counters packed into one big integer per bitmask.

    The low bits of a mask represent the `filters`, and the following bits the `losses`.
    """

    filters: tuple[str, ...]
    losses: tuple[str, ...] = ()
    separator: str = ""
    _packed: dict[int, int] = field(default_factory=dict)

    @property
    def names(self) -> tuple[str, ...]:
        return ("kept", "removed", "redundant", "unique_fails", *self.losses, "shapley")

    def pack(self, mask: int) -> int:
        """Return the packed contribution of one row with this mask to every counter and step."""
        if mask not in self._packed:
            failures = mask >> self._orders & 1
            cumulative = failures.cumsum(axis=1)
            removed = failures * (cumulative == 1)
            unique_fails = failures * (cumulative[:, -1:] == 1)
            loss_bits = range(len(self.filters), len(self.filters) + len(self.losses))
            loss_counts = [removed * (mask >> bit & 1) for bit in loss_bits]
            shapley = np.bincount(
                self._orders[removed == 1], minlength=len(self.filters)
            )
            fields = [
                cumulative == 0,
                removed,
                failures - removed,
                unique_fails,
                *loss_counts,
                shapley[self._orders],
            ]
            self._packed[mask] = int.from_bytes(
                np.array(fields, _COUNTER_DTYPE).tobytes(), "little"
            )
        return self._packed[mask]

    def add_up(self, mask_counts: Mapping[int, int]) -> np.ndarray:
        """Aggregate row counts per mask into an array of totals indexed by (counter, step)."""
        if sum(mask_counts.values()) * len(self._orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError("A part has too many rows for 64-bit counters")
        total = sum(count * self.pack(mask) for mask, count in mask_counts.items())
        num_bytes = len(self.names) * self._orders.size * _COUNTER_DTYPE.itemsize
        return np.frombuffer(
            total.to_bytes(num_bytes, "little"), _COUNTER_DTYPE
        ).reshape(len(self.names), -1)

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_orders = np.array(self.filters)[self._orders].tolist()
        steps = [
            (self.separator.join(order), step, filter_name)
            for order in filter_orders
            for step, filter_name in enumerate(order, 1)
        ]
        arrow_types = pa.string(), pa.int32(), pa.string()
        order_col, step_col, filter_col = map(pa.array, zip(*steps), arrow_types)
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"]):
                mask_counts = {entry["mask"]: entry["count"] for entry in masks.as_py()}
                yield pa.record_batch(
                    [
                        pa.repeat(part, len(steps)),
                        order_col,
                        step_col,
                        *self.add_up(mask_counts),
                        filter_col,
                    ],
                    ["part", "filter_order", "step", *self.names, "filter"],
                )

    @cached_property
    def _orders(self) -> np.ndarray:
        return np.array(list(permutations(range(len(self.filters)))))


def _with_first_occurrence(df: DataFrame) -> DataFrame:
    """Add `first`, the minimum `order` per `digest`. Keys are salted to handle skew."""
    salted_df = df.withColumn("salt", pmod(F.hash("order"), lit(_SALT_BUCKETS)))
    ranges_df = salted_df.groupBy("digest", "salt").agg(
        F.min("order").alias("first"), F.max("order").alias("last")
    )
    min_order_df = ranges_df.withColumn(
        "first", F.min("first").over(Window.partitionBy("digest"))
    )
    duplicates_df = min_order_df.where(col("first") < col("last")).drop("last")
    return join_totals(salted_df, duplicates_df, ["digest", "salt"], "left").withColumn(
        "first", coalesce("first", "order")
    )
