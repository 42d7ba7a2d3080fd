"""Hierarchical best-fit bin packing of document chunks into training sequences.

Chunks are hash-partitioned into groups, and each group is packed independently using best-fit
decreasing. Nearly full bins are final. Underfull bins are promoted to the next level of a merge
tree, where they are repacked as items with those of neighbouring groups. Packing uses only lengths;
token ids are not shuffled until their placements are known.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quarterhouse.llm.frames import checkpoint_to_scratch


def pack(
    chunks: DataFrame,
    capacity: int,
    group_size: int = 50_000,
    fan_in: int = 8,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`; chunks in a sequence are contiguous.

    `chunks` must have a `length` from 1 to `capacity`, as produced by `tokens.chunk_documents`.
    Every row is placed once, including duplicates, and equal lengths are placed in read order. Each
    task packs at most roughly `group_size` items, and `fan_in` groups are merged at each tree level.
    Empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    chunks = checkpoint_to_scratch(
        chunks.withColumn("_item", monotonically_increasing_id())
    )
    items = chunks.where(col("length") != capacity)
    n_groups = max(ceil(items.count() / group_size), 1)
    items = items.select(
        col("_item").alias("item"),
        col("length").cast("long").alias("size"),
        pmod(xxhash64("_item"), lit(n_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, fill_threshold * capacity, ceil(group_size / fan_in)
        )

    levels = []
    while True:
        schema = "item long, bin long, offset long, group long, underfull long"
        levels.append(
            checkpoint_to_scratch(
                items.groupBy("group").applyInArrow(pack_group, schema)
            )
        )
        if n_groups == 1:
            break
        n_groups = ceil(n_groups / fan_in)
        items = levels[-1].select(
            "item",
            col("underfull").alias("size"),
            floor(col("group") / fan_in).alias("group"),
        )
        items = items.where(col("size") > 0)

    placements = reduce(_resolve_placements, reversed(levels)).select(
        "item", "bin", "offset"
    )
    chunks = chunks.drop("sequence_id", "offset")
    singleton_cols = {"sequence_id": col("_item"), "offset": lit(0).cast("long")}
    full_chunks = chunks.where(col("length") == capacity).withColumns(singleton_cols)
    partial_chunks = chunks.where(col("length") != capacity)
    partial_chunks = partial_chunks.join(
        placements.toDF("_item", "sequence_id", "offset"), "_item"
    )
    return full_chunks.unionByName(partial_chunks).drop("_item")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item_index, size in enumerate(sizes):
        if not 0 < size <= capacity:
            raise ValueError(
                f"A length of {size} does not fit a sequence of {capacity}"
            )
        fit_index = bisect_left(open_bins, (size,))
        remaining, bin_id = (
            open_bins.pop(fit_index)
            if fit_index < len(open_bins)
            else (capacity, item_index)
        )
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, min_fill: float, max_promoted: int
) -> pa.Table:
    """Pack one group, recording each promoted bin's fill as `underfull` on its first item.

    Only the `max_promoted` emptiest bins are promoted, which bounds the size of the next level. This
    costs little packing efficiency: best fit leaves at most one bin per group half empty, and no two
    fuller bins can be merged.
    """
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    bins, offsets = pack_best_fit(group["size"].to_pylist(), capacity)
    fills = np.bincount(bins, group["size"].to_numpy(), len(bins)).astype(np.int64)
    underfull = np.flatnonzero((fills > 0) & (fills < min_fill))
    promoted = underfull[np.argsort(fills[underfull], kind="stable")[:max_promoted]]
    return pa.table(
        {
            "item": group["item"],
            "bin": group["item"].take(bins),
            "offset": offsets,
            "group": group["group"],
            "underfull": fills * np.isin(np.arange(len(bins)), promoted),
        }
    )


def _resolve_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap the bins and offsets in `lower` using the placements of those bins in `upper`."""
    bin_mapping = upper.select("item", "bin", "offset").toDF(
        "bin", "moved_to", "moved_by"
    )
    return lower.join(bin_mapping, "bin", "left").select(
        "item",
        coalesce("moved_to", "bin").alias("bin"),
        (col("offset") + coalesce("moved_by", lit(0))).alias("offset"),
    )
