"""Diffs between two versions of a table. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from quarterhouse.operators.day_blocks import DAY_BITS_COLUMN, as_blocks
from quarterhouse.operators.survivors import semi_join_on_key
from quarterhouse.session import materialize


def row_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the net change as `copies_gained`."""
    deltas = after.withColumn("copies_gained", lit(1)).unionByName(
        before.withColumn("copies_gained", lit(-1))
    )
    net_deltas = deltas.groupBy(*after.columns).agg(
        F.sum("copies_gained").alias("copies_gained")
    )
    return net_deltas.where(col("copies_gained") != 0)


def daily_diff(before: DataFrame, after: DataFrame, day_col: str) -> DataFrame:
    """Return the `row_diff` of daily rows as single-day blocks (see `day_blocks`).

    A block is unchanged if both versions contain the same days with no duplicates. Only rows in
    the remaining blocks are shuffled individually.
    """
    versions = [as_blocks(df, day_col) for df in (before, after)]
    block_key = [name for name in versions[0].columns if name != DAY_BITS_COLUMN]
    day_bits = col(DAY_BITS_COLUMN)
    empty_bits = lit(0)
    combined = versions[0].withColumns({"old_days": day_bits, "new_days": empty_bits})
    combined = combined.unionByName(
        versions[1].withColumns({"old_days": empty_bits, "new_days": day_bits})
    )
    old_bits = bit_or("old_days")
    new_bits = bit_or("new_days")
    is_same = (old_bits == new_bits) & (count("*") == 2 * bit_count(new_bits))
    candidate_blocks = materialize(
        combined.groupBy(*block_key).agg(is_same.alias("is_same")).where("NOT is_same")
    )
    if candidate_blocks.isEmpty():
        versions = [df.limit(0) for df in versions]
    return row_diff(
        *(semi_join_on_key(df, candidate_blocks, block_key) for df in versions)
    )


def keyed_diff(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every key in either version, with its non-key columns as `old` and `new` structs.

    The `change` column is INSERTED, DELETED, UPDATED or KEPT.
    """
    values = struct(*(name for name in after.columns if name not in key))
    old_df = before.select(*key, values.alias("old")).alias("before")
    new_df = after.select(*key, values.alias("new")).alias("after")
    key_pairs = {name: (col(f"before.{name}"), col(f"after.{name}")) for name in key}
    change_type = (
        when(isnull("old"), "INSERTED")
        .when(isnull("new"), "DELETED")
        .when(col("old") != col("new"), "UPDATED")
        .otherwise("KEPT")
    )
    joined = old_df.join(
        new_df, [equal_null(*pair) for pair in key_pairs.values()], "full"
    )
    key_cols = [coalesce(*pair).alias(name) for name, pair in key_pairs.items()]
    return joined.select(*key_cols, "old", "new", change_type.alias("change"))
