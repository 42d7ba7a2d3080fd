"""Helpers for joining aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quarterhouse.session import materialize


def join_totals(
    df: DataFrame, totals: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `totals`, which has one row per key, using null-safe equality.

    Spark broadcasts `totals` if its runtime size allows. Otherwise, skew join optimization splits
    hot keys across tasks, but only if both sides come directly from a shuffle, which an aggregate
    on the join key does not. Joining on a struct of the key columns forces that shuffle.
    """
    join_key = struct(*key_cols)
    keyed_totals = totals.withColumn("whole_key", join_key).drop(*key_cols)
    joined = df.withColumn("whole_key", join_key).join(keyed_totals, "whole_key", how)
    return joined.drop("whole_key")


def join_small_totals(
    df: DataFrame, totals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply `join_totals` to an aggregate expected to be small, such as one row per snapshot.

    `totals` is materialized first so Spark knows its actual size when planning the join. If it is
    small enough to broadcast, `df` is not shuffled.
    """
    return join_totals(df, materialize(totals), key_cols)
