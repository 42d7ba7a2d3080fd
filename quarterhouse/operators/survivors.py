"""Deterministic deduplication that keeps one complete row per key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def dedupe_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    needed: Collection[str] | None = None,
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Keep the greatest row per key, ranked by `order_by` and then the other columns left to right.

    Nulls sort lowest, and null keys compare equal. This is an aggregation, so each task partially
    deduplicates its rows before the shuffle, and it also works on streaming DataFrames. If `needed`
    is given, the result has only those columns, the key and the `tallies`. The `tallies` columns
    are excluded from the ranking and summed over all rows of a key.
    """
    columns = [name for name in df.columns if name not in tallies]
    output_columns = [
        name for name in columns if needed is None or name in (*key, *needed)
    ]
    sort_columns = required_sort_columns(
        [*order_by, *(name for name in columns if name not in (*key, *order_by))],
        output_columns,
    )
    if not sort_columns and not tallies:
        return df.select(*output_columns).distinct()
    sums = [F.sum(name).alias(name) for name in tallies]
    deduped_df = df.groupBy(*key).agg(F.max(struct(*sort_columns)).alias("best"), *sums)
    return deduped_df.select(*key, "best.*", *tallies).select(*output_columns, *tallies)


def required_sort_columns(
    sort_columns: Sequence[str], needed: Collection[str]
) -> list[str]:
    """Return the prefix of `sort_columns` that determines the greatest row's `needed` values.

    Later columns only break ties between rows that agree on those values. Spark cannot infer that,
    so it would read, parse and shuffle them all.
    """
    last_index = max(
        (index for index, name in enumerate(sort_columns) if name in needed), default=-1
    )
    return list(sort_columns[: last_index + 1])


def upsert(stored: DataFrame, arrived: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `arrived` plus the `stored` rows with no matching key. Key matching is null-safe."""
    return anti_join_on_key(stored, arrived, key).unionByName(arrived)


def anti_join_on_key(
    stored: DataFrame, arrived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `stored` rows with no key match in `arrived`, which an `upsert` would keep."""
    return _join_on_key(stored, arrived, key, "left_anti")


def semi_join_on_key(
    stored: DataFrame, arrived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `stored` rows with a key match in `arrived`, which an `upsert` would replace."""
    return _join_on_key(stored, arrived, key, "left_semi")


def _join_on_key(
    stored: DataFrame, arrived: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        col(f"stored.{name}").eqNullSafe(col(f"arrived.{name}")) for name in key
    ]
    return stored.alias("stored").join(arrived.alias("arrived"), join_conditions, how)
