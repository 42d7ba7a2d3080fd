"""Partition pruning filters that restrict a job to the partitions affected by new rows.

Use these on partition columns only: their distinct values are collected to the driver, so their
cardinality must be low.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct non-null values of a partition column, in ascending order."""
    return sorted(
        value for (value,) in distinct_partitions(df, [column]) if value is not None
    )


def distinct_partitions(df: DataFrame, columns: Sequence[Column | str]) -> set[tuple]:
    """Collect the distinct combinations of `columns` in `df`."""
    return set(map(tuple, df.select(*columns).distinct().collect()))


def partition_filter_from_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that matches the combinations of `columns` found in `df`."""
    return partition_filter(columns, distinct_partitions(df, columns))


def partition_filter(columns: Sequence[str], partitions: Iterable[tuple]) -> Column:
    """Build a null-safe predicate: true where `columns` match one of `partitions`, else false.

    The predicate compares against literals, so it prunes partitions and row groups. It has one IN
    list on the first column per combination of the others, so put the highest-cardinality column
    first.
    """
    first_col, *other_cols = map(col, columns)
    values_by_group = defaultdict(set)
    for value, *other_values in partitions:
        values_by_group[tuple(other_values)].add(value)

    def build_predicate(other_values: tuple, values: set) -> Column:
        in_values = first_col.isin(sorted(values - {None}))
        first_matches = (
            first_col.isNull() | in_values
            if None in values
            else first_col.isNotNull() & in_values
        )
        return reduce(
            operator.and_,
            (c.eqNullSafe(v) for c, v in zip(other_cols, other_values)),
            first_matches,
        )

    return reduce(
        operator.or_,
        (build_predicate(*item) for item in values_by_group.items()),
        lit(False),
    )
