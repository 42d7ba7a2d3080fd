"""Quality flags and change labels. Flags are never null, so filters cannot silently drop rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, when


def holds(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(operator.and_, map(isnotnull, columns))


def is_positive(number: Column) -> Column:
    return holds(number > 0)


def is_inverted_range(low: Column, high: Column) -> Column:
    return holds(low > high)


def transition_label(before: Column, after: Column, status: str) -> Column:
    """Label the transition between two values of a boolean `status`, such as `LOST_SUPERHOST`."""
    direction = when(after, f"GAINED_{status}").otherwise(f"LOST_{status}")
    return when(before != after, direction).otherwise("OTHER_CHANGE")
