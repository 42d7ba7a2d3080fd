"""Ratios and conditional aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole` as a fraction, or null if `whole` is zero or null."""
    return try_divide(part, whole)


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    return total(when(condition, col(amount) if isinstance(amount, str) else amount))


def mean_if(condition: Column, column: str) -> Column:
    return avg(when(condition, col(column)))
