"""Tokenization, array sums and regex match offsets using built-in Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    get,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even when a lambda references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def pieces(text: Column) -> Column:
    """Split text on ASCII whitespace, keeping empty tokens. Avoids running a regex."""
    for whitespace_char in string.whitespace.strip(" "):
        text = replace(text, lit(whitespace_char), lit(" "))
    return split(text, " ")


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(pieces(text), "")


def indexes(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Appending to an array in a fold would be O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + nvl(get(sums, i - offset), lit(0)))

    num_levels = ceil(log2(size(values))).cast("int")
    return aggregate(indexes(num_levels), values, add_shifted)


def regexp_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. `pattern` must not match the empty string.

    Each match is a struct with its `value`, `start` and exclusive `end` offsets in code points, and
    the text `before` and `after` it, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            let(lengths, running_totals),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).cast("long").alias("start"),
                end.cast("long").alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
