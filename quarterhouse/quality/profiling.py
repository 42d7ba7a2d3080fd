"""Generic data profiling metrics, each computed in a single pass."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from quarterhouse.functions.flags import holds
from quarterhouse.functions.measures import ratio, total, sum_if
from quarterhouse.operators.unions import union_allow_missing


def row_counts(
    df: DataFrame, group_by: Sequence[str], output_column: str = "row_count"
) -> DataFrame:
    return df.groupBy(*group_by).agg(count("*").alias(output_column))


def quality_counts(
    df: DataFrame, group_by: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Count total rows and the rows matching each check, per group and overall.

    The grand total row has nulls in the `group_by` columns. It is returned, with zero counts, even
    if `df` is empty.
    """
    aggs = {
        "total_rows": count("*"),
        **{name: count_if(c) for name, c in checks.items()},
    }
    group_counts = df.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return union_allow_missing(
        [group_counts, group_counts.agg(*(total(name).alias(name) for name in aggs))]
    )


def null_rate(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute the null count and percentage of `column`, per group and overall."""
    count_column = f"null_{column}_rows"
    null_percent = ratio(col(count_column) * 100, "total_rows").alias(
        f"null_{column}_percent"
    )
    counts = quality_counts(df, group_by, {count_column: isnull(column)})
    return counts.select(*group_by, count_column, "total_rows", null_percent)


def column_completeness(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Count non-null values of `column` per group and overall. Return no rows if it is missing."""
    count_column = f"non_null_{column}_rows"
    has_column = column in df.columns
    counts = quality_counts(
        df, group_by, {count_column: isnotnull(column) if has_column else lit(False)}
    )
    return counts.select(*group_by, count_column, "total_rows").where(lit(has_column))


def mapping_frequency(
    df: DataFrame, column: str, mapping: Callable[[Column], Column], output_column: str
) -> DataFrame:
    """Return each value of `column` with its mapped value and row count, most frequent first."""
    mapped = mapping(col(column)).alias(output_column)
    value_counts = row_counts(df, [column]).select(column, mapped, "row_count")
    return value_counts.orderBy(desc("row_count"), column)


def duplicate_counts(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Summarize duplicates on `key` in one row, including keys whose `value_columns` conflict."""

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | holds(F.min(name) != F.max(name))

    key_stats = df.groupBy(*key).agg(
        count("*").alias("copies"),
        reduce(operator.or_, map(has_conflict, value_columns)).alias("conflict"),
    )
    return key_stats.agg(
        total("copies").alias("rows_before"),
        count("*").alias("rows_after"),
        (total("copies") - count("*")).alias("rows_removed"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if("conflict").alias("conflicting_keys"),
    )


def profile_text_columns(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Profile nulls, parse failures, distinct values and maximum length per group and column.

    Values are pre-aggregated, so each one is shuffled once per task and parsed once per group.
    """
    column_name = col("column_name")
    text = col("text")
    value_counts = row_counts(
        df.unpivot(list(group_by), list(columns), "column_name", "text"),
        [*group_by, "column_name", "text"],
    )
    parse_checks = [
        when(column_name == column, parse(text).isNull())
        for column, parse in parsers.items()
    ]
    parse_failed = text.isNotNull() & coalesce(*parse_checks, lit(False))
    return value_counts.groupBy(*group_by, column_name).agg(
        F.sum("row_count").alias("total_rows"),
        sum_if(text.isNull(), "row_count").alias("null_rows"),
        sum_if(parse_failed, "row_count").alias("unparsed_rows"),
        count(text).alias("distinct_values"),
        F.max(length(text)).alias("max_length"),
    )


def preview(df: DataFrame, key: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first rows in key order, nulls last. Deterministic, and avoids a full sort."""
    return df.orderBy(*map(asc_nulls_last, key)).limit(num_rows)
