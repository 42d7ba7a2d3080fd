"""Exact per-group quantiles that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.operators.joins import join_small_totals

# The sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return each group's non-null count n as `group_size`, plus a struct per named fraction p.

    With values ranked in ascending order from 1, `low` is the value at rank ceil(p * n) and `high`
    is the value at rank floor(p * n) + 1. They are equal unless p * n is an integer, and their mean
    at p = 0.5 is the median. Nulls in `group_cols` compare as equal.

    A mergeable sketch first bounds each quantile. Values outside the bounds are only counted, so
    the window that finds the exact rank processes a few ten-thousandths of a large group.
    """
    if not all(0 < fraction < 1 for fraction in fractions.values()):
        raise ValueError("Fractions must lie strictly between 0 and 1")
    values = df.select(*group_cols, col(value_col).alias("value")).where(
        all_not_null("value")
    )
    bounds = values.groupBy(*group_cols).agg(
        array(*(_quantile_bounds(p, accuracy) for p in set(fractions.values()))).alias(
            "brackets"
        )
    )
    clamped = (
        when(col("value") < col("floor"), float("-inf"))
        .when(col("value") > col("ceiling"), float("inf"))
        .otherwise(col("value"))
    )
    counts = (
        join_small_totals(values, bounds, group_cols)
        .select(*group_cols, "value", inline("brackets"))
        .groupBy(*group_cols, "fraction", clamped.alias("value"))
        .count()
    )
    window = Window.partitionBy(*group_cols, "fraction")
    ranked = counts.withColumns(
        {
            "last_position": F.sum("count").over(window.orderBy("value")),
            "group_size": F.sum("count").over(window),
        }
    )
    return ranked.groupBy(*group_cols, "group_size").agg(
        *(_quantile(fraction).alias(name) for name, fraction in fractions.items())
    )


def _quantile_bounds(fraction: float, accuracy: int) -> Column:
    """Return bounds guaranteed to contain the quantile. Null means unbounded on that side.

    One third of the margin covers the sketch error. The rest spans at least two ranks once a group
    has `accuracy` rows. Smaller groups are ranked in full.
    """
    margin = 3 / accuracy
    bound_fractions = [fraction - margin, fraction + margin]
    estimates = percentile_approx(
        "value", [min(max(p, 0.0), 1.0) for p in bound_fractions], accuracy
    )
    lower_bound, upper_bound = (
        when((count("*") >= accuracy) & lit(0 < bound_fraction < 1), estimates[i])
        for i, bound_fraction in enumerate(bound_fractions)
    )
    return struct(
        lit(fraction).alias("fraction"),
        lower_bound.alias("floor"),
        upper_bound.alias("ceiling"),
    )


def _quantile(fraction: float) -> Column:
    def value_at(rank: Column) -> Column:
        reaches_rank = (col("fraction") == fraction) & (col("last_position") >= rank)
        return F.min(when(reaches_rank, col("value")))

    target_rank = col("group_size") * fraction
    return struct(
        value_at(ceil(target_rank)).alias("low"),
        value_at(floor(target_rank) + 1).alias("high"),
    )
