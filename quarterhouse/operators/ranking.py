"""Ranks and shares within groups. Apply them to aggregates, not to fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from quarterhouse.functions.measures import ratio


def rank_within(group_cols: Sequence[str], measure_col: str) -> Column:
    """Rank rows within each group by descending `measure_col`, starting at 1. Ties leave gaps."""
    return rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure_col)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, k: int
) -> DataFrame:
    """Return each group's rows with `rnk` <= `k`. Ties can yield more than `k` rows.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole group.
    """
    return df.withColumn("rnk", rank_within(group_cols, measure_col)).where(
        col("rnk") <= k
    )


def share_of_total(group_cols: Sequence[str], measure_col: str) -> Column:
    """Return each row's `measure_col` as a fraction of its group total."""
    return ratio(measure_col, F.sum(measure_col).over(Window.partitionBy(*group_cols)))
