"""Unions by column name. Both keep duplicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_strict(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that must have the same columns, in any order."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_allow_missing(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
