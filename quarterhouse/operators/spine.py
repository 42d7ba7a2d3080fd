"""Date spines: continuous sequences of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, explode, sequence, unix_date


def value_bounds(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum (`least`) and maximum (`greatest`) non-null value per group."""
    return df.groupBy(*group_by).agg(
        F.min(column).alias("least"), F.max(column).alias("greatest")
    )


def date_spine(bounds: DataFrame, date_column: str) -> DataFrame:
    """Generate one row per day from `least` to `greatest` inclusive. Null bounds yield no rows."""
    days = explode(sequence(unix_date("least"), unix_date("greatest")))
    return (
        bounds.withColumn(date_column, days)
        .withColumn(date_column, date_from_unix_date(date_column))
        .drop("least", "greatest")
    )
