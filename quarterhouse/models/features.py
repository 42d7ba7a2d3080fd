"""Feature expressions shared by the models. Each is bounded to limit the effect of outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, log1p, when

# Ratings go up to 5 and nearly all exceed 4, so they are centred and the lower tail is clipped.
TYPICAL_RATING = 4.5
LOW_RATING = 3.5
TOP_RATING = 5.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def centred_rating() -> Column:
    """Return the clipped rating minus `TYPICAL_RATING`, or null if the rating is out of range."""
    rating = col("review_scores_rating")
    valid_rating = when((rating > 0) & (rating <= TOP_RATING), rating)
    return clamp(valid_rating, LOW_RATING, TOP_RATING) - TYPICAL_RATING


def log_reviews() -> Column:
    review_count = col("number_of_reviews")
    return when(review_count >= 0, log1p(review_count))


def with_missing_flags(*columns: Column) -> list[Column]:
    """Follow each column with a null indicator, so a linear model can account for missingness."""
    return [feature for column in columns for feature in (column, column.isNull())]


def feature_vector(columns: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, filling nulls with 0."""
    features = [coalesce(column.cast("double"), lit(0.0)) for column in columns]
    return array_to_vector(array(*features))
