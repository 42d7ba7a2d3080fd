"""Diagnostics for how raw source values are parsed and flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    when,
)

from quarterhouse.functions.parsing import parse_date, parse_flag, parse_money
from quarterhouse.plans import silver
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY
from quarterhouse.quality import profiling
from quarterhouse.quality.deliveries import listing_checks

NUMERIC_COLUMNS = (
    "host_listings_count",
    "accommodates",
    "bedrooms",
    "number_of_reviews",
    "review_scores_rating",
)


def price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing price with its parsed amount."""
    listings = Layers(spark, data_dir).bronze_listings
    return profiling.mapping_frequency(listings, "price", parse_money, "parsed")


def superhost_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw superhost flag with its parsed value."""
    listings = Layers(spark, data_dir).bronze_listings
    return profiling.mapping_frequency(
        listings, "host_is_superhost", parse_flag, "parsed"
    )


def availability_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw availability flag with its parsed value."""
    calendar = Layers(spark, data_dir).bronze_calendar
    return profiling.mapping_frequency(calendar, "available", parse_flag, "parsed")


def date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw calendar date with its parsed value."""
    calendar = Layers(spark, data_dir).bronze_calendar
    return profiling.mapping_frequency(calendar, "date", parse_date, "parsed")


def number_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw count and rating in the listings with its parsed value."""
    unpivoted = Layers(spark, data_dir).bronze_listings.unpivot(
        [], NUMERIC_COLUMNS, "field", "text"
    )
    parsed = [
        when(col("field") == name, silver.LISTING_PARSERS[name](col("text")))
        for name in NUMERIC_COLUMNS
    ]
    return profiling.row_counts(unpivoted, unpivoted.columns).withColumn(
        "parsed", coalesce(*parsed)
    )


def room_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw values and rows per normalized room type."""
    normalized = silver.normalize_room_type(col("room_type")).alias(
        "room_type_normalized"
    )
    return (
        Layers(spark, data_dir)
        .bronze_listings.groupBy(normalized)
        .agg(
            count_distinct("room_type").alias("spellings"),
            count("*").alias("row_count"),
        )
    )


def listings_before_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source listing rows with silver column names and types, including duplicates."""
    return Layers(spark, data_dir).parsed_listings


def silver_listings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten silver listings in key order."""
    return profiling.preview(
        Layers(spark, data_dir).silver_listings, [*SNAPSHOT_KEY, "listing_id"]
    )


def reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with and without reviews per snapshot, treating a null count as no reviews."""
    return profiling.row_counts(
        Layers(spark, data_dir).silver_listings, [*SNAPSHOT_KEY, "has_reviews"]
    )


def inverted_stay_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows for each pair of stay limits where the minimum exceeds the maximum."""
    inverted = Layers(spark, data_dir).parsed_calendar.where("has_nights_anomaly")
    return profiling.row_counts(inverted, ["minimum_nights", "maximum_nights"])


def usable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing-days included in and excluded from occupancy, per snapshot."""
    calendar = Layers(spark, data_dir).silver_calendar
    return profiling.row_counts(calendar, [*SNAPSHOT_KEY, "has_valid_availability"])


def rating_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of parsed ratings in source listing rows, per snapshot and overall."""
    listings = Layers(spark, data_dir).parsed_listings
    return profiling.null_rate(listings, SNAPSHOT_KEY, "review_scores_rating")


def adjusted_price_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of raw adjusted calendar prices, per city and overall."""
    calendar = Layers(spark, data_dir).bronze_calendar.withColumn(
        "city", col("_source_city")
    )
    return profiling.column_completeness(calendar, ["city"], "adjusted_price")


def listing_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source listing rows with a missing id or invalid values, per snapshot and overall."""
    listings = Layers(spark, data_dir).parsed_listings
    return profiling.quality_counts(listings, SNAPSHOT_KEY, listing_checks())


def suspect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver listings that fail any check used by `listing_quality_counts`."""
    fails_any_check = array_contains(array(*listing_checks().values()), True)
    output_columns = [
        *LISTING_SNAPSHOT_KEY,
        "host_id",
        "price",
        "accommodates",
        "review_scores_rating",
    ]
    return (
        Layers(spark, data_dir)
        .silver_listings.where(fails_any_check)
        .select(*output_columns)
    )
