"""Occupancy reports: the share of listing-days that are booked or blocked.

Only days with non-null availability are counted. The calendar is always aggregated to one row per
listing and snapshot, or per day, before any join. The input may be the silver calendar or its
packed blocks, or the calendar fact table for reports that do not use the date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lead, lit, when

from quarterhouse.functions.dates import date_parts
from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import ratio, sum_if
from quarterhouse.operators.day_blocks import as_days, days_per_row
from quarterhouse.operators.ranking import rank_within
from quarterhouse.operators.scd2 import join_as_of
from quarterhouse.operators.spine import date_spine
from quarterhouse.plans.gold import dim_date, with_neighbourhood_name
from quarterhouse.plans.history import LISTING_DIMENSION
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY
from quarterhouse.session import materialize

DAY_COUNT_COLUMNS = ("total_listing_days", "booked_days")

# Minimum-stay bucket labels mapped to their inclusive lower bounds, in nights.
MIN_STAY_BUCKETS = {"30+": 30, "7-29": 7, "2-6": 2, "1": 1}


def day_count_aggs(calendar: DataFrame) -> list[Column]:
    """Return aggregate expressions that compute `DAY_COUNT_COLUMNS` from `calendar` rows."""
    available = col("available")
    days = days_per_row(calendar)
    return [
        sum_if(available.isNotNull(), days).alias("total_listing_days"),
        sum_if(~available, days).alias("booked_days"),
    ]


def day_sum_aggs() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated `DAY_COUNT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in DAY_COUNT_COLUMNS]


def count_days(calendar: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute `DAY_COUNT_COLUMNS` for each group with at least one non-null availability."""
    return (
        calendar.where(all_not_null("available"))
        .groupBy(*group_keys)
        .agg(*day_count_aggs(calendar))
    )


def with_occupancy_rate(day_counts: DataFrame) -> DataFrame:
    return day_counts.withColumn(
        "occupancy_rate", ratio("booked_days", "total_listing_days")
    )


def with_listing_day_counts(
    listings: DataFrame, calendar: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `DAY_COUNT_COLUMNS` from each listing's calendar in the same snapshot."""
    return listings.join(
        count_days(calendar, *LISTING_SNAPSHOT_KEY), list(LISTING_SNAPSHOT_KEY), how
    )


def by_city(calendar: DataFrame) -> DataFrame:
    """Compute occupancy per snapshot. The quarter refers to the snapshot, not the stay date."""
    return with_occupancy_rate(count_days(calendar, *SNAPSHOT_KEY))


def rank_cities_by_occupancy(calendar: DataFrame) -> DataFrame:
    """Compute occupancy per snapshot and rank cities within each quarter."""
    return by_city(calendar).withColumn(
        "rnk", rank_within(["quarter_label"], "occupancy_rate")
    )


def by_neighbourhood(
    calendar: DataFrame, fact: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Occupancy per neighbourhood and snapshot, without the days that have no known one."""
    day_counts = _sum_day_counts(
        with_listing_day_counts(fact, calendar, "inner"),
        *SNAPSHOT_KEY,
        "neighbourhood_key",
    )
    joined = with_neighbourhood_name(day_counts, neighbourhoods, "inner")
    return with_occupancy_rate(
        joined.select("city", "neighbourhood_name", "quarter_label", *DAY_COUNT_COLUMNS)
    )


def by_room_type_as_of(calendar: DataFrame, listing_history: DataFrame) -> DataFrame:
    """Compute occupancy per snapshot and room type, using an as-of join to the listing history."""
    day_counts = join_as_of(
        count_days(calendar, *LISTING_SNAPSHOT_KEY), listing_history, LISTING_DIMENSION
    )
    return with_occupancy_rate(
        _sum_day_counts(day_counts, *SNAPSHOT_KEY, "version.room_type")
    )


def by_month_and_weekend(
    calendar: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Compute occupancy per snapshot and month of stay, split into weekdays and weekends.

    If no date dimension is given, one is built from the aggregated calendar dates.
    """
    day_counts = _count_days_by_date(calendar)
    if dates is None:
        day_counts = materialize(day_counts)
        dates = dim_date(day_counts)
    day_counts = day_counts.join(dates, "date")
    return with_occupancy_rate(
        _sum_day_counts(day_counts, *SNAPSHOT_KEY, "year", "month", "is_weekend")
    )


def by_weekday(calendar: DataFrame) -> DataFrame:
    """Compute occupancy per snapshot and day of week of the stay date."""
    day_counts = _count_days_by_date(calendar).withColumns(date_parts(col("date")))
    return with_occupancy_rate(
        _sum_day_counts(day_counts, *SNAPSHOT_KEY, "day_of_week")
    )


def daily_rolling(calendar: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute gap-filled daily occupancy per snapshot, with a trailing `window_days` rate."""
    date_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("date")
    day_counts = _count_days_by_date(calendar)
    range_end = coalesce(date_sub(lead("date").over(date_window), 1), "date")
    date_ranges = day_counts.withColumns({"least": col("date"), "greatest": range_end})
    spine = date_spine(date_ranges.withColumnRenamed("date", "counted_date"), "date")

    is_observed = col("date") == col("counted_date")
    filled_counts = [
        when(is_observed, col(name)).otherwise(0).alias(name)
        for name in DAY_COUNT_COLUMNS
    ]
    rolling_window = date_window.rowsBetween(1 - window_days, Window.currentRow)
    rolling_rate = ratio(
        F.sum("booked_days").over(rolling_window),
        F.sum("total_listing_days").over(rolling_window),
    )
    daily_occupancy = with_occupancy_rate(
        spine.select(*SNAPSHOT_KEY, "date", *filled_counts)
    )
    return daily_occupancy.withColumn(f"occupancy_rate_{window_days}d", rolling_rate)


def by_stay_length(calendar: DataFrame) -> DataFrame:
    """Aggregate listings, days and occupancy by minimum-stay bucket; a listing can span several."""
    min_nights = when(~col("has_nights_anomaly"), col("minimum_nights"))
    bucket_exprs = [
        when(min_nights >= lower_bound, bucket)
        for bucket, lower_bound in MIN_STAY_BUCKETS.items()
    ]
    bucket = coalesce(*bucket_exprs, lit("INVALID")).alias("stay_band")
    per_listing = count_days(calendar, *LISTING_SNAPSHOT_KEY, bucket)
    listing_count = count("listing_id").alias("listing_count")
    return with_occupancy_rate(
        per_listing.groupBy(*SNAPSHOT_KEY, "stay_band").agg(
            listing_count, *day_sum_aggs()
        )
    )


def _count_days_by_date(calendar: DataFrame) -> DataFrame:
    return count_days(
        as_days(calendar, "date").where(all_not_null("date")), *SNAPSHOT_KEY, "date"
    )


def _sum_day_counts(day_counts: DataFrame, *group_keys: str) -> DataFrame:
    return day_counts.groupBy(*group_keys).agg(*day_sum_aggs())
