"""Availability runs within a calendar and booking pickup between consecutive snapshots.

Each function accepts the silver calendar, either at daily grain or packed into day blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    date_add,
    lag,
    min_by,
    struct,
    unix_date,
    when,
)

from quarterhouse.functions.flags import holds, all_not_null
from quarterhouse.functions.measures import ratio
from quarterhouse.operators.day_blocks import (
    BLOCK_COLUMN,
    DAY_BITS_COLUMN,
    as_blocks,
    unpack_spans,
)
from quarterhouse.plans.history import with_adjacent_quarters
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY
from quarterhouse.reports.occupancy import day_count_aggs


def availability_stretches(calendar: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive booked or free days. A missing or invalid day ends a run.

    `below_minimum_stay` flags free runs shorter than the `minimum_nights` of their first day.
    """
    blocks = as_blocks(calendar, "date").where(
        all_not_null("listing_id", BLOCK_COLUMN, "available")
    )
    spans = unpack_spans(blocks, "first_day", "days")

    # Gaps and islands: the date minus the running day count is constant within a run.
    availability_window = Window.partitionBy(
        *LISTING_SNAPSHOT_KEY, "available"
    ).orderBy("first_day")
    last_day = date_add("first_day", col("days") - 1)
    spans_with_run_id = spans.withColumn(
        "run", unix_date(last_day) - F.sum("days").over(availability_window)
    )

    nights = F.sum("days").cast("int")
    below_minimum_stay = holds(
        col("available") & (nights < min_by("minimum_nights", "first_day"))
    )
    runs = spans_with_run_id.groupBy(*LISTING_SNAPSHOT_KEY, "available", "run").agg(
        F.min("first_day").alias("start_date"),
        F.max(last_day).alias("end_date"),
        nights.alias("nights"),
        below_minimum_stay.alias("below_minimum_stay"),
    )
    return runs.select(
        *LISTING_SNAPSHOT_KEY,
        "start_date",
        "end_date",
        "available",
        "nights",
        "below_minimum_stay",
    )


def night_bitmaps(calendar: DataFrame) -> DataFrame:
    """Aggregate each calendar into 64-night blocks with `free` and `booked` bitmaps and day counts.

    The `earlier` struct holds the same block from the listing's most recent prior snapshot that
    contains it. Rows with a null listing ID, date or availability set no bits, but their snapshot
    still appears in the output.
    """
    blocks = as_blocks(calendar, "date")
    is_available = when(all_not_null("listing_id", BLOCK_COLUMN), col("available"))
    bitmaps = blocks.groupBy(*LISTING_SNAPSHOT_KEY, BLOCK_COLUMN).agg(
        bit_or(when(is_available, col(DAY_BITS_COLUMN)).otherwise(0)).alias("free"),
        bit_or(when(~is_available, col(DAY_BITS_COLUMN)).otherwise(0)).alias("booked"),
        *day_count_aggs(blocks),
    )
    quarter_window = Window.partitionBy("listing_id", "city", BLOCK_COLUMN).orderBy(
        "quarter_label"
    )
    previous_bitmaps = lag(struct("quarter_label", "free", "booked")).over(
        quarter_window
    )
    return bitmaps.withColumn("earlier", previous_bitmaps)


def booking_pickup(calendar: DataFrame) -> DataFrame:
    """Count nights booked or released between each city's consecutive snapshots."""

    def count_nights(from_state: str, to_state: str) -> Column:
        return F.sum(bit_count(col(f"earlier.{from_state}").bitwiseAND(col(to_state))))

    previously_free = count_nights("free", "free") + count_nights("free", "booked")
    previously_booked = count_nights("booked", "free") + count_nights(
        "booked", "booked"
    )
    transitions = (
        night_bitmaps(calendar)
        .groupBy(*SNAPSHOT_KEY, col("earlier.quarter_label").alias("last_seen"))
        .agg(
            (previously_free + previously_booked).alias("compared_nights"),
            previously_free.alias("previously_free"),
            count_nights("free", "booked").alias("newly_booked"),
            count_nights("booked", "free").alias("released"),
        )
    )
    return (
        with_adjacent_quarters(transitions)
        .where(
            (col("last_seen") == col("previous_quarter")) & (col("compared_nights") > 0)
        )
        .select(
            *SNAPSHOT_KEY,
            "previous_quarter",
            "compared_nights",
            "previously_free",
            "newly_booked",
            "released",
            ratio("newly_booked", "previously_free").alias("pickup_rate"),
        )
    )
