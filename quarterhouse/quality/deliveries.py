"""Data quality checks on source rows before deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    date_add,
    date_diff,
    date_sub,
    isnull,
    lag,
    lit,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.operators.day_blocks import (
    BLOCK_COLUMN,
    DAY_BITS_COLUMN,
    as_blocks,
    unpack_spans,
)
from quarterhouse.operators.unions import union_strict
from quarterhouse.plans.silver import CALENDAR_PRECEDENCE
from quarterhouse.plans.tables import (
    LISTING_SNAPSHOT_KEY,
    SILVER_CALENDAR,
    SILVER_LISTINGS,
)
from quarterhouse.quality.profiling import duplicate_counts


def listing_checks() -> dict[str, Column]:
    """Return predicates that flag invalid parsed listing rows, keyed by metric name."""
    return {
        "null_id_rows": isnull("listing_id"),
        "null_host_rows": isnull("host_id"),
        "non_positive_price_rows": col("price") <= 0,
        "no_guest_rows": col("accommodates") <= 0,
        "off_scale_rating_rows": ~col("review_scores_rating").between(0, 5),
    }


def calendar_checks(day: str = "date") -> dict[str, Column]:
    """Return predicates that flag invalid parsed calendar rows or blocks, keyed by metric name."""
    return {
        "nights_anomaly_rows": col("has_nights_anomaly"),
        "invalid_availability_rows": ~col("has_valid_availability"),
        "null_date_rows": isnull(day),
    }


def dedupe_report(parsed_listings: DataFrame, parsed_calendar: DataFrame) -> DataFrame:
    """Count duplicates dropped in silver and keys with conflicting parsed values, per dataset."""

    def build_report(
        dataset: str, df: DataFrame, key: tuple[str, ...], columns: list
    ) -> DataFrame:
        value_columns = [name for name in columns if name not in (*key, "_ingested_at")]
        return duplicate_counts(df, key, value_columns).select(
            lit(dataset).alias("dataset"), "*"
        )

    return union_strict(
        [
            build_report(
                "listings",
                parsed_listings,
                SILVER_LISTINGS.key,
                parsed_listings.columns,
            ),
            build_report(
                "calendar",
                parsed_calendar,
                SILVER_CALENDAR.key,
                list(CALENDAR_PRECEDENCE),
            ),
        ]
    )


def calendar_coverage_gaps(calendar: DataFrame) -> DataFrame:
    """Find missing date ranges between the first and last date of each listing's calendar.

    Duplicates do not affect coverage, so the typed calendar does not need to be deduplicated.
    """
    blocks = as_blocks(calendar, "date").where(all_not_null("listing_id", BLOCK_COLUMN))
    coverage = blocks.groupBy(*LISTING_SNAPSHOT_KEY, BLOCK_COLUMN).agg(
        bit_or(DAY_BITS_COLUMN).alias(DAY_BITS_COLUMN)
    )
    date_window = Window.partitionBy(*LISTING_SNAPSHOT_KEY).orderBy("first_day")
    return (
        unpack_spans(coverage, "first_day", "days")
        .withColumn("gap_start", lag(date_add("first_day", "days")).over(date_window))
        .select(
            *LISTING_SNAPSHOT_KEY,
            "gap_start",
            date_sub("first_day", 1).alias("gap_end"),
            date_diff("first_day", "gap_start").alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )
