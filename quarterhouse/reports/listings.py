"""Listing reports: churn, review rankings and attribute changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    lag,
    lit,
    struct,
)

from quarterhouse.functions.measures import ratio, sum_if
from quarterhouse.operators.ranking import top_k_per_group
from quarterhouse.operators.scd2 import END_QUARTER_COLUMN, START
from quarterhouse.plans.gold import with_neighbourhood_name
from quarterhouse.plans.history import LISTING_DIMENSION, with_adjacent_quarters
from quarterhouse.plans.tables import SNAPSHOT_KEY

REPORTED_ATTRIBUTES = ("neighbourhood_name", "room_type", "accommodates", "bedrooms")


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned listings in each snapshot.

    Churn cannot be derived from the SCD2 tables, because a missing listing's version stays open.
    """
    listing_window = Window.partitionBy(*LISTING_DIMENSION.key).orderBy("quarter_label")
    cohorts = (
        listings.withColumn("last_seen", lag("quarter_label").over(listing_window))
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .agg(count("listing_id").alias("listings"))
    )
    last_seen = col("last_seen")
    previous_quarter = col("previous_quarter")
    snapshot_counts = (
        with_adjacent_quarters(cohorts)
        .groupBy(*SNAPSHOT_KEY, previous_quarter)
        .agg(
            F.sum("listings").alias("active_listings"),
            sum_if(last_seen.isNull(), "listings").alias("new_listings"),
            sum_if(last_seen == previous_quarter, "listings").alias(
                "retained_listings"
            ),
            sum_if(last_seen < previous_quarter, "listings").alias("returned_listings"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("quarter_label")
    previous_active = lag("active_listings", default=0).over(city_window)
    churned = previous_active - col("retained_listings")
    return snapshot_counts.withColumns(
        {"gone_listings": churned, "churn_rate": ratio(churned, previous_active)}
    )


def most_reviewed(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` listings by review count in each snapshot, including ties."""
    reviewed = listings.where("has_reviews").select(
        "listing_id", *SNAPSHOT_KEY, "number_of_reviews"
    )
    return top_k_per_group(reviewed, SNAPSHOT_KEY, "number_of_reviews", k)


def listing_change_feed(
    listing_history: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with values as strings."""

    def build_change_record(attribute: str) -> Column:
        return struct(
            lit(attribute).alias("attribute"),
            col("before")[attribute].cast("string").alias("old_value"),
            col(attribute).cast("string").alias("new_value"),
        )

    version_window = Window.partitionBy(*LISTING_DIMENSION.key).orderBy(START)
    return (
        with_neighbourhood_name(listing_history, neighbourhoods)
        .withColumn(
            "before",
            lag(struct(END_QUARTER_COLUMN, *REPORTED_ATTRIBUTES)).over(version_window),
        )
        .where(col("before")[END_QUARTER_COLUMN] == col(START))
        .select(
            *LISTING_DIMENSION.key,
            col(START).alias("changed_in"),
            inline(array(*map(build_change_record, REPORTED_ATTRIBUTES))),
        )
        .where(~equal_null("old_value", "new_value"))
    )
