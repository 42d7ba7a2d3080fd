"""SCD Type 2 histories for hosts and listings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank

from quarterhouse.operators.scd2 import QUARTER_COLUMN, Dimension, build_history
from quarterhouse.operators.survivors import dedupe_by_key
from quarterhouse.plans.silver import select_lineage
from quarterhouse.plans.tables import SNAPSHOT_KEY

HOST_DIMENSION = Dimension(
    key=("host_id", "city"), tracked=("host_is_superhost", "host_listings_count")
)
LISTING_DIMENSION = Dimension(
    key=("listing_id", "city"),
    tracked=("neighbourhood_key", "room_type", "accommodates", "bedrooms"),
)


def host_snapshots(listings: DataFrame) -> DataFrame:
    """Deduplicate to one row per host, city and quarter.

    If a host's listings disagree, the greatest pair of tracked values is kept.
    """
    return dedupe_by_key(
        listings.select(*HOST_DIMENSION.key, QUARTER_COLUMN, *HOST_DIMENSION.tracked),
        [*HOST_DIMENSION.key, QUARTER_COLUMN],
    )


def listing_snapshots(fact: DataFrame) -> DataFrame:
    return fact.select(
        *LISTING_DIMENSION.key, QUARTER_COLUMN, *LISTING_DIMENSION.tracked
    )


def dim_host(listings: DataFrame, null_safe: bool = False) -> DataFrame:
    """Build the host history from silver listings or the listing fact."""
    return build_history(
        host_snapshots(listings), replace(HOST_DIMENSION, null_safe=null_safe)
    )


def dim_listing(fact: DataFrame, null_safe: bool = False) -> DataFrame:
    return build_history(
        listing_snapshots(fact), replace(LISTING_DIMENSION, null_safe=null_safe)
    )


def with_adjacent_quarters(totals: DataFrame) -> DataFrame:
    """Add `previous_quarter` and `next_quarter` based on the quarters present for each city.

    Cities can skip quarters, so these cannot be computed from the label. The window moves all of a
    city's rows to one task: pass aggregates with a few rows per snapshot, never fact rows.
    """
    city_window = Window.partitionBy("city")
    ranked_df = totals.withColumn(
        "snapshot_number", dense_rank().over(city_window.orderBy(QUARTER_COLUMN))
    )
    adjacent_quarters = {
        name: F.max(QUARTER_COLUMN).over(
            city_window.orderBy("snapshot_number").rangeBetween(offset, offset)
        )
        for name, offset in {"previous_quarter": -1, "next_quarter": 1}.items()
    }
    return ranked_df.withColumns(adjacent_quarters).drop("snapshot_number")


def snapshot_sequence(df: DataFrame) -> DataFrame:
    """Return each snapshot in `df` with its city's `previous_quarter` and `next_quarter`."""
    return with_adjacent_quarters(df.select(*SNAPSHOT_KEY).distinct())


def late_arriving_snapshots(bronze: DataFrame) -> DataFrame:
    """Find snapshots first ingested after the first row of a later quarter for the same city."""
    arrivals = (
        select_lineage(bronze)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("_ingested_at").alias("arrived_at"))
    )
    later_quarters_window = (
        Window.partitionBy("city")
        .orderBy(QUARTER_COLUMN)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    with_later_arrival = arrivals.withColumn(
        "overtaken_at", F.min("arrived_at").over(later_quarters_window)
    )
    return with_later_arrival.where(col("overtaken_at") < col("arrived_at"))
