"""Gold layer: the star schema's two fact tables and four dimensions.

The joins here use no broadcast hints. Spark broadcasts the neighbourhood dimension while its size
is under the session's threshold, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quarterhouse.functions.dates import date_key, date_parts
from quarterhouse.functions.keys import surrogate_key
from quarterhouse.operators.spine import date_spine, value_bounds
from quarterhouse.operators.survivors import dedupe_by_key
from quarterhouse.plans.tables import (
    DIM_HOST_CURRENT,
    DIM_LISTING_CURRENT,
    FACT_CALENDAR_AVAILABILITY,
    FACT_LISTING_SNAPSHOT,
    TableSpec,
)


def dim_date(calendar: DataFrame) -> DataFrame:
    """Build the date dimension: every day from the earliest to the latest `date`, without gaps."""
    date_col = col("date")
    spine = date_spine(value_bounds(calendar, "date"), "date")
    return spine.withColumns({"date_key": date_key(date_col), **date_parts(date_col)})


def dim_neighbourhood(lookup: DataFrame) -> DataFrame:
    """Build the neighbourhood dimension, with one row per name and city.

    The listing history tracks the surrogate key, so it must never be reassigned.
    """
    name = col("neighbourhood")
    city = col("_source_city")
    return (
        lookup.groupBy(name, city)
        .agg(F.max("neighbourhood_group").alias("neighbourhood_group"))
        .select(
            name.alias("neighbourhood_name"),
            "neighbourhood_group",
            city.alias("city"),
            surrogate_key(city, name).alias("neighbourhood_key"),
        )
    )


def fact_listing_snapshot(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    return FACT_LISTING_SNAPSHOT.conform(
        with_neighbourhood_key(listings, neighbourhoods)
    )


def fact_calendar_availability(calendar: DataFrame) -> DataFrame:
    """Build the calendar fact from silver. `date_key` is computed, so no join is needed."""
    keyed_df = calendar.withColumn("date_key", date_key(col("date")))
    return FACT_CALENDAR_AVAILABILITY.conform(keyed_df)


def latest_listings(
    listings: DataFrame, needed: Collection[str] | None = None
) -> DataFrame:
    """Return each listing's row from its own latest quarter, so delisted listings are retained.

    Duplicates within that quarter are resolved as in silver, so `listings` need not be
    deduplicated.
    """
    recency_columns = ["quarter_label", "_ingested_at"]
    return dedupe_by_key(listings, DIM_LISTING_CURRENT.key, recency_columns, needed)


def dim_listing_current(listings: DataFrame) -> DataFrame:
    """Build the current listing dimension from the descriptive columns of `latest_listings`."""
    return _build_current_dimension(DIM_LISTING_CURRENT, listings)


def dim_host_current(listings: DataFrame) -> DataFrame:
    """Return the most recent row per host and city from `latest_listings`.

    A host whose listings have all moved to other hosts is excluded.
    """
    hosts = _build_current_dimension(DIM_HOST_CURRENT, listings)
    return dedupe_by_key(hosts, DIM_HOST_CURRENT.key, ["quarter_label"])


def with_neighbourhood_key(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Look up each listing's exact `neighbourhood` in its city; unknown names get a null key."""
    keys = neighbourhoods.select(
        "city", col("neighbourhood_name").alias("neighbourhood"), "neighbourhood_key"
    )
    return listings.join(keys, ["city", "neighbourhood"], "left")


def with_neighbourhood_name(
    rows: DataFrame, neighbourhoods: DataFrame, how: str = "left"
) -> DataFrame:
    """Append the name that `neighbourhood_key` leads to. An inner join drops rows without one."""
    names = neighbourhoods.select("neighbourhood_key", "neighbourhood_name")
    return rows.join(names, "neighbourhood_key", how).select(
        *rows.columns, "neighbourhood_name"
    )


def _build_current_dimension(spec: TableSpec, listings: DataFrame) -> DataFrame:
    latest = latest_listings(listings, spec.columns)
    return spec.conform(latest.withColumn("is_current", lit(True)))
