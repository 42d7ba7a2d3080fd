"""Supply and price level by neighbourhood and city.

Neighbourhood reports aggregate on the surrogate key and look up names afterwards, so fact rows are
never shuffled for a join and a crowded neighbourhood costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnull,
    lag,
    lead,
    when,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import mean_if, ratio, total
from quarterhouse.operators.ranking import share_of_total, top_k_per_group
from quarterhouse.plans.gold import with_neighbourhood_name
from quarterhouse.plans.silver import ROOM_TYPES
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.reports.occupancy import with_listing_day_counts

NEIGHBOURHOOD_SNAPSHOT_KEYS = ("city", "neighbourhood_name", "quarter_label")


def avg_price_by_neighbourhood(fact: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Average non-null nightly prices by neighbourhood, overall and for the two main room types."""
    room_type = col("room_type")
    prices = (
        fact.where(all_not_null("price"))
        .groupBy(*SNAPSHOT_KEY, "neighbourhood_key")
        .agg(
            _listing_count(),
            avg("price").alias("avg_price"),
            mean_if(room_type == ROOM_TYPES["entire"], "price").alias(
                "avg_price_entire_place"
            ),
            mean_if(room_type == ROOM_TYPES["private"], "price").alias(
                "avg_price_private_room"
            ),
        )
    )
    return _join_neighbourhood_names(prices, neighbourhoods)


def top_neighbourhoods(
    fact: DataFrame, neighbourhoods: DataFrame, k: int = 10
) -> DataFrame:
    """The `k` neighbourhoods with most listings in each snapshot, ties included."""
    counts = fact.groupBy(*SNAPSHOT_KEY, "neighbourhood_key").agg(_listing_count())
    return top_k_per_group(
        _join_neighbourhood_names(counts, neighbourhoods),
        SNAPSHOT_KEY,
        "listing_count",
        k,
    )


def supply_by_district(fact: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings, and neighbourhoods that have any, per district and snapshot."""
    districts = neighbourhoods.select("neighbourhood_key", "neighbourhood_group")
    return (
        fact.groupBy(*SNAPSHOT_KEY, "neighbourhood_key")
        .count()
        .join(districts, "neighbourhood_key")
        .groupBy("city", "neighbourhood_group", "quarter_label")
        .agg(
            F.sum("count").alias("listing_count"),
            count("*").alias("neighbourhood_count"),
        )
    )


def city_supply_shares(listings: DataFrame) -> DataFrame:
    """Return each city's listing count and its share of all listings in the same quarter."""
    counts = listings.groupBy(*SNAPSHOT_KEY).agg(_listing_count())
    return counts.withColumn(
        "supply_share", share_of_total(["quarter_label"], "listing_count")
    )


def room_type_mix_by_city(listings: DataFrame) -> DataFrame:
    """Return listing count and share by room type per snapshot; null types form their own group."""
    counts = listings.groupBy(*SNAPSHOT_KEY, "room_type").agg(_listing_count())
    return counts.withColumn(
        "pct_of_city_listings", share_of_total(SNAPSHOT_KEY, "listing_count")
    )


def room_type_mix_by_neighbourhood(
    fact: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Each room type's listings and their fraction of the neighbourhood's, per snapshot."""
    counts = fact.groupBy(*SNAPSHOT_KEY, "neighbourhood_key", "room_type").agg(
        _listing_count()
    )
    share = share_of_total(NEIGHBOURHOOD_SNAPSHOT_KEYS, "listing_count")
    return _join_neighbourhood_names(counts, neighbourhoods).withColumn(
        "pct_of_neighbourhood_listings", share
    )


def city_comparison_summary(listings: DataFrame) -> DataFrame:
    """Return listing count, mean price, superhost share and mean rating per snapshot.

    The share is based on listings, not hosts; its denominator includes listings with null status.
    """
    listing_count = count("*")
    superhost_count = count_if("host_is_superhost")
    return listings.groupBy(*SNAPSHOT_KEY).agg(
        listing_count.alias("total_listings"),
        avg("price").alias("avg_price"),
        superhost_count.alias("superhost_count"),
        ratio(superhost_count, listing_count).alias("superhost_pct"),
        avg("review_scores_rating").alias("avg_review_score"),
    )


def city_comparison_latest(listings: DataFrame) -> DataFrame:
    """Return each city's latest summary, with supply and price ratios to its previous snapshot."""
    city_window = Window.partitionBy("city").orderBy("quarter_label")

    def ratio_to_previous(measure: str) -> Column:
        return ratio(measure, lag(measure).over(city_window))

    comparison = city_comparison_summary(listings).withColumns(
        {
            "previous_quarter": lag("quarter_label").over(city_window),
            "listings_ratio": ratio_to_previous("total_listings"),
            "price_ratio": ratio_to_previous("avg_price"),
            "next_quarter": lead("quarter_label").over(city_window),
        }
    )
    return comparison.where(isnull("next_quarter")).drop(
        "next_quarter", "superhost_count"
    )


def market_overview(
    fact: DataFrame, calendar: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Roll up supply, hosts, price, room mix and occupancy per quarter at three geographic levels.

    A city's listings without a known neighbourhood form one group with a null name. Price is null
    at the ALL level, because cities use different currencies.
    """
    listings = with_listing_day_counts(
        with_neighbourhood_name(fact, neighbourhoods), calendar
    )
    group_keys = ["quarter_label", "city", "neighbourhood_name"]
    is_overall_total = grouping("city") == 1
    is_city_total = grouping("neighbourhood_name") == 1
    area_level = (
        when(is_overall_total, "ALL")
        .when(is_city_total, "CITY")
        .otherwise("NEIGHBOURHOOD")
    )
    entire_place_count = count_if(col("room_type") == ROOM_TYPES["entire"])
    overview = listings.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        area_level.alias("area_level"),
        _listing_count(),
        count_distinct("host_id").alias("host_count"),
        when(~is_overall_total, avg("price")).alias("avg_price"),
        ratio(entire_place_count, count("*")).alias("entire_place_share"),
        total("total_listing_days").alias("total_listing_days"),
        ratio(F.sum("booked_days"), F.sum("total_listing_days")).alias(
            "occupancy_rate"
        ),
    )
    return _move_columns_first(overview, "area_level", *NEIGHBOURHOOD_SNAPSHOT_KEYS)


def _listing_count() -> Column:
    return count("*").alias("listing_count")


def _join_neighbourhood_names(
    aggregated: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    joined = with_neighbourhood_name(aggregated, neighbourhoods, "inner").drop(
        "neighbourhood_key"
    )
    return _move_columns_first(joined, *NEIGHBOURHOOD_SNAPSHOT_KEYS)


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))
