"""Report entry points that read a directory of warehouse tables or bronze extracts (see `Layers`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.plans import history
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.silver import STAY_LIMITS
from quarterhouse.plans.tables import DIM_DATE, SUPPLY_SKETCHES
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports import (
    bookings,
    estimates,
    hosts,
    listings,
    market,
    occupancy,
    prices,
)


def avg_price_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price per neighbourhood and snapshot, overall and by main room type."""
    layers = Layers(spark, data_dir)
    fact = layers.listings("neighbourhood_key", "room_type", "price")
    return market.avg_price_by_neighbourhood(fact, layers.dim_neighbourhood)


def top_neighbourhoods_by_listing_count(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """The ten neighbourhoods with most listings in each snapshot, ties included."""
    layers = Layers(spark, data_dir)
    return market.top_neighbourhoods(
        layers.listings("neighbourhood_key"), layers.dim_neighbourhood
    )


def supply_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per district, the level between neighbourhood and city, in each snapshot."""
    layers = Layers(spark, data_dir)
    return market.supply_by_district(
        layers.listings("neighbourhood_key"), layers.dim_neighbourhood
    )


def city_supply_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's share of all listings per quarter."""
    return market.city_supply_shares(Layers(spark, data_dir).listings())


def room_type_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing count and share by room type within each snapshot."""
    return market.room_type_mix_by_city(Layers(spark, data_dir).listings("room_type"))


def room_type_mix_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room type's count and share of a neighbourhood's listings, per snapshot."""
    layers = Layers(spark, data_dir)
    fact = layers.listings("neighbourhood_key", "room_type")
    return market.room_type_mix_by_neighbourhood(fact, layers.dim_neighbourhood)


def city_comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply, price, superhost share and rating per snapshot."""
    return market.city_comparison_summary(Layers(spark, data_dir).silver_listings)


def city_comparison_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's latest snapshot with its previous one."""
    return market.city_comparison_latest(Layers(spark, data_dir).silver_listings)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market dashboard's figures per quarter, by neighbourhood, by city and overall."""
    layers = Layers(spark, data_dir)
    calendar, fact = layers.days_and_listings(
        "host_id", "neighbourhood_key", "room_type", "price"
    )
    return market.market_overview(fact, calendar, layers.dim_neighbourhood)


def occupancy_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of booked listing-days per snapshot."""
    return occupancy.by_city(Layers(spark, data_dir).calendar("available"))


def city_occupancy_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by occupancy within each quarter."""
    return occupancy.rank_cities_by_occupancy(
        Layers(spark, data_dir).calendar("available")
    )


def occupancy_rate_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of booked listing-days per neighbourhood and snapshot."""
    layers = Layers(spark, data_dir)
    calendar, fact = layers.days_and_listings("neighbourhood_key")
    return occupancy.by_neighbourhood(calendar, fact, layers.dim_neighbourhood)


def occupancy_by_room_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy by each listing's room type as of the snapshot."""
    layers = Layers(spark, data_dir)
    return occupancy.by_room_type_as_of(
        layers.calendar("available"), layers.dim_listing
    )


def occupancy_by_month_and_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal occupancy by month of stay, split into weekdays and weekends."""
    layers = Layers(spark, data_dir)
    dates = layers.warehouse.read_if_stored(DIM_DATE)
    return occupancy.by_month_and_weekend(layers.calendar("date", "available"), dates)


def occupancy_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy per snapshot and day of week."""
    return occupancy.by_weekday(Layers(spark, data_dir).calendar("date", "available"))


def daily_occupancy_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's daily forward occupancy, with a trailing seven-day rate."""
    return occupancy.daily_rolling(
        Layers(spark, data_dir).calendar("date", "available")
    )


def stay_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing-days and occupancy per minimum-stay bucket, from 1 to 30+ nights."""
    return occupancy.by_stay_length(
        Layers(spark, data_dir).calendar("available", *STAY_LIMITS)
    )


def availability_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of booked or available days, flagging available runs below the minimum stay."""
    calendar = Layers(spark, data_dir).calendar("date", "available", "minimum_nights")
    return bookings.availability_stretches(calendar)


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new bookings and releases for the same stay dates between consecutive snapshots."""
    return bookings.booking_pickup(
        Layers(spark, data_dir).calendar("date", "available")
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned listings in each snapshot."""
    return listings.listing_churn(Layers(spark, data_dir).listings())


def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by review count in each snapshot, including ties."""
    return listings.most_reviewed(Layers(spark, data_dir).silver_listings)


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded change of a listing's neighbourhood, room type or size."""
    layers = Layers(spark, data_dir)
    return listings.listing_change_feed(layers.dim_listing, layers.dim_neighbourhood)


def price_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly price per unit of guest capacity, by snapshot and room type."""
    fact = Layers(spark, data_dir).listings("room_type", "accommodates", "price")
    return prices.price_per_guest(fact)


def newcomer_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices of unreviewed and reviewed listings, by snapshot and room type."""
    return prices.newcomer_pricing(Layers(spark, data_dir).silver_listings)


def like_for_like_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price changes for listings matched across consecutive snapshots."""
    return prices.like_for_like_price_change(Layers(spark, data_dir).listings("price"))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarterly price index per city that controls for changes in the listing mix."""
    return prices.repeat_listing_price_index(Layers(spark, data_dir).listings("price"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers, based on the exact quartiles of each peer group."""
    return prices.price_outliers(Layers(spark, data_dir).listings("room_type", "price"))


def dim_host_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 host history with null-safe comparison, so changes to or from null are tracked."""
    return history.dim_host(Layers(spark, data_dir).host_listings, null_safe=True)


def superhost_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts whose current superhost status differs from an earlier version."""
    return hosts.superhost_status_changes(Layers(spark, data_dir).dim_host)


def lost_superhost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts who were superhosts in an earlier version and are not now."""
    return hosts.lost_superhost(Layers(spark, data_dir).dim_host)


def gained_superhost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts who are superhosts now and were not in an earlier version."""
    return hosts.gained_superhost(Layers(spark, data_dir).dim_host)


def superhost_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superhost state transitions between consecutive snapshots."""
    return hosts.superhost_transition_matrix(Layers(spark, data_dir).host_listings)


def superhost_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing price, rating and occupancy between superhosts and other hosts."""
    layers = Layers(spark, data_dir)
    calendar, fact = layers.days_and_listings(
        "host_id", "price", "review_scores_rating"
    )
    return hosts.superhost_premium(fact, calendar, layers.dim_host)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of listings among hosts in each snapshot."""
    return hosts.host_concentration(Layers(spark, data_dir).listings("host_id"))


def top_hosts_by_booked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by booked nights in each snapshot, including ties."""
    layers = Layers(spark, data_dir)
    calendar, fact = layers.days_and_listings("host_id", "price")
    return hosts.top_hosts_by_booked_nights(fact, calendar)


def host_handover_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return networks of hosts linked by listing transfers, to identify multi-account operators."""
    return hosts.host_transfer_networks(Layers(spark, data_dir).listings("host_id"))


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings and listing-nights from a stored sketch of each snapshot."""
    sketches = estimates.supply_sketches(Layers(spark, data_dir).parsed_calendar)
    return estimates.distinct_supply(Warehouse(spark).store(SUPPLY_SKETCHES, sketches))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 95th percentile per snapshot and room type."""
    return estimates.price_quantiles(
        Layers(spark, data_dir).listings("room_type", "price")
    )


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts for heavy-hitter hosts with at least 1% of a city's raw listing rows."""
    return estimates.heavy_hitter_hosts(Layers(spark, data_dir).parsed_listings)
