"""Host reports: superhost status changes, superhost premium and market concentration.

One host may own a large share of a city's listings. To avoid skew, listings are reduced to one row
per host and snapshot, with partial aggregation, before any join or window on the host key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from quarterhouse.functions.flags import holds, all_not_null, transition_label
from quarterhouse.functions.measures import ratio, total, sum_if
from quarterhouse.operators.components import connected_components
from quarterhouse.operators.joins import join_totals
from quarterhouse.operators.ranking import share_of_total, top_k_per_group
from quarterhouse.operators.scd2 import START, join_as_of, version_pairs
from quarterhouse.plans.history import (
    HOST_DIMENSION,
    LISTING_DIMENSION,
    host_snapshots,
    with_adjacent_quarters,
)
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.reports.occupancy import day_sum_aggs, with_listing_day_counts
from quarterhouse.session import materialize


def superhost_status_changes(host_history: DataFrame) -> DataFrame:
    """Return closed SCD2 versions whose non-null superhost status differs from the current one.

    All earlier versions are compared, not only the most recent, so a host can have several rows.
    """
    previous_status = col("earlier.host_is_superhost")
    current_status = col("later.host_is_superhost")
    return (
        version_pairs(host_history, HOST_DIMENSION)
        .where(previous_status != current_status)
        .select(
            *HOST_DIMENSION.key,
            previous_status.alias("previous_status"),
            current_status.alias("current_status"),
            col("earlier")[START].alias("previous_status_as_of"),
            col("later")[START].alias("current_status_as_of"),
            transition_label(previous_status, current_status, "SUPERHOST").alias(
                "change_type"
            ),
        )
    )


def lost_superhost(host_history: DataFrame) -> DataFrame:
    """Return status changes for hosts who are no longer superhosts."""
    losses = superhost_status_changes(host_history).where("previous_status")
    return losses.select(
        *HOST_DIMENSION.key,
        col("previous_status_as_of").alias("was_superhost_as_of"),
        col("current_status_as_of").alias("lost_status_as_of"),
    )


def gained_superhost(host_history: DataFrame) -> DataFrame:
    """Return status changes for current superhosts, one row per earlier non-superhost version."""
    gains = superhost_status_changes(host_history).where("current_status")
    return gains.select(
        *HOST_DIMENSION.key, col("current_status_as_of").alias("gained_status_as_of")
    )


def superhost_transition_matrix(listings: DataFrame) -> DataFrame:
    """Count snapshot-to-snapshot host transitions among SUPERHOST, REGULAR, UNKNOWN and ABSENT."""
    is_superhost = col("host_is_superhost")
    state = (
        when(is_superhost, "SUPERHOST")
        .when(~is_superhost, "REGULAR")
        .otherwise("UNKNOWN")
    )
    host_window = Window.partitionBy(*HOST_DIMENSION.key).orderBy("quarter_label")
    cohort_columns = {
        "state": state,
        "last_seen": lag("quarter_label").over(host_window),
        "next_seen": lead("quarter_label").over(host_window),
        "next_state": lead(state).over(host_window),
    }
    cohorts = (
        host_snapshots(listings)
        .withColumns(cohort_columns)
        .groupBy(*SNAPSHOT_KEY, *cohort_columns)
        .agg(count("host_id").alias("hosts"))
    )

    transition_keys = ["from_quarter", "to_quarter", "from_state", "to_state"]

    def build_transition(*values: Column) -> Column:
        return struct(
            *(value.alias(name) for name, value in zip(transition_keys, values))
        )

    previous_quarter, quarter, next_quarter = map(
        col, ["previous_quarter", "quarter_label", "next_quarter"]
    )
    absent = lit("ABSENT")
    next_state = when(col("next_seen") == next_quarter, col("next_state")).otherwise(
        absent
    )
    next_transition = build_transition(quarter, next_quarter, col("state"), next_state)
    entry_transition = when(
        ~holds(col("last_seen") == previous_quarter),
        build_transition(previous_quarter, quarter, absent, col("state")),
    )
    return (
        with_adjacent_quarters(cohorts)
        .select("city", "hosts", inline(array(next_transition, entry_transition)))
        .where(all_not_null(*transition_keys))
        .where(col("hosts") > 0)
        .groupBy("city", *transition_keys)
        .agg(F.sum("hosts").alias("host_count"))
        .withColumn(
            "share",
            share_of_total(["city", "from_quarter", "from_state"], "host_count"),
        )
    )


def superhost_premium(
    listings: DataFrame, calendar: DataFrame, host_history: DataFrame
) -> DataFrame:
    """Aggregate price, rating and occupancy by superhost status as of each snapshot."""
    host_totals = (
        with_listing_day_counts(listings, calendar)
        .groupBy("host_id", *SNAPSHOT_KEY)
        .agg(
            count("*").alias("listings"),
            F.sum("price").alias("price_sum"),
            count("price").alias("priced"),
            F.sum("review_scores_rating").alias("rating_sum"),
            count("review_scores_rating").alias("rated"),
            *day_sum_aggs(),
        )
    )
    return (
        join_as_of(host_totals, host_history, HOST_DIMENSION, "left")
        .groupBy(*SNAPSHOT_KEY, "version.host_is_superhost")
        .agg(
            F.sum("listings").alias("listing_count"),
            ratio(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
            ratio(F.sum("rating_sum"), F.sum("rated")).alias("avg_review_score"),
            total("total_listing_days").alias("total_listing_days"),
            ratio(F.sum("booked_days"), F.sum("total_listing_days")).alias(
                "occupancy_rate"
            ),
        )
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Measure market concentration in each snapshot from the listing count per host.

    `concentration_index` is the Herfindahl-Hirschman index: the sum of the squared shares.
    """
    host_counts = (
        listings.where(all_not_null("host_id"))
        .groupBy(*SNAPSHOT_KEY, "host_id")
        .count()
    )
    listing_count = col("count")
    total_listings = F.sum("count")
    return host_counts.groupBy(*SNAPSHOT_KEY).agg(
        total_listings.alias("listing_count"),
        count("*").alias("host_count"),
        ratio(sum_if(listing_count > 1, "count"), total_listings).alias(
            "multi_listing_share"
        ),
        F.min(struct(-listing_count, "host_id"))["host_id"].alias("top_host_id"),
        ratio(F.max(listing_count), total_listings).alias("top_host_share"),
        ratio(F.sum(F.pow(listing_count, 2)), F.pow(total_listings, 2)).alias(
            "concentration_index"
        ),
    )


def top_hosts_by_booked_nights(
    listings: DataFrame, calendar: DataFrame, k: int = 10
) -> DataFrame:
    """Return each snapshot's top `k` hosts by booked nights, with booked value at list price."""
    booked = calendar.where(~col("available"))
    host_totals = (
        with_listing_day_counts(
            listings.where(all_not_null("host_id")), booked, "inner"
        )
        .groupBy(*SNAPSHOT_KEY, "host_id")
        .agg(
            F.sum("booked_days").alias("booked_nights"),
            count("*").alias("booked_listings"),
            F.sum(col("price") * col("booked_days")).alias("booked_value"),
        )
    )
    return top_k_per_group(host_totals, SNAPSHOT_KEY, "booked_nights", k)


def host_transfer_networks(listings: DataFrame) -> DataFrame:
    """Assign each host to a network: the connected component of hosts linked by listing transfers.

    A listing's hosts each get an edge to its minimum host ID, rather than pairwise edges. The
    listing is counted once, under that minimum ID.
    """
    listing_window = Window.partitionBy(*LISTING_DIMENSION.key)
    has_id = isnotnull("listing_id")
    min_host_id = when(has_id, F.min("host_id").over(listing_window)).otherwise(
        col("host_id")
    )
    is_first_row = has_id & (row_number().over(listing_window.orderBy("host_id")) == 1)
    edges = materialize(
        listings.where(all_not_null("host_id"))
        .select(
            "host_id",
            min_host_id.alias("linked_to"),
            is_first_row.alias("is_first_row"),
        )
        .groupBy("host_id", "linked_to")
        .agg(count_if("is_first_row").alias("listings"))
    )
    components = connected_components(edges, "host_id", "linked_to")
    members = (
        edges.groupBy("host_id")
        .agg(F.sum("listings").alias("listings"))
        .join(components, col("host_id") == col("node"), "left")
        .select(
            "host_id", coalesce("component", "host_id").alias("network_id"), "listings"
        )
    )
    network_sizes = members.groupBy("network_id").agg(
        count("*").alias("network_hosts"), F.sum("listings").alias("network_listings")
    )
    return join_totals(members, network_sizes, ["network_id"]).drop("listings")
