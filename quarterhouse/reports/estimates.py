"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import total
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.reports.prices import PEER_GROUP_KEYS

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14

PRICE_PERCENTILES = (25, 50, 75, 95)
PERCENTILE_ACCURACY = 1_000

# A frequent-items sketch of this size keeps each host's count error below 0.1% of the city's rows.
TRACKED_HOSTS = 4_096


def supply_sketches(calendar: DataFrame) -> DataFrame:
    """Compute a row count and HLL sketches of listings and listing-nights per snapshot.

    Duplicates do not affect the sketches, so the typed calendar does not need to be deduplicated.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), HLL_LOG_REGISTERS)

    return (
        calendar.where(all_not_null("listing_id", "date"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("row_count"),
            build_sketch("listing_id").alias("listings"),
            build_sketch("listing_id", "date").alias("listing_nights"),
        )
    )


def distinct_supply(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings and listing-nights per snapshot, city and quarter, and overall.

    Filter `sketches` first to estimate any other combination of snapshots.
    """

    def estimate_distinct(column: str) -> Column:
        distinct_count = coalesce(hll_sketch_estimate(hll_union_agg(column)), lit(0))
        return distinct_count.alias(f"approx_{column}")

    measures = [
        total("row_count").alias("row_count"),
        estimate_distinct("listings"),
        estimate_distinct("listing_nights"),
    ]
    grouping_sets = [list(SNAPSHOT_KEY), ["city"], ["quarter_label"]]
    grouped = sketches.groupingSets(grouping_sets, *SNAPSHOT_KEY).agg(*measures)
    return grouped.unionByName(sketches.agg(*measures), allowMissingColumns=True)


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price percentiles per snapshot and room type, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in PRICE_PERCENTILES]
    estimates = percentile_approx("price", fractions, PERCENTILE_ACCURACY)
    return (
        listings.where(all_not_null("price"))
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            count("*").alias("priced_listings"),
            *(
                estimates[i].alias(f"price_p{p}")
                for i, p in enumerate(PRICE_PERCENTILES)
            ),
        )
    )


def heavy_hitter_hosts(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Find hosts that account for at least `share` of their city's rows.

    Hosts between `share / 2` and `share` may appear as false positives. The threshold is midway
    between the two, leaving enough margin on both sides for the sketch's error.
    """
    if not 16 / TRACKED_HOSTS <= share <= 1:
        raise ValueError(f"share must lie between {16 / TRACKED_HOSTS} and 1")
    max_candidates = int(2 / share)
    top_hosts = call_function(
        "approx_top_k", col("host_id"), lit(max_candidates), lit(TRACKED_HOSTS)
    )
    return (
        listings.where(all_not_null("host_id"))
        .groupBy("city")
        .agg(top_hosts.alias("frequent"), count("*").alias("city_rows"))
        .select("city", inline("frequent").alias("host_id", "approx_rows"), "city_rows")
        .where(col("approx_rows") >= col("city_rows") * (0.75 * share))
    )
