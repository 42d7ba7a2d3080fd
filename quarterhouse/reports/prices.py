"""Price reports: levels, outliers and changes over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    log,
    signum,
    size,
    sort_array,
    when,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import mean_if, ratio, sum_if
from quarterhouse.operators.joins import join_small_totals
from quarterhouse.operators.quantiles import exact_quantiles
from quarterhouse.plans.history import LISTING_DIMENSION, with_adjacent_quarters
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.session import materialize

PEER_GROUP_KEYS = (*SNAPSHOT_KEY, "room_type")


def price_per_guest(listings: DataFrame) -> DataFrame:
    """Compute the nightly price per guest in each peer group, to normalize for listing capacity."""
    total_capacity = F.sum("accommodates")
    return (
        listings.where((col("price") > 0) & (col("accommodates") > 0))
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            total_capacity.alias("guest_places"),
            ratio(F.sum("price"), total_capacity).alias("price_per_guest"),
        )
    )


def newcomer_pricing(listings: DataFrame) -> DataFrame:
    """Compare counts and mean prices of unreviewed and reviewed listings in each peer group."""
    has_reviews = col("has_reviews")
    return listings.groupBy(*PEER_GROUP_KEYS).agg(
        count_if(~has_reviews).alias("unreviewed_listings"),
        mean_if(~has_reviews, "price").alias("avg_price_unreviewed"),
        count_if(has_reviews).alias("reviewed_listings"),
        mean_if(has_reviews, "price").alias("avg_price_reviewed"),
    )


def price_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return listings priced more than `iqr_multiplier` IQRs outside their peer group quartiles."""
    priced = listings.where(all_not_null("price")).select(
        "listing_id", *PEER_GROUP_KEYS, "price"
    )
    priced = materialize(priced)
    quartiles = exact_quantiles(
        priced, PEER_GROUP_KEYS, "price", {"lower": 0.25, "upper": 0.75}
    )
    price = col("price")
    q1 = col("lower.low")
    q3 = col("upper.low")
    margin = (q3 - q1) * iqr_multiplier
    direction = when(price < q1 - margin, "LOW").when(price > q3 + margin, "HIGH")
    return (
        join_small_totals(priced, quartiles, PEER_GROUP_KEYS)
        .where(direction.isNotNull())
        .select(
            *priced.columns,
            q1.alias("lower_quartile"),
            q3.alias("upper_quartile"),
            "group_size",
            direction.alias("direction"),
        )
    )


def like_for_like_price_change(listings: DataFrame) -> DataFrame:
    """Summarize price changes for listings priced in two consecutive snapshots of a city."""
    listing_window = Window.partitionBy(*LISTING_DIMENSION.key).orderBy("quarter_label")
    current_price = when(isnotnull("listing_id") & (col("price") > 0), col("price"))
    previous_price = lag(current_price).over(listing_window)
    group_keys = [*SNAPSHOT_KEY, "last_seen"]
    price_changes = materialize(
        listings.select(
            *SNAPSHOT_KEY,
            lag("quarter_label").over(listing_window).alias("last_seen"),
            (current_price / previous_price).alias("price_ratio"),
            signum(current_price - previous_price).alias("direction"),
        )
    )
    counts = price_changes.groupBy(*group_keys).agg(
        count_if(col("direction") > 0).alias("raised_listings"),
        count_if(col("direction") < 0).alias("lowered_listings"),
    )
    return (
        with_adjacent_quarters(counts)
        .where(col("last_seen") == col("previous_quarter"))
        .join(
            exact_quantiles(price_changes, group_keys, "price_ratio", {"middle": 0.5}),
            group_keys,
        )
        .select(
            *SNAPSHOT_KEY,
            "previous_quarter",
            col("group_size").alias("matched_listings"),
            "raised_listings",
            "lowered_listings",
            ((col("middle.low") + col("middle.high")) / 2).alias("median_price_ratio"),
        )
    )


def repeat_listing_price_index(listings: DataFrame) -> DataFrame:
    """Compute a price index per city (first quarter = 100) from listings priced more than once.

    Log prices are fitted by least squares with listing and quarter fixed effects. Subtracting
    each listing's mean removes the listing effects, and Spark aggregates the deviations into normal
    equations with one unknown per quarter. A quarter has no index unless it is connected to the
    base quarter, directly or transitively, by shared listings.
    """

    # Nested so that it is serialized by value and executors do not need the package installed.
    def solve_price_index(equations: pd.DataFrame) -> pd.DataFrame:
        weights = equations.pivot(
            index="quarter_label", columns="other_quarter", values="weight"
        )
        quarters = weights.index
        sums = (
            equations.groupby("quarter_label")[["observations", "deviation"]]
            .sum()
            .loc[quarters]
        )
        weight_matrix = weights.fillna(0.0).to_numpy()

        is_connected = quarters == quarters[0]
        for _ in quarters:
            is_connected = weight_matrix @ is_connected > 0
        free_idx = np.flatnonzero(is_connected)[1:]
        normal_matrix = np.diag(sums["observations"]) - weight_matrix
        effects = np.where(is_connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], sums["deviation"].iloc[free_idx]
        )
        return pd.DataFrame(
            {
                "city": equations["city"].iloc[0],
                "quarter_label": quarters,
                "base_quarter": quarters[0],
                "observations": sums["observations"].to_numpy(),
                "price_index": 100 * np.exp(effects),
            }
        )

    schema = (
        "city string, quarter_label string, base_quarter string, "
        "observations bigint, price_index double"
    )
    return (
        _build_normal_equations(listings)
        .groupBy("city")
        .applyInPandas(solve_price_index, schema)
    )


def _build_normal_equations(listings: DataFrame) -> DataFrame:
    """Build normal equation terms, one row per city and pair of quarters that share a listing.

    Observation and deviation totals are stored on the diagonal, where both quarters are equal.
    Listings priced in the same set of quarters are aggregated before that set is exploded.
    """
    listing_window = Window.partitionBy(*LISTING_DIMENSION.key)
    log_price = log("price")
    cohorts = (
        listings.where(isnotnull("listing_id") & (col("price") > 0))
        .select(
            *SNAPSHOT_KEY,
            sort_array(collect_list("quarter_label").over(listing_window)).alias(
                "priced_in"
            ),
            (log_price - avg(log_price).over(listing_window)).alias("deviation"),
        )
        .where(size("priced_in") > 1)
        .groupBy(*SNAPSHOT_KEY, "priced_in")
        .agg(count("*").alias("observations"), F.sum("deviation").alias("deviation"))
    )
    is_diagonal = col("quarter_label") == col("other_quarter")
    return (
        cohorts.withColumn("other_quarter", explode("priced_in"))
        .groupBy(*SNAPSHOT_KEY, "other_quarter")
        .agg(
            F.sum(col("observations") / size("priced_in")).alias("weight"),
            sum_if(is_diagonal, "observations").alias("observations"),
            sum_if(is_diagonal, "deviation").alias("deviation"),
        )
    )
