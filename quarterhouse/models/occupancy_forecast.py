"""Forecast a listing's occupancy in a snapshot before that snapshot's availability is known.

Nights covered by an earlier calendar usually keep their status. The remaining nights are forecast
from lead time, historical listing and city occupancy, and the listing's reviews.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expm1, lit

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import ratio, total
from quarterhouse.models.features import (
    centred_rating,
    clamp,
    feature_vector,
    log_reviews,
    with_missing_flags,
)
from quarterhouse.operators.joins import join_small_totals
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY, SNAPSHOT_KEY
from quarterhouse.reports.bookings import night_bitmaps
from quarterhouse.reports.occupancy import day_sum_aggs, with_occupancy_rate
from quarterhouse.session import materialize

# Bookings decay with lead time from the snapshot, by a factor of e over about this many days.
BOOKING_HORIZON_DAYS = 100.0

# Days of history at which a listing's own data gets a shrinkage weight of 0.5.
SHRINKAGE_PRIOR_DAYS = 60.0
RIDGE_PENALTY = 1e-4


def calendar_summaries(calendar: DataFrame) -> DataFrame:
    """Aggregate occupancy and previously booked or free nights per listing and snapshot."""
    night_bits = col("free").bitwiseOR(col("booked"))

    def count_prior_nights(state: str) -> Column:
        return total(bit_count(night_bits.bitwiseAND(col("earlier")[state])))

    blocks = night_bitmaps(calendar.where(all_not_null("listing_id", "available")))
    return with_occupancy_rate(
        blocks.groupBy(*LISTING_SNAPSHOT_KEY).agg(
            *day_sum_aggs(),
            count_prior_nights("booked").alias("booked_before"),
            count_prior_nights("free").alias("free_before"),
        )
    )


def occupancy_examples(summaries: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `features` to the summaries without leaking the same snapshot's availability."""
    days = col("total_listing_days")
    lead_time_decay = -expm1(-days / BOOKING_HORIZON_DAYS) * BOOKING_HORIZON_DAYS / days

    history_window = _prior_snapshots_window("listing_id", "city")
    df = summaries.withColumns(
        {
            "past_days": F.sum(days).over(history_window),
            "past_rate": _historical_mean(col("booked_days"), history_window),
            "past_nearness": _historical_mean(lead_time_decay * days, history_window),
        }
    )
    city_rate = _historical_mean(
        col("booked_days"), _prior_snapshots_window("city")
    ).alias("city_rate")
    city_rates = (
        summaries.groupBy(*SNAPSHOT_KEY)
        .agg(*day_sum_aggs())
        .select(*SNAPSHOT_KEY, city_rate)
    )
    df = join_small_totals(
        df.join(listings, list(LISTING_SNAPSHOT_KEY), "left"), city_rates, SNAPSHOT_KEY
    )

    history_weight = col("past_days") / (col("past_days") + SHRINKAGE_PRIOR_DAYS)
    demand_features = [
        lead_time_decay,
        history_weight,
        *(
            history_weight * col(name)
            for name in ("past_rate", "past_nearness", "city_rate")
        ),
        *with_missing_flags(col("city_rate"), centred_rating(), log_reviews()),
        col("has_reviews"),
        col("host_is_superhost"),
    ]
    prior_booked_share = col("booked_before") / days
    prior_free_share = col("free_before") / days
    unseen_share = 1 - prior_booked_share - prior_free_share
    interactions = [
        unseen_share * feature.cast("double") for feature in demand_features
    ]
    features = feature_vector([prior_booked_share, prior_free_share, *interactions])
    return df.select(
        *LISTING_SNAPSHOT_KEY, days, "occupancy_rate", features.alias("features")
    )


def forecast_latest_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forecast listing occupancy in the latest quarter with a model trained on earlier quarters."""
    summaries = materialize(calendar_summaries(calendar))
    quarter = col("quarter_label")
    earliest_quarter, latest_quarter = summaries.agg(
        F.min(quarter), F.max(quarter)
    ).first()
    output_cols = [*LISTING_SNAPSHOT_KEY, "total_listing_days", "occupancy_rate"]
    if earliest_quarter == latest_quarter:
        null_forecast = lit(None).cast("double")
        return summaries.limit(0).select(
            *output_cols, null_forecast.alias("predicted_occupancy")
        )

    examples = materialize(occupancy_examples(summaries, listings))
    regression = LinearRegression(
        labelCol="occupancy_rate",
        weightCol="total_listing_days",
        regParam=RIDGE_PENALTY,
    )
    model = regression.fit(examples.where(quarter < latest_quarter))
    forecast = clamp(col("prediction"), 0.0, 1.0).alias("predicted_occupancy")
    return model.transform(examples.where(quarter == latest_quarter)).select(
        *output_cols, forecast
    )


def _prior_snapshots_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("quarter_label")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _historical_mean(value: Column, window: WindowSpec) -> Column:
    return ratio(F.sum(value).over(window), F.sum("total_listing_days").over(window))
