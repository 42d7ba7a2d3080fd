"""Model entry points. `data_dir` holds a warehouse or bronze extracts (see `Layers`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.models.occupancy_forecast import forecast_latest_occupancy
from quarterhouse.models.price_imputation import OFFER_COLUMNS, impute_latest_prices
from quarterhouse.models.segments import segment_listings
from quarterhouse.models.superhost_loss import score_latest_losses
from quarterhouse.plans.layers import Layers


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every listing in the latest quarter, training on earlier quarters."""
    return impute_latest_prices(
        Layers(spark, data_dir).listings("neighbourhood", *OFFER_COLUMNS, "price")
    )


def superhost_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each superhost's status loss probability and actual outcome for the latest quarter."""
    return score_latest_losses(Layers(spark, data_dir).silver_listings)


def occupancy_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's forecast and actual occupancy for the latest quarter."""
    layers = Layers(spark, data_dir)
    return forecast_latest_occupancy(
        layers.silver_listings, layers.calendar("date", "available")
    )


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings across cities into eight segments by relative price, size and review count."""
    return segment_listings(Layers(spark, data_dir).latest_listings)
