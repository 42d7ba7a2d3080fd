"""Hedonic regression for imputing missing nightly prices.

Log price is modelled as a location effect plus the effect of the listing's attributes. Attribute
coefficients are fitted across all cities. Locations have too high a cardinality for the regression
and use different currencies, so their effects are group means kept in Spark DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    substring_index,
    when,
)

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.parsing import parse_double
from quarterhouse.models.features import clamp, feature_vector, with_missing_flags
from quarterhouse.operators.joins import join_totals
from quarterhouse.plans.silver import ROOM_TYPES
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY
from quarterhouse.session import materialize

LOCATION_COLUMNS = ("city", "neighbourhood")
OFFER_COLUMNS = ("room_type", "accommodates", "bedrooms", "bathrooms_text")

# Prior strength, in listings, for shrinking a neighbourhood effect towards its city effect.
NEIGHBOURHOOD_PRIOR_ROWS = 8
RIDGE_PENALTY = 1e-4

# Bound on the absolute log price that keeps exp() a finite, positive double.
LOG_PRICE_LIMIT = 700.0


@dataclass(frozen=True)
class PriceModel:
    offer: LinearRegressionModel
    neighbourhood_levels: DataFrame
    city_levels: DataFrame
    overall_level: float

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price`. Unseen locations fall back to the city or global effect."""
        df = self.offer.transform(listings.withColumn("features", _offer_features()))
        df = join_totals(df, self.neighbourhood_levels, LOCATION_COLUMNS, "left")
        df = join_totals(df, self.city_levels, ["city"], "left")
        location_effect = coalesce(
            "neighbourhood_level", "city_level", lit(self.overall_level)
        )
        log_price = clamp(
            location_effect + col("prediction"), -LOG_PRICE_LIMIT, LOG_PRICE_LIMIT
        )
        return df.select(*listings.columns, exp(log_price).alias("predicted_price"))


def fit_price_model(listings: DataFrame) -> PriceModel | None:
    """Fit the model on all rows with a positive price, or return None if there are none.

    Rows with the same location and attributes are pre-aggregated and weighted by row count. This
    gives the same least-squares fit and reduces the data in every later pass.
    """
    aggregated = materialize(
        listings.where(col("price") > 0)
        .groupBy(*LOCATION_COLUMNS, *OFFER_COLUMNS)
        .agg(count("*").alias("rows"), avg(log("price")).alias("log_price"))
    )
    if aggregated.isEmpty():
        return None

    log_price = col("log_price")
    city_means = aggregated.groupBy("city").agg(
        _weighted_mean(log_price).alias("city_mean")
    )
    examples = join_totals(aggregated, city_means, ["city"]).withColumns(
        {"label": log_price - col("city_mean"), "features": _offer_features()}
    )
    model = LinearRegression(weightCol="rows", regParam=RIDGE_PENALTY).fit(examples)

    predictions = model.transform(aggregated.withColumn("features", _offer_features()))
    location_effects = materialize(
        predictions.groupBy(*LOCATION_COLUMNS).agg(
            _weighted_mean(log_price - col("prediction")).alias("level"),
            F.sum("rows").alias("rows"),
        )
    )
    effect = col("level")
    city_effect = col("city_level")
    city_effects = location_effects.groupBy("city").agg(
        _weighted_mean(effect).alias("city_level")
    )
    weight = col("rows") / (col("rows") + NEIGHBOURHOOD_PRIOR_ROWS)
    neighbourhood_effects = join_totals(
        location_effects.where(all_not_null("neighbourhood")), city_effects, ["city"]
    ).select(
        *LOCATION_COLUMNS,
        (city_effect + weight * (effect - city_effect)).alias("neighbourhood_level"),
    )
    return PriceModel(
        model,
        neighbourhood_effects,
        city_effects,
        location_effects.agg(_weighted_mean(effect)).first()[0],
    )


def impute_latest_prices(listings: DataFrame) -> DataFrame:
    """Predict a price for every listing in the latest quarter, training on earlier quarters."""
    listings = materialize(
        listings.select(*LISTING_SNAPSHOT_KEY, "neighbourhood", *OFFER_COLUMNS, "price")
    )
    quarter = col("quarter_label")
    latest_quarter = lit(listings.agg(F.max(quarter)).first()[0])
    model = fit_price_model(listings.where(quarter < latest_quarter))
    if model is None:
        scored = listings.limit(0).withColumn(
            "predicted_price", lit(None).cast("double")
        )
    else:
        scored = model.predict(listings.where(quarter == latest_quarter))
    return scored.select(*LISTING_SNAPSHOT_KEY, "price", "predicted_price")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("rows")) / F.sum("rows")


def _offer_features() -> Column:
    guests = when(col("accommodates") > 0, clamp(col("accommodates"), 1, 20))
    bedrooms = clamp(col("bedrooms"), 0, 10)
    bathrooms_text = lower("bathrooms_text")
    bathroom_count = clamp(parse_double(substring_index(bathrooms_text, " ", 1)), 0, 10)
    return feature_vector(
        [
            *(col("room_type") == room_type for room_type in ROOM_TYPES.values()),
            *with_missing_flags(guests, bedrooms, bathroom_count),
            log(guests),
            *(
                bathrooms_text.contains(keyword)
                for keyword in ("shared", "private", "half")
            ),
        ]
    )
