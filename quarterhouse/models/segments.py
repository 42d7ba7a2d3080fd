"""Market segmentation using k-means on relative price, size and review volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, get, lit, log, stddev_pop

from quarterhouse.functions.flags import all_not_null
from quarterhouse.models.features import feature_vector, log_reviews
from quarterhouse.operators.joins import join_small_totals
from quarterhouse.plans.tables import LISTING_SNAPSHOT_KEY
from quarterhouse.session import map_in_parallel, materialize

FEATURES = ("relative_price", "accommodates", "bedrooms", "reviews")

# A standard deviation below this is floating-point noise on a constant feature.
MIN_STDDEV = 1e-9


def segment_listings(
    listings: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Cluster listings with complete features into `num_segments` segments, 0 being the cheapest.

    Prices are relative to the city mean so that currencies are comparable. k-means only finds a
    local optimum, so the best of `num_runs` random initializations is used.
    """
    spark = listings.sparkSession
    valid_listings = listings.where(col("price") > 0).select(
        *LISTING_SNAPSHOT_KEY,
        log("price").alias("log_price"),
        "accommodates",
        "bedrooms",
        log_reviews().alias("reviews"),
    )
    valid_listings = materialize(
        valid_listings.where(all_not_null(*valid_listings.columns))
    )
    city_means = valid_listings.groupBy("city").agg(avg("log_price").alias("city_mean"))
    df = join_small_totals(valid_listings, city_means, ["city"]).withColumn(
        "relative_price", col("log_price") - col("city_mean")
    )
    features = _standardize_features(df)
    if not features:
        return valid_listings.select(*LISTING_SNAPSHOT_KEY, lit(0).alias("segment"))
    vectors = materialize(
        df.select(*LISTING_SNAPSHOT_KEY, feature_vector(features).alias("features"))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)

    best_model = min(
        map_in_parallel(spark, fit, range(num_runs)),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return best_model.transform(vectors).select(*LISTING_SNAPSHOT_KEY, segment)


def _standardize_features(df: DataFrame) -> list[Column]:
    """Scale `FEATURES` to zero mean and unit variance over `df`, dropping constant features."""
    stats = df.agg(*(array(avg(name), stddev_pop(name)) for name in FEATURES)).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev is not None and stddev > MIN_STDDEV
    ]
