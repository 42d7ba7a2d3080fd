"""Predict which superhosts will lose their status by their city's next snapshot."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, last, lead, lit, struct

from quarterhouse.functions.flags import all_not_null
from quarterhouse.functions.measures import ratio
from quarterhouse.models.features import (
    centred_rating,
    feature_vector,
    with_missing_flags,
)
from quarterhouse.operators.joins import join_totals
from quarterhouse.plans.history import HOST_DIMENSION, snapshot_sequence
from quarterhouse.plans.tables import SNAPSHOT_KEY
from quarterhouse.session import materialize

RIDGE_PENALTY = 0.01


def host_profiles(listings: DataFrame) -> DataFrame:
    """Aggregate superhost status (as in host history) and listing ratings per host and snapshot."""
    return listings.groupBy("host_id", *SNAPSHOT_KEY).agg(
        F.max("host_is_superhost").alias("is_superhost"),
        F.sum(centred_rating()).alias("rating_sum"),
        count(centred_rating()).alias("ratings"),
    )


def loss_examples(profiles: DataFrame) -> DataFrame:
    """Build examples with point-in-time features from superhost snapshots with a known outcome.

    Superhost status applies per host, not per city. Ratings are therefore pooled across cities,
    and `weight` sums to 1 over a host's examples in each quarter.
    """
    snapshot_window = Window.partitionBy(*HOST_DIMENSION.key).orderBy("quarter_label")
    prior_window = snapshot_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = Window.partitionBy("host_id").orderBy("quarter_label")
    host_history = profiles.where(all_not_null("host_id")).withColumns(
        {
            "rating": ratio(
                F.sum("rating_sum").over(cumulative_window),
                F.sum("ratings").over(cumulative_window),
            ),
            "last_status": last("is_superhost", ignorenulls=True).over(prior_window),
            "following": lead(struct("quarter_label", "is_superhost")).over(
                snapshot_window
            ),
        }
    )
    features = with_missing_flags(col("rating"), col("last_status"))
    next_status = col("following.is_superhost")
    return (
        join_totals(
            host_history.where("is_superhost"),
            snapshot_sequence(profiles),
            SNAPSHOT_KEY,
        )
        .where(
            (col("following.quarter_label") == col("next_quarter"))
            & next_status.isNotNull()
        )
        .select(
            "host_id",
            *SNAPSHOT_KEY,
            "next_quarter",
            (~next_status).alias("lost_status"),
            feature_vector(features).alias("features"),
            (1 / count("*").over(Window.partitionBy("host_id", "quarter_label"))).alias(
                "weight"
            ),
        )
    )


def score_latest_losses(listings: DataFrame) -> DataFrame:
    """Score examples whose outcome falls in the latest quarter, training on all earlier ones."""
    profiles = materialize(host_profiles(listings))
    latest_quarter = lit(profiles.agg(F.max("quarter_label")).first()[0])
    examples = materialize(loss_examples(profiles))
    train_df = examples.where(col("next_quarter") < latest_quarter)
    output_cols = ["host_id", *SNAPSHOT_KEY, "next_quarter", "lost_status"]
    if train_df.isEmpty():
        return train_df.select(
            *output_cols, lit(None).cast("double").alias("loss_probability")
        )

    regression = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(
        train_df.withColumn("label", col("lost_status").cast("double"))
    )
    holdout_df = examples.where(col("next_quarter") == latest_quarter)
    return holdout_df.select(
        *output_cols, _probability(model).alias("loss_probability")
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    A model fitted on a single class has an infinite intercept, which yields 0 or 1.

    This avoids `transform`, which sends the model and its training summary to the executors. The
    summary references the SparkSession, which is not serializable once any of its jobs has
    observed metrics.
    """
    features = vector_to_array("features")
    weights = model.coefficients.toArray().tolist()
    terms = (features[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
