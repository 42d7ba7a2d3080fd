"""Tests for model accuracy on the held-out latest quarter, data leakage and degenerate input."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quarterhouse.jobs.queries import serving_views
from quarterhouse.models import queries
from quarterhouse.models.occupancy_forecast import forecast_latest_occupancy
from quarterhouse.models.price_imputation import impute_latest_prices
from quarterhouse.models.superhost_loss import score_latest_losses
from tests.compare import assert_tables_equal, run_reference_sql, sorted_rows
from tests.made_up import listing_row, calendar_row, write_extracts

PREDICTORS = [
    queries.price_imputation_model,
    queries.superhost_loss_model,
    queries.occupancy_forecast_model,
]


def override_in_latest_quarter(df, column: str, value):
    is_latest = col("quarter_label") == "2026-Q1"
    return df.withColumn(column, when(is_latest, value).otherwise(col(column)))


def test_price_imputation_outperforms_city_mean_baseline(spark, medium_dir):
    listings = run_reference_sql(medium_dir, "silver_listings").to_pandas()
    is_latest = listings.quarter_label == listings.quarter_label.max()
    training = listings[~is_latest & (listings.price > 0)]
    city_means = np.log(training.price).groupby(training.city).mean()

    scored = queries.price_imputation_model(spark, medium_dir).toPandas()

    assert len(scored) == is_latest.sum()
    assert np.isfinite(np.log(scored.predicted_price)).all()
    priced = scored[scored.price > 0]
    baseline = priced.city.map(city_means).fillna(np.log(training.price).mean())
    log_mae = np.abs(np.log(priced.predicted_price / priced.price)).mean()
    assert log_mae <= 0.8 * np.abs(baseline - np.log(priced.price)).mean()


def test_superhost_loss_model_meets_auc_threshold(spark, medium_dir):
    scored = queries.superhost_loss_model(spark, medium_dir).toPandas()

    transitions = run_reference_sql(
        medium_dir, "superhost_transition_matrix"
    ).to_pandas()
    transitions = transitions[
        (transitions.to_quarter == transitions.to_quarter.max())
        & (transitions.from_state == "SUPERHOST")
    ]
    outcomes = transitions.groupby("to_state").host_count.sum()
    retained_scores, lost_scores = (
        scored[scored.lost_status == label].loss_probability for label in (0, 1)
    )
    assert (len(retained_scores), len(lost_scores)) == (
        outcomes["SUPERHOST"],
        outcomes["REGULAR"],
    )
    assert scored.loss_probability.between(0, 1).all()
    concordance = (
        np.sign(np.subtract.outer(lost_scores.to_numpy(), retained_scores.to_numpy()))
        + 1
    ) / 2
    assert concordance.mean() >= 0.68


def test_occupancy_forecast_outperforms_overall_rate_baseline(spark, medium_dir):
    day_counts = (
        run_reference_sql(medium_dir, "listing_days")
        .to_pandas()
        .dropna()
        .query("days > 0")
    )
    is_latest = day_counts.quarter_label == day_counts.quarter_label.max()
    overall_rate = (
        day_counts[~is_latest].booked.sum() / day_counts[~is_latest].days.sum()
    )

    scored = queries.occupancy_forecast_model(spark, medium_dir).toPandas()

    joined = scored.merge(day_counts[is_latest], how="outer")
    assert (joined.total_listing_days == joined.days).all()
    assert np.allclose(joined.occupancy_rate, joined.booked / joined.days)
    assert joined.predicted_occupancy.between(0, 1).all()

    def weighted_mse(forecast) -> float:
        return np.average((forecast - joined.occupancy_rate) ** 2, weights=joined.days)

    assert weighted_mse(joined.predicted_occupancy) <= 0.8 * weighted_mse(overall_rate)


def test_segments_have_low_inertia_and_match_nearest_centroids(spark, medium_dir):
    latest_listings = run_reference_sql(medium_dir, "latest_listings").to_pandas()
    valid_listings = latest_listings.dropna(
        subset=["listing_id", "accommodates", "bedrooms"]
    )
    valid_listings = valid_listings.query("price > 0 and number_of_reviews >= 0")

    joined = valid_listings.merge(
        queries.listing_segments(spark, medium_dir).toPandas(), how="outer"
    )

    assert len(joined) == len(valid_listings) and set(joined.segment) == set(range(8))
    log_price = np.log(joined.price)
    features = joined[["accommodates", "bedrooms"]].assign(
        price=log_price - log_price.groupby(joined.city).transform("mean"),
        reviews=np.log1p(joined.number_of_reviews),
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(joined.segment).mean().to_numpy()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == joined.segment).mean() >= 0.95
    assert (
        sq_distances[joined.index, joined.segment].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )


def test_holdout_prices_do_not_leak_into_estimates(odd):
    listings_df = odd.silver_listings
    perturbed_df = override_in_latest_quarter(listings_df, "price", 1e6)
    estimates = [
        impute_latest_prices(df).drop("price") for df in (listings_df, perturbed_df)
    ]
    assert not estimates[0].isEmpty()
    assert_tables_equal(*estimates)


def test_holdout_outcomes_do_not_leak_into_loss_probabilities(odd):
    listings_df = odd.silver_listings
    perturbed_df = override_in_latest_quarter(
        listings_df, "host_is_superhost", ~col("host_is_superhost")
    )
    perturbed_df = override_in_latest_quarter(perturbed_df, "review_scores_rating", 1.0)
    scores = [
        score_latest_losses(df).drop("lost_status")
        for df in (listings_df, perturbed_df)
    ]
    assert not scores[0].isEmpty()
    assert_tables_equal(*scores)


def test_holdout_availability_does_not_leak_into_forecasts(odd):
    perturbed_df = override_in_latest_quarter(
        odd.silver_calendar, "available", ~col("available")
    )
    forecasts = [
        forecast_latest_occupancy(odd.silver_listings, calendar_df).drop(
            "occupancy_rate"
        )
        for calendar_df in (odd.silver_calendar, perturbed_df)
    ]
    assert not forecasts[0].isEmpty()
    assert_tables_equal(*forecasts)


def write_single_listing_extracts(output_dir, *snapshots: tuple[str, str]) -> str:
    overrides = dict(price="80", host_is_superhost="t", accommodates="2", bedrooms="1")
    return write_extracts(
        output_dir,
        [
            listing_row("1", q, _source_city=c, number_of_reviews="0", **overrides)
            for c, q in snapshots
        ],
        [
            calendar_row("1", "n/a", q, _source_city=c, available="f")
            for c, q in snapshots
        ],
    )


@pytest.mark.parametrize("predict", PREDICTORS)
def test_no_predictions_without_training_rows(spark, tmp_path, empty_dir, predict):
    assert predict(
        spark, write_single_listing_extracts(tmp_path, ("alba", "2025-Q1"))
    ).isEmpty()
    assert predict(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("predict", "constant"), list(zip(PREDICTORS, [80.0, 0.0, 1.0]))
)
def test_constant_target_is_predicted_for_known_and_unseen_cities(
    spark, tmp_path, predict, constant
):
    snapshots = [
        ("alba", "2025-Q1"),
        ("alba", "2025-Q2"),
        ("alba", "2025-Q3"),
        ("bora", "2025-Q3"),
    ]
    predictions = [
        row[-1]
        for row in sorted_rows(
            predict(spark, write_single_listing_extracts(tmp_path, *snapshots))
        )
    ]
    assert predictions and predictions == pytest.approx(
        [constant] * len(predictions), abs=1e-6
    )


def test_fewer_listings_than_segments(spark, tmp_path, empty_dir):
    segments_df = queries.listing_segments(
        spark, write_single_listing_extracts(tmp_path, ("alba", "2025-Q1"))
    )
    assert sorted_rows(segments_df) == [("1", "alba", "2025-Q1", 0)]
    assert queries.listing_segments(spark, empty_dir).isEmpty()


def test_every_model_runs_in_the_session_that_loaded_its_tables(
    spark, odd_dir, warehouse
):
    serving_views(spark, odd_dir, warehouse.path)
    for model in (*PREDICTORS, queries.listing_segments):
        predictions = [row[-1] for row in model(spark, warehouse.path).collect()]
        assert predictions and None not in predictions
