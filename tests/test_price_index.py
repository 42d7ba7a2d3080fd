"""Test the repeat-listing price index against a dense least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from quarterhouse.reports.queries import repeat_listing_price_index
from tests.compare import run_reference_sql, sorted_rows
from tests.made_up import listing_row, write_extracts


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir", "empty_dir"])
def test_index_matches_regression_with_listing_and_quarter_fixed_effects(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    priced_pdf = (
        run_reference_sql(data_dir, "silver_listings").to_pandas().query("price > 0")
    )
    repeat_listings = priced_pdf[
        priced_pdf.groupby(["city", "listing_id"])["price"].transform("size") > 1
    ]
    expected = []
    for city, city_pdf in repeat_listings.groupby("city"):
        counts = city_pdf.groupby("quarter_label").size()
        dummies = pd.get_dummies(city_pdf[["quarter_label", "listing_id"]]).astype(
            float
        )
        effects = np.linalg.lstsq(dummies, np.log(city_pdf["price"]))[0]
        expected += [
            (
                city,
                quarter,
                counts.index[0],
                count,
                pytest.approx(100 * np.exp(log_ratio), rel=1e-9),
            )
            for (quarter, count), log_ratio in zip(counts.items(), effects - effects[0])
        ]
    assert sorted_rows(repeat_listing_price_index(spark, data_dir)) == expected


def test_only_quarters_connected_to_base_quarter_are_indexed(spark, tmp_path):
    prices = {
        "priced once": {"2024-Q4": 999, "2025-Q1": 0},
        "first link": {"2025-Q1": 100, "2025-Q3": 110},
        "second link": {"2025-Q2": 1_000, "2025-Q3": 2_000},
        "apart": {"2025-Q4": 50, "2026-Q1": 60},
        None: {"2025-Q3": 10, "2025-Q4": 20},
    }
    rows = [
        listing_row(id, q, price=str(p))
        for id, by_quarter in prices.items()
        for q, p in by_quarter.items()
    ]
    index = sorted_rows(
        repeat_listing_price_index(spark, write_extracts(tmp_path, rows))
    )
    assert [row[1:] for row in index] == [
        ("2025-Q1", "2025-Q1", 1, 100.0),
        ("2025-Q2", "2025-Q1", 1, pytest.approx(55.0)),
        ("2025-Q3", "2025-Q1", 2, pytest.approx(110.0)),
        ("2025-Q4", "2025-Q1", 1, None),
        ("2026-Q1", "2025-Q1", 1, None),
    ]
