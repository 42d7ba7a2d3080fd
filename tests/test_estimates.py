"""Tests comparing sketch-based estimates with exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from quarterhouse.reports import estimates, queries
from quarterhouse.sources.local import create_local_df
from tests.compare import run_reference_sql, sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_supply_is_within_five_percent_for_all_grouping_sets(spark, data_dir):
    nights_by_group = defaultdict(list)
    columns = ["city", "quarter_label", "listing_id", "date"]
    for city, quarter, *night in sorted_rows(
        run_reference_sql(data_dir, "parsed_calendar").select(columns)
    ):
        if None not in night:
            for group in [(city, quarter), (city, None), (None, quarter), (None, None)]:
                nights_by_group[group].append(tuple(night))

    estimated = sorted_rows(queries.approx_distinct_supply(spark, data_dir))

    assert Counter(row[:2] for row in estimated) == Counter(nights_by_group.keys())
    for city, quarter, row_count, approx_listings, approx_listing_nights in estimated:
        nights = nights_by_group[city, quarter]
        assert row_count == len(nights)
        assert approx_listings == pytest.approx(
            len({listing_id for listing_id, _ in nights}), rel=0.05, abs=2
        )
        assert approx_listing_nights == pytest.approx(len(set(nights)), rel=0.05, abs=2)


def test_distinct_supply_is_zero_for_empty_input(spark, empty_dir):
    assert sorted_rows(queries.approx_distinct_supply(spark, empty_dir)) == [
        (None, None, 0, 0, 0)
    ]


def assert_quantiles_within_tolerance(estimated, listings: list[tuple]) -> None:
    prices_by_group = defaultdict(list)
    for *group, price in listings:
        if price is not None:
            prices_by_group[tuple(group)].append(price)
    rows = sorted_rows(estimated)
    assert {row[:3]: row[3] for row in rows} == {
        g: len(prices) for g, prices in prices_by_group.items()
    }
    for row in rows:
        prices, quantiles = sorted(prices_by_group[row[:3]]), row[4:]
        assert list(quantiles) == sorted(quantiles)
        tolerance = 0.01 * len(prices) + 1
        for price, fraction in zip(quantiles, (0.25, 0.5, 0.75, 0.95), strict=True):
            min_rank = prices.index(price) + 1
            max_rank = bisect.bisect_right(prices, price)
            assert (
                min_rank - tolerance <= fraction * len(prices) <= max_rank + tolerance
            )


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    columns = ["city", "quarter_label", "room_type", "price"]
    listings = sorted_rows(
        run_reference_sql(data_dir, "silver_listings").select(columns)
    )
    assert_quantiles_within_tolerance(
        queries.approx_price_quantiles(spark, data_dir), listings
    )


def test_price_quantiles_are_accurate_when_group_exceeds_sketch_capacity(spark):
    rng = random.Random(2)
    rows = [("alba", "2025-Q1", None, rng.lognormvariate(4, 1)) for _ in range(50_000)]
    schema = "city string, quarter_label string, room_type string, price double"
    assert_quantiles_within_tolerance(
        estimates.price_quantiles(create_local_df(spark, rows, schema)), rows
    )


def assert_heavy_hosts_within_tolerance(estimated, listings: list[tuple]) -> None:
    host_counts = Counter(row for row in listings if row[1] is not None)
    city_counts = Counter(city for city, _ in host_counts.elements())
    rows = sorted_rows(estimated)
    reported_hosts = {row[:2] for row in rows}
    assert len(reported_hosts) == len(rows)
    assert reported_hosts >= {
        host
        for host, count in host_counts.items()
        if count >= 0.01 * city_counts[host[0]]
    }
    for city, host_id, approx_rows, city_rows in rows:
        assert city_rows == city_counts[city]
        assert host_counts[city, host_id] >= 0.005 * city_rows
        assert abs(approx_rows - host_counts[city, host_id]) <= 0.005 * city_rows


def test_heavy_hitters_include_frequent_hosts_and_exclude_rare_hosts(spark, data_dir):
    listings = sorted_rows(
        run_reference_sql(data_dir, "parsed_listings").select(["city", "host_id"])
    )
    assert_heavy_hosts_within_tolerance(
        queries.approx_heavy_hosts(spark, data_dir), listings
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    host_counts = {"a third": 33_000, "just heavy": 1_000, "just light": 499}
    host_counts |= dict.fromkeys(
        map(str, range(100_000 - sum(host_counts.values()))), 1
    )
    rows = [("alba", host_id) for host_id in Counter(host_counts).elements()]
    random.Random(4).shuffle(rows)
    listings = create_local_df(spark, rows, "city string, host_id string")
    assert_heavy_hosts_within_tolerance(estimates.heavy_hitter_hosts(listings), rows)
