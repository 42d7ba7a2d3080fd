"""Test the reports against hand-computed results, covering nulls, ties and gaps."""

from quarterhouse.reports import queries as reports
from tests.made_up import listing_row, calendar_row

Q1, Q2, Q3, Q4 = (f"2025-Q{number}" for number in range(1, 5))


def offer(id, ward, room_type=None, price=None, quarter=Q1, **overrides) -> dict:
    neighbourhood = f"Ward {ward}"
    return listing_row(
        id,
        quarter,
        neighbourhood_cleansed=neighbourhood,
        room_type=room_type,
        price=price,
        **overrides,
    )


def march_calendar_rows(id, flags: str, quarter=Q1, **overrides) -> list[dict]:
    """Build daily rows from Saturday, 1 March 2025: `t` is available, `f` booked, `?` invalid and `-` missing."""
    return [
        calendar_row(id, f"2025-03-{day:02}", quarter, available=flag, **overrides)
        for day, flag in enumerate(flags, 1)
        if flag != "-"
    ]


PRICED_LISTINGS = [
    *[offer("1", 1, "Entire home", "$100")] * 2,
    offer(None, 1, "entire flat", "-$20"),
    offer("3", 1, "Boat", "$10"),
    offer("4", 1, "Private room", "on request"),
    offer("5", 2, "Private room", "$0"),
    offer("6", 2),
    offer("7", 3, "boat"),
    offer("8", "unknown", "Boat", "$999"),
]


def test_avg_price_by_neighbourhood(answer):
    assert answer(reports.avg_price_by_neighbourhood, PRICED_LISTINGS) == [
        ("alba", "Ward 1", Q1, 3, 30, 40, None),
        ("alba", "Ward 2", Q1, 1, 0, None, 0),
    ]


def test_room_type_mix_by_city(answer):
    assert answer(reports.room_type_mix_by_city, PRICED_LISTINGS) == [
        ("alba", Q1, "Boat", 2, 0.25),
        ("alba", Q1, "Entire place", 2, 0.25),
        ("alba", Q1, "Private room", 2, 0.25),
        ("alba", Q1, "boat", 1, 0.125),
        ("alba", Q1, None, 1, 0.125),
    ]


def test_room_type_mix_by_neighbourhood(answer):
    assert answer(reports.room_type_mix_by_neighbourhood, PRICED_LISTINGS) == [
        ("alba", "Ward 1", Q1, "Boat", 1, 0.25),
        ("alba", "Ward 1", Q1, "Entire place", 2, 0.5),
        ("alba", "Ward 1", Q1, "Private room", 1, 0.25),
        ("alba", "Ward 2", Q1, "Private room", 1, 0.5),
        ("alba", "Ward 2", Q1, None, 1, 0.5),
        ("alba", "Ward 3", Q1, "boat", 1, 1),
    ]


def test_top_neighbourhoods_keep_ties_and_leave_rank_gaps(answer):
    sizes = {"unknown": 9, 0: 4, **dict.fromkeys(range(1, 9), 3), 9: 2, 10: 2, 11: 1}
    listings = [
        offer(f"{ward}-{n}", ward) for ward, size in sizes.items() for n in range(size)
    ]
    top_rows = answer(reports.top_neighbourhoods_by_listing_count, listings)
    ranks = {row[1]: row[3:] for row in top_rows}
    tied_for_second = {f"Ward {ward}": (3, 2) for ward in range(1, 9)}
    assert ranks == {
        "Ward 0": (4, 1),
        **tied_for_second,
        "Ward 9": (2, 10),
        "Ward 10": (2, 10),
    }


CITY_LISTINGS = [
    listing_row("1", Q1, price="$0"),
    listing_row("1", Q4, price="$30", host_is_superhost="t", review_scores_rating="96"),
    listing_row(None, Q4, price="$10", review_scores_rating="4"),
    listing_row("1", Q2, _source_city="bora", host_is_superhost="f"),
]


def test_city_comparison_summary(answer):
    assert answer(reports.city_comparison_summary, CITY_LISTINGS) == [
        ("alba", Q1, 1, 0, 0, 0, None),
        ("alba", Q4, 2, 20, 1, 0.5, 50),
        ("bora", Q2, 1, None, 0, 0, None),
    ]


def test_city_comparison_latest(answer):
    assert answer(reports.city_comparison_latest, CITY_LISTINGS) == [
        ("alba", Q4, 2, 20, 0.5, 50, Q1, 2, None),
        ("bora", Q2, 1, None, 0, None, None, None, None),
    ]


def test_occupancy_uses_point_in_time_room_type(answer):
    listings = [
        offer("1", 1, "Boat", quarter=Q2),
        offer("1", 1, "Tent", quarter=Q4),
        offer("2", 1),
    ]
    calendar = [
        *march_calendar_rows("1", "f"),
        *march_calendar_rows("1", "tf?", Q3),
        *march_calendar_rows("1", "t", Q4),
        *march_calendar_rows(None, "f"),
    ]
    calendar.append(calendar_row("2", "n/a", available="f"))
    assert answer(
        reports.occupancy_by_room_type_as_of, [*listings, offer(None, 1)], calendar
    ) == [
        ("alba", Q1, None, 1, 1, 1),
        ("alba", Q3, "Boat", 2, 1, 0.5),
        ("alba", Q4, "Tent", 1, 0, 0),
    ]


def test_occupancy_by_month_and_weekend(answer):
    calendar = [
        *march_calendar_rows("1", "ftt?"),
        *march_calendar_rows(None, "--f"),
        calendar_row("1", "2026-03-01"),
        calendar_row("1", "n/a"),
    ]
    assert answer(
        reports.occupancy_by_month_and_weekend,
        [],
        [*calendar, *march_calendar_rows("1", "f", Q2)],
    ) == [
        ("alba", Q1, 2025, 3, False, 2, 1, 0.5),
        ("alba", Q1, 2025, 3, True, 2, 1, 0.5),
        ("alba", Q1, 2026, 3, True, 1, 0, 0),
        ("alba", Q2, 2025, 3, True, 1, 1, 1),
    ]


def test_rolling_occupancy_is_ratio_of_sums_and_fills_date_gaps(answer):
    calendar = [
        *march_calendar_rows("1", "ft-------f?"),
        *march_calendar_rows(None, "f"),
        *march_calendar_rows("3", "f"),
    ]
    daily_occupancy = answer(reports.daily_occupancy_rolling, [], calendar)
    assert [(row[2].day, *row[3:]) for row in daily_occupancy] == [
        (1, 3, 3, 1, 1),
        (2, 1, 0, 0, 0.75),
        *((day, 0, 0, None, 0.75) for day in range(3, 8)),
        (8, 0, 0, None, 0),
        (9, 0, 0, None, None),
        (10, 1, 1, 1, 1),
    ]


def test_stay_length_profile(answer):
    min_nights = ["1", "2", "6", "7", "29", "30", "0", None]
    calendar = [
        calendar_row("1", f"2025-03-1{day}", minimum_nights=n)
        for day, n in enumerate(min_nights)
    ]
    calendar += march_calendar_rows(None, "f?", minimum_nights="1")
    calendar += march_calendar_rows("2", "ff", minimum_nights="5", maximum_nights="4")
    assert [row[2:] for row in answer(reports.stay_length_profile, [], calendar)] == [
        ("1", 1, 2, 1, 0.5),
        ("2-6", 1, 2, 0, 0),
        ("30+", 1, 1, 0, 0),
        ("7-29", 1, 2, 0, 0),
        ("INVALID", 2, 4, 2, 0.5),
    ]


def test_missing_or_invalid_day_ends_availability_run(answer):
    calendar = [
        *march_calendar_rows("1", "tt-t?ff", minimum_nights="2"),
        *march_calendar_rows("2", "t"),
        *march_calendar_rows(None, "t"),
    ]
    runs = answer(reports.availability_stretches, [], calendar)
    assert [(row[0], row[3].day, row[4].day, *row[5:]) for row in runs] == [
        ("1", 1, 2, True, 2, False),
        ("1", 4, 4, True, 1, True),
        ("1", 6, 7, False, 2, False),
        ("2", 1, 1, True, 1, False),
    ]


def test_booking_pickup_compares_with_previous_snapshot_across_missing_quarters(answer):
    calendar = [
        *march_calendar_rows("1", "ttff?t"),
        *march_calendar_rows("1", "ftftf-f", Q3),
        *march_calendar_rows("1", "t", Q4),
    ]
    calendar += [*march_calendar_rows(None, "t"), *march_calendar_rows(None, "f", Q3)]
    assert answer(reports.booking_pickup, [], calendar) == [
        ("alba", Q3, Q1, 4, 2, 1, 1, 0.5),
        ("alba", Q4, Q3, 1, 0, 0, 1, None),
    ]


def test_change_feed_includes_null_transitions_only_with_other_changes(answer):
    listings = [
        offer("1", 1, "Boat", bedrooms="2"),
        offer("1", 2, bedrooms="3.0", quarter=Q3),
    ]
    listings += [offer("2", 1, "Boat"), offer("2", 1, quarter=Q2)]
    listings += [offer(None, 1), offer(None, 2, quarter=Q2)]
    assert answer(reports.listing_change_feed, listings) == [
        ("1", "alba", Q3, "bedrooms", "2", "3"),
        ("1", "alba", Q3, "neighbourhood_name", "Ward 1", "Ward 2"),
        ("1", "alba", Q3, "room_type", "Boat", None),
    ]


def test_like_for_like_pairs_positive_prices_of_adjacent_snapshots(answer):
    prices = {"1": "10 20 -", "2": "10 5 -", "3": "8 8 -", "4": "2 3 -", "5": "0 9 -"}
    prices |= {None: "1 9 -", "skipped a snapshot": "1 - 9", "new": "- 4 1"}
    listings = [
        listing_row(id, quarter, price=price)
        for id, price_history in prices.items()
        for quarter, price in zip((Q1, Q3, Q4), price_history.split())
        if price != "-"
    ]
    assert answer(reports.like_for_like_price_change, listings) == [
        ("alba", Q3, Q1, 4, 2, 1, 1.25),
        ("alba", Q4, Q3, 1, 0, 1, 0.25),
    ]


def test_price_outliers_are_strictly_outside_iqr_fences(answer):
    prices = [-6, -5, 10, 10, 15, 20, 20, 35]
    listings = [
        listing_row(str(id), price=str(price)) for id, price in enumerate(prices)
    ]
    listings += [
        listing_row(None, price="36"),
        listing_row("unpriced"),
        offer("alone", 1, "Boat", "999"),
    ]
    assert answer(reports.price_outliers, listings) == [
        ("0", "alba", Q1, None, -6, 10, 20, 9, "LOW"),
        (None, "alba", Q1, None, 36, 10, 20, 9, "HIGH"),
    ]


def test_superhost_premium_uses_status_from_host_history_not_listing(answer):
    listings = [
        listing_row("1", host_is_superhost="t", price="$10", review_scores_rating="5"),
        listing_row("2", host_is_superhost="f", price="$30"),
        listing_row("3", host_id=None, host_is_superhost="t"),
        listing_row("1", Q2, price="$40"),
    ]
    assert answer(
        reports.superhost_premium,
        listings,
        [*march_calendar_rows("1", "ft?"), *march_calendar_rows("2", "ff")],
    ) == [
        ("alba", Q1, True, 2, 20, 5, 4, 0.75),
        ("alba", Q1, None, 1, None, None, 0, None),
        ("alba", Q2, True, 1, 40, None, 0, None),
    ]


def test_host_concentration_breaks_ties_lexicographically_by_host_id(answer):
    hosts = ["9", "9", "9", "10", "10", "10", "a", "A", None]
    listings = [listing_row(str(id), host_id=host) for id, host in enumerate(hosts)]
    assert answer(reports.host_concentration, listings) == [
        ("alba", Q1, 8, 4, 0.75, "10", 0.375, 0.3125)
    ]


def test_top_hosts_keep_ties_and_skip_null_prices(answer):
    listings = [
        listing_row("priced", price="$10"),
        listing_row("unpriced"),
        listing_row("x", host_id=None),
    ]
    listings += [listing_row(f"l{n}", host_id=f"h{n:02}") for n in range(11)]
    calendar = [
        *march_calendar_rows("priced", "fft"),
        calendar_row("unpriced", "n/a", available="f"),
        *march_calendar_rows("x", "ffff"),
    ]
    calendar += [
        row
        for n in range(11)
        for row in march_calendar_rows(f"l{n}", "ff" if n < 10 else "f")
    ]
    assert [
        row[2:]
        for row in answer(reports.top_hosts_by_booked_nights, listings, calendar)
    ] == [
        ("h", 3, 2, 20, 1),
        *((f"h{n:02}", 2, 1, None, 2) for n in range(10)),
    ]


def test_host_transfer_networks_are_transitive_across_cities(answer):
    alba_hosts = [
        ("1", Q1, "c"),
        ("1", Q2, "b"),
        ("1", Q3, None),
        (None, Q1, "c"),
        (None, Q2, "z"),
    ]
    bora_hosts = [("2", Q1, "b"), ("2", Q2, "a"), ("1", Q1, "d")]
    listings = [
        listing_row(id, quarter, host_id=host) for id, quarter, host in alba_hosts
    ]
    listings += [
        listing_row(id, q, host_id=host, _source_city="bora")
        for id, q, host in bora_hosts
    ]
    assert answer(reports.host_handover_networks, listings) == [
        *((host, "a", 3, 2) for host in "abc"),
        ("d", "d", 1, 1),
        ("z", "z", 1, 0),
    ]


def test_lost_and_gained_superhost_compare_each_prior_version_with_current(answer):
    statuses_by_host = {
        "lost": "t?f",
        "back": "tft",
        "twice": "ftft",
        "never": "ff",
        "unknown": "?t",
    }
    listings = [
        listing_row(host, f"2025-Q{number}", host_id=host, host_is_superhost=status)
        for host, statuses in {**statuses_by_host, None: "tf"}.items()
        for number, status in enumerate(statuses, 1)
    ]
    assert answer(reports.lost_superhost, listings) == [
        ("lost", "alba", "2025-Q1", "2025-Q3")
    ]
    assert answer(reports.gained_superhost, listings) == [
        ("back", "alba", "2025-Q3"),
        ("twice", "alba", "2025-Q4"),
        ("twice", "alba", "2025-Q4"),
    ]


def test_lost_superhost_returns_one_row_per_prior_superhost_version(answer):
    states = [("t", "1"), ("t", "2"), ("f", "2"), ("f", "3")]
    listings = [
        listing_row(
            "1", f"2025-Q{number}", host_is_superhost=status, host_listings_count=count
        )
        for number, (status, count) in enumerate(states, 1)
    ]
    assert answer(reports.lost_superhost, listings) == [
        ("h", "alba", "2025-Q1", "2025-Q4"),
        ("h", "alba", "2025-Q2", "2025-Q4"),
    ]
    assert answer(reports.gained_superhost, listings) == []
