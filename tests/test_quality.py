"""Test the data quality reports against hand-computed results and check their sort order."""

from datetime import date

from quarterhouse.diagnostics.coverage import snapshots_by_size
from quarterhouse.plans import gold
from quarterhouse.quality import profiling, queries
from tests.compare import run_reference_sql
from tests.made_up import LATE_INGESTED_AT, listing_row, calendar_row

Q1, Q2 = "2025-Q1", "2025-Q2"

LISTINGS = [
    listing_row("1", price="$0", bedrooms="2", room_type="PRIVATE room in hotel"),
    listing_row(
        "1",
        price="0.0",
        bedrooms="2.0",
        room_type="private",
        _ingested_at=LATE_INGESTED_AT,
    ),
    listing_row(None, price="€85", bedrooms="Studio", neighbourhood_cleansed="Ward 1"),
    listing_row(None, host_id=None),
    listing_row("2", Q2, host_id=None, room_type="Boat"),
]
CALENDAR_ROWS = [
    *[
        calendar_row(
            "1", "2025-03-01", minimum_nights="3", maximum_nights="2", price="junk"
        )
    ]
    * 2,
    calendar_row(
        "1", "2025-03-04", available="T", minimum_nights="2", maximum_nights="2"
    ),
    calendar_row("1", "2025-02-30", adjusted_price="$5"),
    calendar_row(None, "2025-03-09", available=None),
    calendar_row("1", "2025-03-02", Q2),
]


def test_layer_row_counts(answer):
    assert answer(queries.layer_row_counts, LISTINGS, CALENDAR_ROWS) == [
        ("calendar", "alba", Q1, 5, 4, 4),
        ("calendar", "alba", Q2, 1, 1, 1),
        ("listings", "alba", Q1, 4, 2, 2),
        ("listings", "alba", Q2, 1, 1, 1),
        ("neighbourhoods", "alba", None, 12, None, 12),
    ]


def test_layer_row_counts_detect_duplicated_or_dropped_fact_rows(answer, monkeypatch):
    monkeypatch.setattr(gold, "fact_listing_snapshot", lambda df, _: df.union(df))
    monkeypatch.setattr(
        gold, "fact_calendar_availability", lambda df: df.dropna(subset="date")
    )
    counts = answer(queries.layer_row_counts, LISTINGS, CALENDAR_ROWS)
    assert [row[4:] for row in counts if row[2] == Q1] == [(4, 3), (2, 4)]


def test_price_null_rate(answer):
    assert answer(queries.price_null_rate, LISTINGS) == [
        ("alba", Q1, 2, 4, 50),
        ("alba", Q2, 1, 1, 100),
        (None, None, 3, 5, 60),
    ]


def test_calendar_price_completeness(answer):
    expected = [(Q1, 2, 5), (Q2, 0, 1), (None, 2, 6)]
    assert answer(queries.calendar_price_completeness, [], CALENDAR_ROWS) == expected


def test_calendar_quality_counts(answer):
    assert answer(queries.calendar_quality_counts, [], CALENDAR_ROWS) == [
        ("alba", Q1, 5, 2, 2, 1),
        ("alba", Q2, 1, 0, 0, 0),
        (None, None, 6, 2, 2, 1),
    ]


def test_room_type_mapping_frequency(answer):
    assert answer(queries.room_type_mapping_frequency, LISTINGS) == [
        ("Boat", "Boat", 1),
        ("PRIVATE room in hotel", "Private room", 1),
        ("private", "Private room", 1),
        (None, None, 2),
    ]


def test_listings_column_profile(answer):
    profile = {
        row[:2]: row[2:] for row in answer(queries.listings_column_profile, LISTINGS)
    }
    assert len(profile) == 2 * 15
    assert profile[Q1, "price"] == (4, 1, 1, 3, 3)
    assert profile[Q1, "bedrooms"] == (4, 1, 1, 3, 6)
    assert profile[Q1, "id"] == (4, 2, 0, 1, 1)
    assert profile[Q2, "name"] == (1, 1, 0, 0, None)


def test_duplicates_conflict_only_if_parsed_values_differ(answer):
    assert answer(queries.dedupe_report, LISTINGS, CALENDAR_ROWS) == [
        ("calendar", 6, 5, 1, 1, 0),
        ("listings", 5, 3, 2, 2, 1),
    ]


def test_calendar_coverage_gaps_are_computed_per_snapshot(answer):
    gap = ("1", "alba", Q1, date(2025, 3, 2), date(2025, 3, 3), 2)
    assert answer(queries.calendar_coverage_gaps, [], CALENDAR_ROWS) == [gap]


def test_star_integrity_report_counts_null_ids_as_unmatched(answer):
    assert answer(queries.star_integrity_report, LISTINGS, CALENDAR_ROWS) == [
        ("alba", Q1, 2, 1, 0, 1, 4, 1, 1),
        ("alba", Q2, 1, 1, 1, 1, 1, 1, 0),
    ]


def host_row(
    id: str, host: str | None, status: str | None, count: str | None, quarter=Q1
) -> dict:
    return listing_row(
        id, quarter, host_id=host, host_is_superhost=status, host_listings_count=count
    )


def test_host_snapshot_conflicts_ignore_nulls(answer):
    conflicting_rows = [
        host_row(id, "a", status, count) for id, status, count in ("1t1", "2f9", "3?9")
    ]
    consistent_rows = [host_row("4", "b", "t", "1"), host_row("5", "b", None, None)]
    null_host_rows = [host_row("6", None, "t", "1"), host_row("7", None, "f", "2")]
    conflicts = answer(
        queries.host_snapshot_conflicts,
        [*conflicting_rows, *consistent_rows, *null_host_rows],
    )
    assert conflicts == [("a", "alba", Q1, 3, 2, 2, True, 1)]


def test_reconciliation_reports_null_transitions_missing_from_history(answer):
    untracked_change = [
        host_row("1", "a", None, "1"),
        host_row("1", "a", "t", None, Q2),
    ]
    tracked_change = [host_row("2", "b", "t", "1"), host_row("2", "b", "f", None, Q2)]
    mismatches = answer(
        queries.history_snapshot_reconciliation, [*untracked_change, *tracked_change]
    )
    assert mismatches == [("a", "alba", Q2, Q1, True, None, None, 1)]


def test_snapshots_are_sorted_by_quarter_then_row_count_descending(spark, odd_dir):
    snapshots = snapshots_by_size(spark, odd_dir).collect()
    sort_keys = [(row.quarter_label, -row.row_count) for row in snapshots]
    assert len(sort_keys) == 7 and sort_keys == sorted(sort_keys)


def test_completeness_is_skipped_when_column_is_missing(odd):
    report = profiling.column_completeness(
        odd.bronze_calendar.drop("price"), ["_source_quarter"], "price"
    )
    assert report.columns == ["_source_quarter", "non_null_price_rows", "total_rows"]
    assert report.isEmpty()


def test_room_types_are_sorted_by_frequency_descending(spark, odd_dir):
    room_types = queries.room_type_mapping_frequency(spark, odd_dir)
    counts = [row.row_count for row in room_types.collect()]
    assert counts == sorted(counts, reverse=True)


def test_preview_is_sorted_by_key(spark, odd_dir):
    preview = queries.silver_calendar_preview(spark, odd_dir).toArrow()
    assert (
        preview.to_pylist()
        == run_reference_sql(odd_dir, "silver_calendar_preview").to_pylist()
    )
