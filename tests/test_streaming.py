"""Verify that streaming output matches batch output after each new input file and restart."""

import itertools
import os
from pathlib import Path

import pytest

from quarterhouse.cli import main
from quarterhouse.jobs import clean, histories, star
from quarterhouse.plans import tables
from quarterhouse.plans.layers import Layers
from quarterhouse.sources.landing import CALENDAR, LISTINGS
from quarterhouse.sources.local import create_local_df
from quarterhouse.streaming.batches import read_bronze_stream
from quarterhouse.streaming.feeds import STREAM_SPECS, WAREHOUSE_STREAM_SPEC
from quarterhouse.streaming.landing import start_bronze
from quarterhouse.streaming.monitoring import start_ingest_quality
from quarterhouse.streaming.occupancy import (
    start_occupancy_by_city,
    start_occupancy_by_neighbourhood,
)
from quarterhouse.streaming.tables import (
    start_dim_host,
    start_listing_current,
    start_silver_calendar,
    start_silver_listings,
)
from tests.compare import (
    assert_tables_equal,
    assert_stored_matches_sql,
    run_reference_sql,
    sorted_rows,
)
from tests.made_up import (
    LATE_INGESTED_AT,
    write_landing_file,
    listing_row,
    calendar_row,
    make_dirty_extracts,
    write_bronze,
    write_extracts,
)

ODD_LISTINGS, ODD_CALENDAR, ODD_LOOKUP = make_dirty_extracts(seed=7)
DIRTY_ROWS = {LISTINGS: ODD_LISTINGS, CALENDAR: ODD_CALENDAR}
STATEMENTS = {
    tables.SILVER_LISTINGS: "silver_listings",
    tables.SILVER_CALENDAR: "silver_calendar",
    tables.LIVE_OCCUPANCY_BY_CITY: "occupancy_rate_by_city",
    tables.DIM_HOST: "dim_host",
    tables.DIM_LISTING_CURRENT: "dim_listing_current",
    tables.LIVE_OCCUPANCY_BY_NEIGHBOURHOOD: "occupancy_rate_by_neighbourhood",
}


class StreamSourceFixture:
    """Manage bronze streaming source directories and track all rows written to them."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.received = {LISTINGS: [], CALENDAR: []}
        self.numbers = itertools.count()
        for dataset in self.received:
            (folder / dataset.name).mkdir(parents=True)

    def deliver(self, dataset, rows) -> None:
        staging_path = self.folder / "draft"
        write_bronze(staging_path, dataset, rows)
        staging_path.rename(
            self.folder / dataset.name / f"{next(self.numbers)}.parquet"
        )
        self.received[dataset] += rows

    def stream(self, dataset):
        return read_bronze_stream(self.spark, str(self.folder / dataset.name), dataset)

    def extracts(self) -> str:
        return write_extracts(self.folder, *self.received.values(), ODD_LOOKUP)

    def expected(self, name: str):
        return run_reference_sql(self.extracts(), name)


@pytest.fixture
def feed(spark, tmp_path) -> StreamSourceFixture:
    return StreamSourceFixture(spark, tmp_path / "feed")


@pytest.fixture
def loaded(spark, feed, warehouse):
    """Batch-load a warehouse, then queue oldest-quarter corrections and a new snapshot."""

    def is_pending(row: dict) -> bool:
        is_correction = (row["_source_quarter"], row["_ingested_at"]) == (
            "2025-Q1",
            LATE_INGESTED_AT,
        )
        return is_correction or row["_source_city"] == "007"

    for dataset, rows in DIRTY_ROWS.items():
        feed.received[dataset] += itertools.filterfalse(is_pending, rows)
    layers = Layers(spark, feed.extracts())
    warehouse.store(tables.BRONZE_CALENDAR, layers.bronze_calendar)
    clean.build_silver(warehouse, layers.bronze_listings, layers.bronze_calendar)
    star.build_star(warehouse, layers.bronze_neighbourhoods)
    histories.load_histories(warehouse)
    for dataset, rows in DIRTY_ROWS.items():
        feed.deliver(dataset, list(filter(is_pending, rows)))
    return warehouse


@pytest.mark.parametrize(
    ("start", "dataset", "spec", "name"),
    [
        (start_silver_listings, LISTINGS, tables.SILVER_LISTINGS, "silver_listings"),
        (start_silver_calendar, CALENDAR, tables.SILVER_CALENDAR, "silver_calendar"),
        (
            start_occupancy_by_city,
            CALENDAR,
            tables.LIVE_OCCUPANCY_BY_CITY,
            "occupancy_rate_by_city",
        ),
        (
            start_listing_current,
            LISTINGS,
            tables.DIM_LISTING_CURRENT,
            "dim_listing_current",
        ),
        (start_dim_host, LISTINGS, tables.DIM_HOST, "dim_host"),
    ],
)
def test_handles_out_of_order_duplicate_and_interrupted_batches(
    feed, warehouse, stop_writes, start, dataset, spec, name
):
    def run_stream() -> None:
        start(feed.stream(dataset), warehouse).awaitTermination()

    first_batch = DIRTY_ROWS[dataset][0::2]
    second_batch = DIRTY_ROWS[dataset][1::2]
    for rows in (first_batch, second_batch, first_batch):
        feed.deliver(dataset, rows)
        if rows is second_batch:
            with stop_writes(warehouse.table(spec)):
                run_stream()
        run_stream()
        assert_tables_equal(warehouse.read(spec), feed.expected(name))


def test_concurrent_streams_share_one_warehouse(feed, odd, warehouse):
    for dataset, rows in DIRTY_ROWS.items():
        feed.deliver(dataset, rows)
    warehouse.store(tables.DIM_NEIGHBOURHOOD, odd.dim_neighbourhood)
    for query in [
        stream_spec.start(str(feed.folder), warehouse)
        for stream_spec in STREAM_SPECS.values()
    ]:
        query.awaitTermination()

    for spec, name in STATEMENTS.items():
        assert_tables_equal(warehouse.read(spec), feed.expected(name))


def test_each_stream_incrementally_updates_batch_loaded_warehouse(feed, loaded):
    # Run the silver streams last so other streams cannot read the new rows from silver.
    for stream_spec in reversed(STREAM_SPECS.values()):
        stream_spec.start(str(feed.folder), loaded).awaitTermination()
    for spec, name in STATEMENTS.items():
        assert_tables_equal(loaded.read(spec), feed.expected(name))
    windows = loaded.read(tables.LIVE_INGEST_QUALITY).collect()
    assert sum(window.total_rows for window in windows) == len(ODD_CALENDAR)
    assert ("007", "2025-Q2") in histories.get_merged_snapshots(
        loaded.table(tables.DIM_HOST)
    ).pairs


def test_warehouse_stream_updates_silver_star_and_history_tables(
    feed, loaded, stop_writes, capsys
):
    with stop_writes(loaded.table(tables.DIM_LISTING)):
        WAREHOUSE_STREAM_SPEC.start(str(feed.folder), loaded).awaitTermination()
    main(["follow", str(feed.folder), loaded.path])
    assert "|007 " in capsys.readouterr().out
    silver_specs = tables.SILVER_LISTINGS, tables.SILVER_CALENDAR
    assert_stored_matches_sql(
        loaded,
        feed.extracts(),
        *silver_specs,
        *tables.STAR_SCHEMA_SPECS,
        *tables.HISTORY_SPECS,
    )


def test_streams_preserve_dimensions_built_without_silver(feed, odd, warehouse):
    hosts_df = histories.rebuild_history(
        warehouse, histories.HOST_HISTORY, odd.host_listings
    )
    current_listings_df = warehouse.store(
        tables.DIM_LISTING_CURRENT, odd.dim_listing_current
    )
    feed.deliver(LISTINGS, [listing_row("1", "2020-Q1", _ingested_at=LATE_INGESTED_AT)])

    start_listing_current(feed.stream(LISTINGS), warehouse).awaitTermination()
    with pytest.raises(Exception, match="dim_host would lose the snapshots"):
        start_dim_host(feed.stream(LISTINGS), warehouse).awaitTermination()

    assert_tables_equal(warehouse.read(tables.DIM_HOST), hosts_df)
    assert_tables_equal(warehouse.read(tables.DIM_LISTING_CURRENT), current_listings_df)


def test_backlog_is_split_into_micro_batches(feed, warehouse):
    for listing_id in "12":
        feed.deliver(LISTINGS, [listing_row(listing_id)])
    query = STREAM_SPECS["silver_listings"].start(
        str(feed.folder), warehouse, batch_bytes=1
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1


def test_correction_removes_stale_host_version(feed, warehouse):
    corrected_row = listing_row("1", host_id="right", _ingested_at=LATE_INGESTED_AT)
    for row in (
        listing_row("1", host_id="wrong"),
        listing_row("2", _source_city="bora"),
        corrected_row,
    ):
        feed.deliver(LISTINGS, [row])
        start_dim_host(feed.stream(LISTINGS), warehouse).awaitTermination()
    hosts_df = warehouse.read(tables.DIM_HOST).select("city", "host_id")
    assert sorted_rows(hosts_df) == [("alba", "right"), ("bora", "h")]


def test_listing_changes_contain_only_latest_micro_batch(feed, warehouse):
    query = start_listing_current(feed.stream(LISTINGS), warehouse, "100 milliseconds")
    try:
        for listing_id in "12":
            feed.deliver(LISTINGS, [listing_row(listing_id)])
            query.processAllAvailable()
            changes_df = warehouse.read(tables.LIVE_LISTING_CHANGES)
            assert sorted_rows(changes_df.select("listing_id")) == [(listing_id,)]
    finally:
        query.stop()
    assert warehouse.read(tables.DIM_LISTING_CURRENT).count() == 2


def test_calendar_joins_listings_regardless_of_arrival_order(feed, odd, warehouse):
    batches = [
        (CALENDAR, ODD_CALENDAR[0::2]),
        (LISTINGS, ODD_LISTINGS[0::2]),
        (
            CALENDAR,
            [row for row in ODD_CALENDAR[1::2] if row["_source_city"] == "alba"],
        ),
        (LISTINGS, ODD_LISTINGS[1::2]),
    ]
    for dataset, rows in batches:
        feed.deliver(dataset, rows)
        start_occupancy_by_neighbourhood(
            feed.stream(LISTINGS),
            feed.stream(CALENDAR),
            odd.dim_neighbourhood,
            warehouse,
        ).awaitTermination()
        occupancy_df = warehouse.read(tables.LIVE_OCCUPANCY_BY_NEIGHBOURHOOD)
        assert_tables_equal(
            occupancy_df, feed.expected("occupancy_rate_by_neighbourhood")
        )


def test_quality_windows_use_utc_days_and_accept_late_data(feed, warehouse):
    def ingest_and_get_metrics(*rows) -> list:
        feed.deliver(CALENDAR, rows)
        start_ingest_quality(feed.stream(CALENDAR), warehouse).awaitTermination()
        windows = sorted_rows(warehouse.read(tables.LIVE_INGEST_QUALITY).drop("city"))
        return [(str(day), *metrics) for day, *metrics in windows]

    inverted_nights_row = calendar_row(
        "1", "2025-03-01", "2025-Q2", minimum_nights="5", maximum_nights="2"
    )
    assert ingest_and_get_metrics(
        inverted_nights_row | {"_ingested_at": "2025-01-05T23:59:59.999999"},
        calendar_row("1", "n/a", _ingested_at="2025-01-06T00:00:00.000000"),
        calendar_row("1", "2025-03-01", _ingested_at=LATE_INGESTED_AT),
        calendar_row("1", "2025-03-01", _ingested_at="yesterday"),
    ) == [
        ("2025-01-05", 1, 1, 0, 0, "2025-Q2"),
        ("2025-01-06", 1, 0, 0, 1, "2025-Q1"),
        ("2025-09-05", 1, 0, 0, 0, "2025-Q1"),
    ]
    files_before = set(warehouse.read(tables.LIVE_INGEST_QUALITY).inputFiles())
    late_row = calendar_row("1", "2025-03-01", available="T")
    assert ingest_and_get_metrics(late_row, late_row)[0] == (
        "2025-01-05",
        3,
        1,
        2,
        0,
        "2025-Q1",
    )
    [rewritten_file] = files_before - set(
        warehouse.read(tables.LIVE_INGEST_QUALITY).inputFiles()
    )
    assert "2025-01-05" in rewritten_file


def test_files_in_manifest_are_ingested_exactly_once(
    spark, tmp_path, warehouse, stop_writes
):
    landing_dir = tmp_path / "landing"
    snapshots = [("são brás", "2025-Q1"), ("são brás", "2025-Q2")]
    manifest_df = create_local_df(spark, snapshots, "city string, quarter_label string")

    def run_stream() -> None:
        start_bronze(str(landing_dir), manifest_df, warehouse).awaitTermination()

    write_landing_file(landing_dir, LISTINGS, "id,price\n1,$5\n1,$5\n", *snapshots[1])
    write_landing_file(
        landing_dir, LISTINGS, "id,price\nnot in the manifest,$5\n", "bora", "2025-Q1"
    )
    run_stream()
    initial_timestamps = sorted_rows(
        warehouse.read(tables.BRONZE_LISTINGS).select("id", "_ingested_at")
    )

    backdated_file = write_landing_file(
        landing_dir, LISTINGS, "price,licence,id\n$6,x,2\n", *snapshots[0]
    )
    os.utime(landing_dir / backdated_file, (0, 86_400))
    calendar_file = write_landing_file(
        landing_dir, CALENDAR, "date,listing_id\n2025-03-01,2\n", *snapshots[0]
    )
    (landing_dir / f"{calendar_file}.tmp").write_text(
        "date,listing_id\n2025-03-01,leftover\n"
    )
    with stop_writes(warehouse.table(tables.BRONZE_CALENDAR)):
        run_stream()
    run_stream()
    run_stream()

    listings_df = warehouse.read(tables.BRONZE_LISTINGS)
    expected = [("1", "$5", None), ("1", "$5", None), ("2", "$6", "x")]
    assert sorted_rows(listings_df.select("id", "price", "licence")) == expected
    assert (
        sorted_rows(listings_df.select("id", "_ingested_at"))[:2] == initial_timestamps
    )
    assert sorted_rows(warehouse.read(tables.BRONZE_CALENDAR).select("listing_id")) == [
        ("2",)
    ]


def test_file_arriving_before_manifest_entry_is_ingested_exactly_once(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    snapshots = [("alba", "2025-Q1"), ("alba", "2025-Q2")]
    for listing_id, snapshot in enumerate(snapshots):
        write_landing_file(landing_dir, LISTINGS, f"id\n{listing_id}\n", *snapshot)

    def run_stream(*manifest_rows) -> list:
        manifest_df = create_local_df(
            spark, manifest_rows, "city string, quarter_label string"
        )
        start_bronze(str(landing_dir), manifest_df, warehouse).awaitTermination()
        return sorted_rows(
            warehouse.read(tables.BRONZE_LISTINGS).select("id", "_ingested_at")
        )

    [first_row] = run_stream(snapshots[0])
    all_rows = run_stream(*snapshots)
    assert all_rows[0] == first_row and [listing_id for listing_id, _ in all_rows] == [
        "0",
        "1",
    ]
    assert run_stream(*snapshots) == all_rows


def test_cli_runs_stream_and_watch_commands(feed, warehouse, tmp_path, capsys):
    feed.deliver(CALENDAR, [calendar_row("1", "n/a")])
    main(["stream", "ingest_quality", str(feed.folder), warehouse.path])
    assert "2025-01-05" in capsys.readouterr().out

    manifest_path = tmp_path / "manifest.csv"
    manifest_path.write_text("city,quarter_label\nalba,2025-Q1\n")
    write_landing_file(
        tmp_path / "landing", LISTINGS, "id,price\n1,$5\n", "alba", "2025-Q1"
    )
    main(["watch", str(tmp_path / "landing"), str(manifest_path), warehouse.path])
    assert "|listings|alba|2025-Q1" in capsys.readouterr().out
