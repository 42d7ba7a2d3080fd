"""Test snapshot retention and incremental loads after old snapshots are retired."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quarterhouse.cli import main
from quarterhouse.jobs import clean, histories, star
from quarterhouse.jobs.load import load_warehouse
from quarterhouse.jobs.queries import gold_star_schema
from quarterhouse.jobs.retention import (
    UnmergedSnapshotsError,
    retire_snapshots,
    count_stored_rows,
)
from quarterhouse.jobs.update import get_update_metrics, update_warehouse
from quarterhouse.plans import tables
from quarterhouse.plans.layers import Layers
from quarterhouse.sources.local import create_local_df
from tests.compare import assert_stored_matches_sql, sorted_rows
from tests.made_up import (
    LATE_INGESTED_AT,
    write_landing_files,
    listing_row,
    calendar_row,
    make_dirty_extracts,
    write_extracts,
)

RETENTION_TABLES = (
    tables.SILVER_LISTINGS,
    tables.SILVER_CALENDAR,
    *tables.STAR_SCHEMA_SPECS,
)
RETENTION_EXEMPT_TABLES = (*tables.HISTORY_SPECS, tables.DIM_NEIGHBOURHOOD)
CALENDAR_TABLES = (tables.SILVER_CALENDAR, tables.FACT_CALENDAR_AVAILABILITY)


@pytest.fixture
def quarters(tmp_path_factory):
    """Return a factory that writes the dirty extracts for an inclusive quarter range to a new directory."""

    def write_quarter_range(start: str, end: str) -> str:
        *quarterly_extracts, lookup = make_dirty_extracts(seed=7)
        filtered = (
            [row for row in rows if start <= row["_source_quarter"] <= end]
            for rows in quarterly_extracts
        )
        return write_extracts(tmp_path_factory.mktemp("quarters"), *filtered, lookup)

    return write_quarter_range


def store(warehouse, data_dir: str) -> None:
    gold_star_schema(warehouse.spark, data_dir, warehouse.path)
    histories.load_histories(warehouse)


def test_retention_drops_old_snapshots_and_preserves_histories(
    odd, odd_dir, quarters, warehouse, stop_writes
):
    def list_files(specs) -> set[str]:
        return {file for spec in specs for file in warehouse.read(spec).inputFiles()}

    store(warehouse, quarters("2025-Q1", "2025-Q3"))
    exempt_files = list_files(RETENTION_EXEMPT_TABLES)
    calendar_files = list_files(CALENDAR_TABLES)

    with stop_writes(warehouse.table(tables.DIM_DATE)):
        retire_snapshots(warehouse, "2025-Q3")
    retire_snapshots(warehouse, "2025-Q3")

    assert_stored_matches_sql(
        warehouse, quarters("2025-Q3", "2025-Q3"), *RETENTION_TABLES
    )
    assert list_files(RETENTION_EXEMPT_TABLES) == exempt_files
    assert list_files(CALENDAR_TABLES) == {
        file for file in calendar_files if "2025-Q3" in file
    }
    paths_before = sorted(Path(warehouse.path).rglob("*"))
    retire_snapshots(warehouse, "2025-Q3")
    assert sorted(Path(warehouse.path).rglob("*")) == paths_before

    # The batch has the new quarter plus redelivered rows from both retained and retired snapshots.
    batch_filter = (col("_source_quarter") == "2026-Q1") | (
        col("_ingested_at") == LATE_INGESTED_AT
    )
    star.take_in(
        warehouse,
        odd.bronze_listings.where(batch_filter),
        odd.bronze_calendar.where(batch_filter),
    )

    assert_stored_matches_sql(
        warehouse, quarters("2025-Q3", "2026-Q1"), *RETENTION_TABLES
    )
    assert_stored_matches_sql(warehouse, odd_dir, *tables.HISTORY_SPECS)


def test_snapshots_cannot_be_retired_until_merged_into_histories(
    spark, tmp_path, warehouse
):
    data_dir = write_extracts(
        tmp_path, [listing_row("1")], [calendar_row("1", "2025-03-01")]
    )
    gold_star_schema(spark, data_dir, warehouse.path)
    with pytest.raises(UnmergedSnapshotsError, match="2025-Q1"):
        retire_snapshots(warehouse, "2030-Q1")
    with pytest.raises(ValueError, match="no quarter"):
        retire_snapshots(warehouse, "Q3-2025")

    histories.load_histories(warehouse)
    retire_snapshots(warehouse, "2030-Q1")
    assert sorted_rows(count_stored_rows(warehouse)) == [
        ("dim_host", "alba", "2025-Q1", 1, 1),
        ("dim_listing", "alba", "2025-Q1", 1, 1),
    ]

    clean.build_silver_listings(warehouse, Layers(spark, data_dir).bronze_listings)
    assert warehouse.oldest_quarter() == ""


def test_update_ignores_retired_files_and_logs_quality_metrics(
    spark, tmp_path, warehouse, capsys
):
    def run_job(job, *extracts) -> None:
        snapshots = write_landing_files(tmp_path / "landing", *extracts)
        manifest = create_local_df(
            spark, snapshots, "city string, quarter_label string"
        )
        job(str(tmp_path / "landing"), manifest, warehouse.path)

    run_job(
        load_warehouse,
        [listing_row("1", bedrooms="1")],
        [calendar_row("1", "2025-03-01")],
    )
    main(["retire", warehouse.path, "2025-Q2"])
    assert "silver" not in capsys.readouterr().out
    listings = [
        listing_row("1", bedrooms="7"),
        *[listing_row("1", "2025-Q2", bedrooms="2")] * 2,
    ]
    run_job(
        update_warehouse,
        listings,
        [calendar_row("1", "2025-03-01"), calendar_row("1", "n/a", "2025-Q2")],
    )

    versions = warehouse.read(tables.DIM_LISTING).select(
        "bedrooms", "effective_end_quarter"
    )
    assert sorted_rows(versions) == [(1, "2025-Q2"), (2, None)]
    assert sorted_rows(
        warehouse.read(tables.SILVER_CALENDAR).select("quarter_label")
    ) == [("2025-Q2",)]
    assert [
        row[:-1]
        for row in sorted_rows(get_update_metrics(warehouse).where("metric_value > 0"))
    ] == [
        (2, "dim_listing", "2025-Q2", "changed_entities", 1, 1),
        (2, "dim_listing", "2025-Q2", "inserted_rows", 1, 1),
        (2, "silver_calendar", None, "null_date_rows", 1, 1),
        (2, "silver_listings", None, "null_price_rows", 2, 2),
        (2, "silver_listings", None, "rows_removed", 1, 2),
    ]
