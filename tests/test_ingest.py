"""Tests for landing validation and bronze ingestion. The malformed records are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterhouse.jobs.ingest import add_files, ingest, store_malformed_records
from quarterhouse.plans import tables
from quarterhouse.quality.ingests import audited_files, bronze_snapshot_stats
from quarterhouse.sources import landing
from quarterhouse.sources.folder import Folder
from quarterhouse.sources.landing import CALENDAR, LISTINGS, NEIGHBOURHOODS, Delivery
from quarterhouse.sources.local import create_local_df
from tests.compare import sorted_rows
from tests.made_up import (
    write_landing_file,
    write_landing_files,
    listing_row,
    calendar_row,
)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing 1+1 50%"


@pytest.fixture
def manifest(spark):
    return lambda *snapshots: create_local_df(
        spark, snapshots, "city string, quarter_label string"
    )


@pytest.fixture
def delivery(folder, manifest):
    return lambda *snapshots: Delivery.expected(manifest(*snapshots), str(folder))


@pytest.fixture
def scan(spark, folder):
    """Return a function that writes each CSV string as one quarter and scans the dataset."""

    def write_and_scan(dataset, *texts: str):
        for quarter_number, text in enumerate(texts, 1):
            write_landing_file(folder, dataset, text, "007", f"2025-Q{quarter_number}")
        return landing.scan_dataset(spark, str(folder), dataset)

    return write_and_scan


@pytest.fixture
def half_landed(folder, manifest):
    """Return a manifest for two cities: one complete, one with an empty and a missing file."""
    write_landing_files(folder, [listing_row("1"), listing_row("1", "2030-Q1")])
    write_landing_file(folder, NEIGHBOURHOODS, "neighbourhood\n", "bora")
    write_landing_file(folder, LISTINGS, "", "bora", "2025-Q1")
    return manifest(("alba", "2025-Q1"), ("alba", "2025-Q1"), ("bora", "2025-Q1"))


def test_manifest_check_reports_each_expected_file_once(folder, half_landed):
    files = (
        landing.check_manifest(half_landed, str(folder))
        .orderBy("city", "dataset")
        .collect()
    )
    assert [
        (file.quarter_label, file.status, file.city_complete) for file in files
    ] == [
        ("2025-Q1", "FOUND", True),
        ("2025-Q1", "FOUND", True),
        (None, "FOUND", True),
        ("2025-Q1", "MISSING", False),
        ("2025-Q1", "EMPTY", False),
        (None, "FOUND", False),
    ]
    for file in files:
        path = folder / file.file_path
        assert file.size_bytes == (path.stat().st_size if path.exists() else None)


def test_incomplete_city_can_be_filtered_out(folder, half_landed):
    assert set(
        sorted_rows(landing.filter_complete_cities(half_landed, str(folder)))
    ) == {("alba", "2025-Q1")}
    readiness_df = landing.city_readiness(half_landed, str(folder))
    assert sorted_rows(readiness_df) == [
        ("alba", 3, 0, 0, True),
        ("bora", 1, 1, 1, False),
    ]


def test_ingest_reports_all_missing_and_empty_files_before_writing(
    folder, half_landed, warehouse
):
    with pytest.raises(landing.IncompleteLandingError) as exc_info:
        ingest(warehouse, Delivery.expected(half_landed, str(folder)))
    assert str(exc_info.value).splitlines()[1:] == [
        "  MISSING: calendar/city=bora/quarter=2025-Q1/calendar.csv.gz",
        "  EMPTY: listings/city=bora/quarter=2025-Q1/listings.csv.gz",
    ]
    assert not Path(warehouse.path).exists()


def test_header_check_matches_exact_names_in_any_order(folder, manifest):
    write_landing_file(
        folder,
        CALENDAR,
        ",".join(reversed(CALENDAR.expected_columns)),
        "alba",
        "2025-Q1",
    )
    write_landing_file(
        folder,
        CALENDAR,
        '"date",Listing_id, price,available,minimum_nights',
        "alba",
        "2025-Q2",
    )
    manifest_df = manifest(("alba", "2025-Q1"), ("alba", "2025-Q2"))
    missing_df = landing.check_headers(manifest_df, str(folder)).select(
        "quarter_label", "missing_column"
    )
    assert sorted_rows(missing_df) == [
        ("2025-Q2", n) for n in ("adjusted_price", "listing_id", "price")
    ]
    extra_df = landing.header_drift(manifest_df, str(folder)).where("drift = 'EXTRA'")
    assert sorted_rows(extra_df.select("column_name")) == [(" price",), ("Listing_id",)]


def test_listing_fields_preserve_line_breaks_quotes_and_backslashes(scan):
    long_name = "x" * 30_000
    text = 'id,name,price\n1,"A ""nook"",\nup top","$1,250"\n2,"ends in \\", 85 \n'
    text += f"3,{long_name},a\\b\n"
    assert sorted_rows(scan(LISTINGS, text).select("id", "name", "price")) == [
        ("1", 'A "nook",\nup top', "$1,250"),
        ("2", "ends in \\", " 85 "),
        ("3", long_name, "a\\b"),
    ]


@pytest.mark.parametrize(
    "dataset", [LISTINGS, CALENDAR], ids=lambda dataset: dataset.name
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ragged_records_are_padded_or_truncated_and_blank_lines_skipped(
    scan, dataset, line_end
):
    lines = [
        "\ufeffprice,note",
        "#1,a",
        "2",
        "",
        '3,""',
        "4,",
        "5,b,surplus",
        "5,b",
        "",
    ]
    df = scan(dataset, line_end.join(lines)).select("price", "note")
    null_note_rows = [("2", None), ("3", None), ("4", None)]
    assert sorted_rows(df) == [("#1", "a"), *null_note_rows, ("5", "b"), ("5", "b")]


def test_calendar_fields_preserve_quoted_commas_and_spaces(scan):
    header = 'listing_id,"price",date'
    text = f'\ufeff{header}\n 1 ,"$1,250.00",""\n#2,a\\b,é\n{header}\n,,\n'
    assert sorted_rows(scan(CALENDAR, text).select("listing_id", "price", "date")) == [
        (" 1 ", "$1,250.00", None),
        ("#2", "a\\b", "é"),
        ("listing_id", "price", "date"),
        (None, None, None),
    ]


def test_each_file_is_parsed_with_its_own_header(scan, caplog):
    df = scan(
        CALENDAR,
        "listing_id,date,available,price,adjusted_price,minimum_nights\n1,d,t,$9,,2\n",
        "minimum_nights,available,date,listing_id\n3,f,d,2\n",
        "listing_id,date,available,price,adjusted_price,minimum_nights\n",
    )
    actual_df = df.select(
        "listing_id", "price", "minimum_nights", *tables.SOURCE_SNAPSHOT_KEY
    )
    assert sorted_rows(actual_df) == [
        ("1", "$9", "2", "007", "2025-Q1"),
        ("2", None, "3", "007", "2025-Q2"),
    ]
    assert caplog.messages == [
        "calendar/city=007/quarter=2025-Q2/calendar.csv.gz lacks the expected columns "
        "price, adjusted_price"
    ]


def test_conflicting_and_special_column_names_are_disambiguated(scan):
    df = scan(
        LISTINGS, "id,Price,city,_source_city,a.b,,id\n1,2,3,4,5,6,7\n", "a.b\n8\n"
    )
    simple_row, conflicting_row = (row.asDict() for row in df.sort("id").collect())
    assert simple_row["a.b"] == "8"
    values = [
        conflicting_row[name] for name in ("id", "price", "city", "_source_city", "a.b")
    ]
    assert values == ["1", None, "3", "007", "5"]
    assert set("1234567") <= set(conflicting_row.values())


def test_reingest_appends_to_audit_without_duplicating_bronze(
    folder, delivery, warehouse
):
    listings = [
        listing_row("1", price="$5"),
        listing_row("1"),
        listing_row(None, "2025-Q2"),
    ]
    neighbourhoods = [{"neighbourhood": "Old Town", "_source_city": "alba"}]
    snapshots = write_landing_files(
        folder, listings, [calendar_row("1", "2025-03-01")], neighbourhoods
    )
    ingest(warehouse, delivery(*snapshots))
    ingest(warehouse, delivery(*snapshots))

    assert [row[1:] for row in sorted_rows(audited_files(warehouse))] == [
        ("calendar", "SUCCESS", 2, 1),
        ("calendar", "SUCCESS", 2, 0),
        ("listings", "SUCCESS", 2, 2),
        ("listings", "SUCCESS", 2, 1),
        ("neighbourhoods", "SUCCESS", 2, 1),
    ]
    assert sorted_rows(bronze_snapshot_stats(warehouse)) == [
        ("calendar", "alba", "2025-Q1", 1, 1, 0),
        ("listings", "alba", "2025-Q1", 2, 1, 1),
        ("listings", "alba", "2025-Q2", 1, 0, 0),
    ]
    [(ingested_at,)] = sorted_rows(
        warehouse.read(tables.BRONZE_LISTINGS).select("_ingested_at").distinct()
    )
    assert abs(
        datetime.fromisoformat(f"{ingested_at}Z") - datetime.now(UTC)
    ) < timedelta(minutes=10)


@pytest.mark.parametrize("padding", [0, 120_000], ids=["small", "over a megabyte"])
def test_special_characters_parse_consistently_across_file_sizes(scan, padding):
    rng = random.Random(0)
    filler = "".join(f"filler,{rng.getrandbits(96):x},t,1\n" for _ in range(padding))
    text = (
        f"listing_id,date,available,minimum_nights\n8,a\uffffb,t,1\n\x009,x,t\n{filler}"
    )
    df = scan(CALENDAR, text).where("NOT listing_id <=> 'filler'")
    assert sorted_rows(
        df.select("listing_id", "date", "available", "minimum_nights")
    ) == [
        ("\x009", "x", "t", None),
        ("8", "a\uffffb", "t", "1"),
    ]


def test_large_bronze_file_has_multiple_row_groups(folder, delivery, warehouse):
    snapshots = write_landing_files(folder, [listing_row("1")])
    write_landing_file(
        folder, CALENDAR, "listing_id\n" + "1\n" * 600_000, *snapshots[0]
    )
    ingest(warehouse, delivery(*snapshots))
    [file] = Path(warehouse.table(tables.BRONZE_CALENDAR).path).rglob("*.parquet")
    metadata = pq.read_metadata(file)
    assert metadata.num_rows == 600_000 and metadata.num_row_groups > 1


def test_landing_checks_list_and_read_files_only_through_spark(
    folder, half_landed, monkeypatch
):
    for method in ("glob", "read_line"):
        monkeypatch.delattr(Folder, method)
    assert landing.check_manifest(half_landed, str(folder)).count() == 6
    assert landing.check_headers(half_landed, str(folder)).isEmpty()


def test_nonexistent_landing_directory_reports_all_files_missing(folder, manifest):
    manifest_df = manifest(("alba", "2025-Q1"))
    assert sorted_rows(landing.city_readiness(manifest_df, str(folder))) == [
        ("alba", 0, 0, 3, False)
    ]
    assert landing.check_headers(manifest_df, str(folder)).isEmpty()


def test_malformed_records_are_stored_verbatim(folder, delivery, warehouse):
    [snapshot] = write_landing_files(folder, [listing_row("1")])
    listings = [
        "id,name,price",
        '1,"a,\nb",',
        '2," ""q""\n"',
        "",
        '2," ""q""\n"',
        "3,é,,",
    ]
    write_landing_file(folder, LISTINGS, "\n".join(listings), *snapshot)
    write_landing_file(
        folder, CALENDAR, 'listing_id,price\n1,"$1,2"\n\n 2 \n,\n,,\n', *snapshot
    )
    malformed_df = store_malformed_records(warehouse, delivery(snapshot))
    assert sorted_rows(malformed_df.drop("file_path")) == [
        ("calendar", "TOO_FEW_FIELDS", 2, 1, " 2 "),
        ("calendar", "TOO_MANY_FIELDS", 2, 3, ",,"),
        *[("listings", "TOO_FEW_FIELDS", 3, 2, '2," ""q""\n"')] * 2,
        ("listings", "TOO_MANY_FIELDS", 3, 4, "3,é,,"),
    ]
    assert all(
        (folder / file).exists()
        for (file,) in sorted_rows(malformed_df.select("file_path"))
    )


def test_malformed_records_stay_intact_across_parser_buffer_boundaries(
    folder, delivery, warehouse
):
    [snapshot] = write_landing_files(folder, [listing_row("1")])
    records = [f'{id},"é,\n{"x" * (id * id % 997)}",,' for id in range(6_000)]
    records.append(f'last,"{"y" * 3_000_000}"')
    write_landing_file(
        folder, LISTINGS, "\n".join(["id,name,price", *records, ""]), *snapshot
    )
    malformed_df = store_malformed_records(warehouse, delivery(snapshot))
    assert {text for (text,) in sorted_rows(malformed_df.select("record_text"))} ^ set(
        records
    ) == set()


def test_retries_with_same_load_id_are_audited_once(folder, delivery, warehouse):
    snapshots = write_landing_files(folder, [listing_row("1")])
    ingest(warehouse, delivery(*snapshots), load_id="first")
    ingest(warehouse, delivery(*snapshots), load_id="first")
    audit_df = warehouse.read(tables.BRONZE_AUDIT).select("file_path", "size_bytes")
    files = sorted(folder.rglob("*.csv*"))
    assert sorted_rows(audit_df) == [
        (str(f.relative_to(folder)), str(f.stat().st_size)) for f in files
    ]


def test_add_files_evolves_bronze_schema_without_duplicating_rows(
    folder, delivery, warehouse
):
    first, second = write_landing_files(
        folder, [listing_row("1"), listing_row("2", "2025-Q2")]
    )
    write_landing_file(folder, LISTINGS, "id,licence\n1,a\n", *first)
    write_landing_file(folder, LISTINGS, "Licence,id,_ingested_at\nb,2,c\n", *second)
    for snapshot in (first, second, second, first):
        add_files(warehouse, delivery(snapshot))
    bronze_df = warehouse.read(tables.BRONZE_LISTINGS)
    extra_columns = [
        name for name in bronze_df.columns if name not in tables.BRONZE_LISTINGS.columns
    ]
    assert [name[:7] for name in extra_columns] == ["licence", "Licence", "_ingest"]
    assert sorted_rows(bronze_df.select("id", *extra_columns)) == [
        ("1", "a", None, None),
        ("2", None, "b", "c"),
    ]
