"""Tests for landing validation with unexpected and corrupt files. All files are synthetic."""

import os
import random

import pytest

from quarterhouse.sources import files, landing
from quarterhouse.sources.folder import Folder
from quarterhouse.sources.landing import CALENDAR, LISTINGS, NEIGHBOURHOODS
from quarterhouse.sources.local import create_local_df
from tests.compare import assert_tables_equal, sorted_rows
from tests.made_up import (
    truncate_file,
    write_landing_file,
    write_landing_files,
    listing_row,
)

CHECKS = [landing.check_manifest, landing.header_drift, landing.check_contents]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing [a,b] 1+1 50%"


@pytest.fixture
def manifest(spark):
    return lambda *snapshots: create_local_df(
        spark, snapshots, "city string, quarter_label string"
    )


@pytest.mark.parametrize("check", CHECKS)
def test_files_outside_manifest_are_not_listed_or_opened(folder, manifest, check):
    manifest_df = manifest(*write_landing_files(folder, [listing_row("1")]))
    expected_file = write_landing_file(
        folder, CALENDAR, "listing_id,note\n1,x\n", "alba", "2025-Q1"
    )
    baseline = check(manifest_df, str(folder)).toArrow()

    for location in [("bora", "2025-Q1"), ("alba", "2030-Q1")]:
        (folder / write_landing_file(folder, CALENDAR, "x", *location)).write_bytes(
            b"not gzip at all"
        )
    # Hadoop cannot list a directory with a colon in a file name or finish traversing a symlink loop.
    for location in (folder, folder / "calendar", (folder / expected_file).parent):
        (location / "a:b").write_text("stray")
        (location / "loop").symlink_to(folder)

    assert_tables_equal(check(manifest_df, str(folder)), baseline)


def test_file_sizes_come_from_scan_with_status_fallback_for_empty_or_missing(
    folder, manifest, monkeypatch
):
    cities = ["são brás", "a,b", "{x}", "st*r", "[1]", "back\\slash", "50%25", "why?"]
    snapshots = write_landing_files(
        folder, [listing_row("1", _source_city=city) for city in cities]
    )
    empty_path = write_landing_file(folder, CALENDAR, "", *snapshots[0])
    status_calls, original_status = [], Folder.status
    monkeypatch.setattr(
        Folder,
        "status",
        lambda *args: status_calls.append(args[1]) or original_status(*args),
    )

    file_stats = landing.stat_expected_files(
        manifest(*snapshots, ("s*", "2025-Q1")), str(folder)
    ).collect()

    missing_paths = [file.file_path for file in file_stats if file.city == "s*"]
    assert (
        sorted(status_calls) == sorted([empty_path, *missing_paths])
        and len(file_stats) == 27
    )
    for file in file_stats:
        if file.file_path in missing_paths:
            assert (file.size_bytes, file.modified_at) == (None, None)
        else:
            stat = (folder / file.file_path).stat()
            assert (file.size_bytes, file.modified_at) == (
                stat.st_size,
                stat.st_mtime_ns // 10**6,
            )


def test_invalid_manifest_rows_and_directory_at_file_path_are_reported_missing(
    folder, manifest
):
    write_landing_files(folder, [listing_row("1")])
    dir_at_file_path = folder / "listings/city=alba/quarter=2025-Q2/listings.csv.gz"
    dir_at_file_path.mkdir(parents=True)
    (dir_at_file_path / "part-0").write_text("id\n1\n")
    manifest_df = manifest(
        ("alba", "2025-Q2"), (None, None), ("a:b", "2025-Q1"), ("", "")
    )
    found_df = landing.check_manifest(manifest_df, str(folder)).where(
        "status != 'MISSING'"
    )
    assert sorted_rows(found_df.select("dataset", "city")) == [
        ("neighbourhoods", "alba")
    ]
    assert all(check(manifest(), str(folder)).isEmpty() for check in CHECKS)


@pytest.mark.parametrize("check", CHECKS)
def test_batched_check_matches_unbatched_result(folder, manifest, monkeypatch, check):
    snapshots = write_landing_files(
        folder, [listing_row("1", f"2025-Q{number}") for number in (1, 2, 3)]
    )
    write_landing_file(folder, CALENDAR, "date,note\n", *snapshots[0])
    write_landing_file(folder, LISTINGS, "", *snapshots[1])
    manifest_df = manifest(*snapshots, ("bora", "2025-Q1"))
    unbatched_result = check(manifest_df, str(folder)).toArrow()
    monkeypatch.setattr(files, "WAVE_FILES", 4)
    monkeypatch.setattr(files, "FILES_PER_CORE", 0)
    assert_tables_equal(check(manifest_df, str(folder)), unbatched_result)


def test_header_check_does_not_raise_on_malformed_files(folder, manifest):
    header = ",".join(CALENDAR.expected_columns)
    rng = random.Random(0)
    records = "".join(f"{rng.random()}\n" for _ in range(200_000))
    text_by_city = {
        "cut late": f"{header},late\n{records}",
        "cut early": f"{header}\n",
        "junk": header,
        "blank": " \n\n",
        "spaced": f"\n\n{header},spaced",
        "twice": f"{header},date,date",
    }
    paths = {
        city: write_landing_file(folder, CALENDAR, text, city, "2025-Q1")
        for city, text in text_by_city.items()
    }
    truncate_file(folder / paths["cut late"])
    truncate_file(folder / paths["cut early"])
    (folder / paths["junk"]).write_bytes(b"<html>503</html>")

    drift_df = landing.header_drift(
        manifest(*((city, "2025-Q1") for city in text_by_city)), str(folder)
    )

    assert sorted_rows(
        drift_df.where("drift != 'MISSING'").select("city", "drift", "column_name")
    ) == [
        ("blank", "UNREADABLE", None),
        ("cut early", "UNREADABLE", None),
        ("cut late", "EXTRA", "late"),
        ("junk", "UNREADABLE", None),
        ("spaced", "EXTRA", "spaced"),
        ("twice", "REPEATED", "date"),
    ]
    missing_counts = drift_df.where("drift = 'MISSING'").groupBy("city").count()
    assert sorted_rows(missing_counts) == [("blank", 6), ("cut early", 6), ("junk", 6)]


def test_header_read_does_not_scan_entire_file(spark, tmp_path):
    """The file is mostly sparse, so a full scan would hit a line too long for any reader."""
    (tmp_path / "huge.csv").write_text("id\n" + f"{'1' * 100}\n" * 300_000)
    os.truncate(tmp_path / "huge.csv", 1 << 32)
    first_lines = files.read_first_lines(
        spark, str(tmp_path), ["huge.csv", "gone since.csv"]
    )
    assert sorted_rows(first_lines) == [("id", "huge.csv")]


def test_content_check_detects_each_type_of_gzip_corruption(folder, manifest):
    snapshots = write_landing_files(
        folder, [listing_row("1", f"{year}-Q1") for year in range(2020, 2030)]
    )
    calendar_files = (
        write_landing_file(folder, CALENDAR, "a\n1\n", *snapshot)
        for snapshot in snapshots[:4]
    )
    truncated, not_gzip, bad_checksum, short_trailer = (
        folder / file for file in calendar_files
    )
    original_bytes = truncate_file(truncated)
    not_gzip.write_bytes(b"<html>503</html>")
    bad_checksum.write_bytes(
        original_bytes[:-6] + bytes([original_bytes[-6] ^ 1]) + original_bytes[-5:]
    )
    short_trailer.write_bytes(original_bytes[:-1])

    results = landing.check_contents(manifest(*snapshots), str(folder)).collect()

    errors = {
        folder / file.file_path: file.error
        for file in results
        if file.status == "DAMAGED"
    }
    assert (
        errors.keys() == {truncated, not_gzip, bad_checksum, short_trailer}
        and len(results) == 21
    )
    assert "end of input" in errors[truncated] and "not a gzip" in errors[not_gzip]


def test_header_changes_are_relative_to_previous_readable_file(folder, manifest):
    headers = {
        "2025-Q1": "a,b,c,d",
        "2025-Q2": " ",
        "2025-Q3": "x,a,c,d",
        "2026-Q1": "x,d,c,a",
    }
    for quarter, header in headers.items():
        write_landing_file(folder, LISTINGS, header, "alba", quarter)
    write_landing_file(folder, LISTINGS, "z", "bora", "2025-Q3")
    write_landing_file(folder, NEIGHBOURHOODS, "z", "alba")
    manifest_df = manifest(
        ("bora", "2025-Q3"), *(("alba", quarter) for quarter in headers)
    )
    assert [
        row[3:] for row in sorted_rows(landing.header_changes(manifest_df, str(folder)))
    ] == [
        ("2025-Q3", "2025-Q1", "b", "DROPPED"),
        ("2025-Q3", "2025-Q1", "x", "ADDED"),
        ("2026-Q1", "2025-Q3", "a", "MOVED"),
        ("2026-Q1", "2025-Q3", "d", "MOVED"),
    ]
