"""Synthetic test rows and files, many of them deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterhouse.sources.landing import DATASETS, Dataset

FIRST_INGESTED_AT = "2025-01-05T10:00:00.000000"
LATE_INGESTED_AT = "2025-09-05T10:00:00.000000"
LINEAGE = {
    "_source_city": "alba",
    "_source_quarter": "2025-Q1",
    "_ingested_at": FIRST_INGESTED_AT,
}


def listing_row(id: str | None, quarter: str = "2025-Q1", **values: str | None) -> dict:
    return {**LINEAGE, "id": id, "host_id": "h", "_source_quarter": quarter, **values}


def calendar_row(
    listing_id: str | None, day: str, quarter: str = "2025-Q1", **values: str | None
) -> dict:
    row = {
        "listing_id": listing_id,
        "date": day,
        "available": "t",
        "_source_quarter": quarter,
    }
    return {**LINEAGE, **row, **values}


def write_bronze(path: Path, dataset: Dataset, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        (name, pa.string()) for name in dataset.columns + dataset.lineage_columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(folder: Path, listings=(), calendar=(), neighbourhoods=()) -> str:
    for dataset, rows in zip(DATASETS, (listings, calendar, neighbourhoods)):
        write_bronze(folder / f"raw_{dataset.name}.parquet", dataset, rows)
    return str(folder)


def write_landing_file(
    folder: Path, dataset: Dataset, text: str, *partition_values: str
) -> str:
    """Write a landing file for a city and, for most datasets, a quarter. Empty text writes a zero-byte file."""
    relative_path = dataset.pattern.replace("*", "{}").format(*partition_values)
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    content = (
        gzip.compress(text.encode())
        if text and relative_path.endswith(".gz")
        else text.encode()
    )
    (folder / relative_path).write_bytes(content)
    return relative_path


def truncate_file(path: Path) -> bytes:
    """Truncate a file by half to simulate an interrupted download, and return its original bytes."""
    original = path.read_bytes()
    path.write_bytes(original[: len(original) // 2])
    return original


def write_landing_files(
    folder: Path, listings=(), calendar=(), neighbourhoods=()
) -> list[tuple[str, str]]:
    """Write the rows as a complete set of landing files and return the (city, quarter) manifest rows."""
    snapshots = sorted(
        {(row["_source_city"], row["_source_quarter"]) for row in listings}
    )
    for dataset, rows in zip(DATASETS, (listings, calendar, neighbourhoods)):
        rows_by_partition = defaultdict(list)
        for row in rows:
            rows_by_partition[
                tuple(row[name] for name in dataset.path_columns.values())
            ].append(row)
        for partition_values in {
            snapshot[: len(dataset.path_columns)] for snapshot in snapshots
        }:
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, dataset.columns, "", "ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows_by_partition[partition_values])
            write_landing_file(folder, dataset, buffer.getvalue(), *partition_values)
    return snapshots


# Covers skipped quarters, different final quarters, and city names that are edge cases in paths.
DIRTY_SNAPSHOTS = {
    "alba": ["2025-Q1", "2025-Q2", "2025-Q3", "2026-Q1"],
    "são brás": ["2025-Q1", "2025-Q3"],
    "007": ["2025-Q2"],
}
DIRTY_INGESTION_TIMES = [
    FIRST_INGESTED_AT,
    "2025-01-05T23:59:59.999999",
    LATE_INGESTED_AT,
]
DIRTY_INTEGERS = [
    None,
    "",
    "2.0",
    "1.9",
    " 4 ",
    "+3",
    "-1",
    "0",
    "1e2",
    "16+",
    ".5",
    "3000000000",
]
DIRTY_FLAGS = [None, "", "T", "true", "1", "t "]
DIRTY_DATES = [
    None,
    "n/a",
    "2025-02-30",
    "31/12/2025",
    " 2025-3-2",
    "2025-03",
    "2025-03-04T10:00",
]
DIRTY_PRICES = [
    None,
    "$",
    "€85",
    "NaN",
    "1e999",
    "$0.00",
    "-$5.00",
    "$ 7.25",
    "$1,250.00",
    "2d",
]
DIRTY_NEIGHBOURHOODS = [None, "OLD TOWN", "Old Town ", "Cafe\u0301", "Nowhere"]
DIRTY_ROOM_TYPES = [
    None,
    "Boat",
    "boat",
    "PRIVATE room in hotel",
    "Shared, entire",
    "ENTİRE",
    "🏠",
]


def make_dirty_extracts(seed: int) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate listing, calendar and lookup rows with nulls, malformed values, duplicates and host changes."""
    rng = random.Random(seed)

    def sample(clean: Sequence, dirty: Sequence, dirty_rate: float = 0.2):
        return rng.choice(dirty if rng.random() < dirty_rate else clean)

    listings, calendar = [], []
    listing_ids = [None, "01", "1 ", *map(str, range(1, 34))]
    snapshots = [
        (city, quarter)
        for city, quarters in DIRTY_SNAPSHOTS.items()
        for quarter in quarters
    ]
    for city, quarter in snapshots:
        for index, listing_id in enumerate(listing_ids):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                listings.append(
                    listing_row(
                        listing_id,
                        quarter,
                        name=sample(
                            ["Loft"], [None, 'A "nook",\nup top', "back\\slash", "🏠"]
                        ),
                        host_id=sample(
                            [f"h{index // 2}"], [None, f"h{index // 2 + 1}"], 0.1
                        ),
                        host_since=sample(["2015-03-15", "2019-07-01"], DIRTY_DATES),
                        host_is_superhost=sample("tff", DIRTY_FLAGS, 0.3),
                        host_listings_count=sample("222223", DIRTY_INTEGERS, 0.3),
                        neighbourhood_cleansed=sample(
                            [f"Ward {index % 13}"], DIRTY_NEIGHBOURHOODS
                        ),
                        room_type=sample(
                            [["Entire home", "Private room"][index % 2]],
                            DIRTY_ROOM_TYPES,
                        ),
                        accommodates=sample([str(1 + index % 5)], DIRTY_INTEGERS),
                        bedrooms=sample([str(index % 3)], DIRTY_INTEGERS),
                        bathrooms_text=sample(
                            ["1 bath", "1.5 baths"], [None, "Half-bath"]
                        ),
                        price=sample(
                            [f"${50 + index + step}.25" for step in range(4)],
                            DIRTY_PRICES,
                        ),
                        number_of_reviews=sample("0123456789", DIRTY_INTEGERS),
                        review_scores_rating=sample(
                            ["4.5", "4.75"], [None, "4,8", "96", "new"]
                        ),
                        _source_city=city,
                        _ingested_at=sample(
                            DIRTY_INGESTION_TIMES[:1], DIRTY_INGESTION_TIMES, 0.4
                        ),
                    )
                )
            start_date = date(2025, 3, 1) + timedelta(rng.randrange(60))
            for offset in range(rng.choice([0, 5, 20, 70])):
                for _ in range(rng.choice([0, *[1] * 8, 2, 3])):
                    calendar.append(
                        calendar_row(
                            listing_id,
                            sample(
                                [str(start_date + timedelta(offset))], DIRTY_DATES, 0.05
                            ),
                            quarter,
                            available=sample("ttf", DIRTY_FLAGS, 0.1),
                            price=sample(["$99.00"], [None, "junk"], 0.5),
                            adjusted_price=sample([None], ["$90.00"]),
                            minimum_nights=sample(
                                [["1", "3", "7", "30"][index % 4]], DIRTY_INTEGERS
                            ),
                            maximum_nights=sample(["30", "365"], DIRTY_INTEGERS),
                            _source_city=city,
                            _ingested_at=sample(
                                DIRTY_INGESTION_TIMES[:1], DIRTY_INGESTION_TIMES, 0.3
                            ),
                        )
                    )
    names = [
        None,
        None,
        "Old Town",
        "old town",
        "Café",
        *(f"Ward {n % 13}" for n in range(16)),
    ]
    lookup = [
        {
            "neighbourhood_group": rng.choice([None, "East", "east", "Ørsted"]),
            "neighbourhood": name,
            "_source_city": city,
        }
        for city in ("alba", "são brás")
        for name in names
    ]
    rng.shuffle(listings)
    rng.shuffle(calendar)
    return listings, calendar, lookup
