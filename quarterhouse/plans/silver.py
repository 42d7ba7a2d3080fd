"""Silver layer: typed rows, deduplicated to the most recently ingested row per key.

Invalid values are set to null or flagged. Only deduplication removes rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, when

from quarterhouse.functions.flags import is_inverted_range, is_positive
from quarterhouse.functions.parsing import (
    normalize_category,
    parse_date,
    parse_double,
    parse_flag,
    parse_int,
    parse_money,
)
from quarterhouse.operators.day_blocks import (
    estimate_skew,
    dedupe_by_day,
    pack,
    unpack,
    unpack_sorted,
)
from quarterhouse.operators.survivors import required_sort_columns, dedupe_by_key
from quarterhouse.plans.tables import (
    LISTING_SNAPSHOT_KEY,
    SILVER_CALENDAR,
    SILVER_LISTINGS,
    SNAPSHOT_KEY,
    SOURCE_SNAPSHOT_KEY,
)

# Maps keywords in raw room types to their normalized values, in order of precedence.
ROOM_TYPES = {
    "entire": "Entire place",
    "private": "Private room",
    "shared": "Shared room",
    "hotel": "Hotel room",
}

LISTING_PARSERS = {
    "host_since": parse_date,
    "host_is_superhost": parse_flag,
    "host_listings_count": parse_int,
    "accommodates": parse_int,
    "bedrooms": parse_int,
    "price": parse_money,
    "number_of_reviews": parse_int,
    "review_scores_rating": parse_double,
}
STAY_LIMITS = ("minimum_nights", "maximum_nights")
NIGHT_PARSERS = {"available": parse_flag, **dict.fromkeys(STAY_LIMITS, parse_int)}

CALENDAR_PRECEDENCE = ("_ingested_at", *NIGHT_PARSERS)

DELIVERED_ROWS_COLUMN = "delivered_rows"


def select_lineage(bronze: DataFrame) -> DataFrame:
    """Select each bronze row's snapshot key and ingestion time, using the silver column names."""
    return bronze.select(*_snapshot_columns(), "_ingested_at")


def normalize_room_type(text: Column) -> Column:
    return normalize_category(text, ROOM_TYPES)


def parse_listings(bronze: DataFrame) -> DataFrame:
    """Parse bronze listing rows into the silver schema without deduplicating."""
    return bronze.select(*_listing_columns())


def prune_listing_columns(bronze: DataFrame) -> DataFrame:
    """Select only the columns that `parse_listings` reads, dropping the long free-text fields."""
    source_columns = [
        "id",
        "host_id",
        "neighbourhood_cleansed",
        "room_type",
        "bathrooms_text",
    ]
    return bronze.select(
        *source_columns, *LISTING_PARSERS, *SOURCE_SNAPSHOT_KEY, "_ingested_at"
    )


def dedupe_listings(
    parsed: DataFrame, needed: Collection[str] | None = None
) -> DataFrame:
    """Keep the latest ingested row per listing and snapshot, breaking ties by greatest values."""
    return dedupe_by_key(parsed, SILVER_LISTINGS.key, ["_ingested_at"], needed)


def clean_listings(bronze: DataFrame) -> DataFrame:
    return dedupe_listings(parse_listings(bronze))


def tallied_listings(bronze: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Build silver listings with per-key row counts from before deduplication.

    `DELIVERED_ROWS_COLUMN` counts all bronze rows, and each condition in `violations` adds a column
    that counts the rows matching it.
    """
    counters = {
        DELIVERED_ROWS_COLUMN: lit(1),
        **{name: condition.cast("int") for name, condition in violations.items()},
    }
    parsed = parse_listings(bronze).withColumns(counters)
    return dedupe_by_key(
        parsed, SILVER_LISTINGS.key, ["_ingested_at"], tallies=list(counters)
    )


def parse_calendar(bronze: DataFrame) -> DataFrame:
    """Parse bronze calendar rows into the silver schema without deduplicating.

    Prices are dropped, since most recent snapshots no longer populate them.
    """
    return SILVER_CALENDAR.conform(
        _with_validity_flags(
            _cast_night_columns(_select_with_calendar_key(bronze, CALENDAR_PRECEDENCE))
        )
    )


def clean_calendar(bronze: DataFrame) -> DataFrame:
    """Keep one row per listing, day and snapshot; a listing's unparsable dates count as one day."""
    return calendar_days(calendar_blocks(bronze))


def calendar_blocks(
    bronze: DataFrame,
    needed: Collection[str] = CALENDAR_PRECEDENCE,
    *,
    settled: DataFrame | None = None,
    clustered: bool = False,
    tasks: int | None = None,
    crowded: bool = True,
) -> DataFrame:
    """Build the packed silver calendar (see `day_blocks`), with at least the `needed` columns.

    Incoming rows are deduplicated together with `settled`, the already deduplicated blocks from
    earlier loads. A `clustered` result is laid out for writing by snapshot. Values are parsed after
    packing, so parsing runs once per block.
    """
    sort_columns = _precedence_columns(needed)
    incoming_blocks = _cast_night_columns(
        pack(_select_with_calendar_key(bronze, sort_columns), "date")
    )
    listing_key = (*SNAPSHOT_KEY, "listing_id") if clustered else LISTING_SNAPSHOT_KEY
    partition_options = {"clustered": clustered, "tasks": tasks, "crowded": crowded}
    return _with_validity_flags(
        dedupe_by_day(
            incoming_blocks,
            listing_key,
            sort_columns,
            settled=settled,
            **partition_options,
        )
    )


def merge_calendar_blocks(
    calendar: DataFrame, blocks: DataFrame, needed: Collection[str]
) -> DataFrame:
    """Pack silver `calendar` rows and deduplicate them with the `calendar_blocks` of other rows."""
    sort_columns = _precedence_columns(needed)
    stored_blocks = pack(calendar.select(*SILVER_CALENDAR.key, *sort_columns), "date")
    return dedupe_by_day(
        stored_blocks, LISTING_SNAPSHOT_KEY, sort_columns, settled=blocks
    )


def tallied_calendar(
    bronze: DataFrame, violations: Mapping[str, Column], tasks: int | None = None
) -> DataFrame:
    """Build clustered `calendar_blocks` with row counts, as in `tallied_listings`.

    The `violations` conditions are evaluated on blocks.
    """
    packed = pack(
        _select_with_calendar_key(bronze, CALENDAR_PRECEDENCE),
        "date",
        count_as=DELIVERED_ROWS_COLUMN,
    )
    violation_counts = {
        name: when(condition, col(DELIVERED_ROWS_COLUMN))
        for name, condition in violations.items()
    }
    blocks = _with_validity_flags(_cast_night_columns(packed)).withColumns(
        violation_counts
    )
    listing_key = (*SNAPSHOT_KEY, "listing_id")
    count_columns = [DELIVERED_ROWS_COLUMN, *violations]
    return dedupe_by_day(
        blocks,
        listing_key,
        CALENDAR_PRECEDENCE,
        clustered=True,
        tallies=count_columns,
        tasks=tasks,
    )


def prune_calendar_columns(
    bronze: DataFrame, needed: Collection[str] = CALENDAR_PRECEDENCE
) -> DataFrame:
    """Select only the columns that `calendar_blocks` reads to produce the `needed` columns."""
    return bronze.select(
        "listing_id", "date", *SOURCE_SNAPSHOT_KEY, *_precedence_columns(needed)
    )


def calendar_listings(bronze: DataFrame) -> DataFrame:
    """Count bronze calendar rows per listing and snapshot, as `DELIVERED_ROWS_COLUMN`."""
    return bronze.groupBy("listing_id", *_snapshot_columns()).agg(
        count("*").alias(DELIVERED_ROWS_COLUMN)
    )


def estimate_calendar_skew(bronze: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether a listing is a hot key (`crowded`) in any snapshot."""
    return estimate_skew(bronze, ["listing_id", *SOURCE_SNAPSHOT_KEY])


def calendar_keys(bronze: DataFrame) -> DataFrame:
    """Return the packed silver calendar keys, which do not depend on which duplicate is kept."""
    return pack(_select_with_calendar_key(bronze, []), "date")


def calendar_days(blocks: DataFrame) -> DataFrame:
    """Unpack `calendar_blocks` into daily silver rows."""
    return SILVER_CALENDAR.conform(unpack(blocks, "date"))


def sorted_calendar_days(blocks: DataFrame) -> DataFrame:
    """Unpack clustered blocks into daily rows sorted by snapshot and listing, ready to write.

    The blocks are already in that order, so Spark skips sorting the daily rows.
    """
    calendar = SILVER_CALENDAR.conform(unpack_sorted(blocks, "date"))
    return calendar.sortWithinPartitions(*SNAPSHOT_KEY, "listing_id")


def _snapshot_columns() -> list[Column]:
    return [
        col(source).alias(name)
        for source, name in zip(SOURCE_SNAPSHOT_KEY, SNAPSHOT_KEY)
    ]


# Cached because building expressions takes many JVM calls, and every micro-batch needs them.
@cache
def _listing_columns() -> tuple[Column, ...]:
    parsed = {name: parse(col(name)) for name, parse in LISTING_PARSERS.items()}
    expressions = {
        **parsed,
        **dict(zip(SNAPSHOT_KEY, _snapshot_columns())),
        "listing_id": col("id"),
        "host_since_date": parsed["host_since"],
        "neighbourhood": col("neighbourhood_cleansed"),
        "room_type": normalize_room_type(col("room_type")),
        "has_reviews": is_positive(parsed["number_of_reviews"]),
    }
    return tuple(
        expressions.get(name, col(name)).alias(name) for name in SILVER_LISTINGS.columns
    )


@cache
def _calendar_key() -> tuple[Column, ...]:
    return (
        col("listing_id"),
        parse_date(col("date")).alias("date"),
        *_snapshot_columns(),
    )


@cache
def _parse_night_column(name: str) -> Column:
    return NIGHT_PARSERS[name](col(name))


def _precedence_columns(needed: Collection[str]) -> list[str]:
    return required_sort_columns(CALENDAR_PRECEDENCE, {"available", *needed})


def _select_with_calendar_key(
    bronze: DataFrame, raw_columns: Collection[str]
) -> DataFrame:
    return bronze.select(*_calendar_key(), *raw_columns)


def _cast_night_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {c: _parse_night_column(c) for c in NIGHT_PARSERS if c in df.columns}
    )


def _with_validity_flags(parsed: DataFrame) -> DataFrame:
    flags = {"has_valid_availability": isnotnull("available")}
    if set(STAY_LIMITS) <= set(parsed.columns):
        flags["has_nights_anomaly"] = is_inverted_range(*map(col, STAY_LIMITS))
    return parsed.withColumns(flags)
