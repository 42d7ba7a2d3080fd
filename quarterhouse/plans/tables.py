"""Table specs: the name, key, schema and storage layout of every stored table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quarterhouse.sources import landing
from quarterhouse.sources.landing import Dataset

SNAPSHOT_KEY = ("city", "quarter_label")
LISTING_SNAPSHOT_KEY = ("listing_id", *SNAPSHOT_KEY)
SOURCE_SNAPSHOT_KEY = ("_source_city", "_source_quarter")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and storage layout of a table.

    If `columns` is empty, the schema comes from the DataFrame being written. Compaction sorts by
    `cluster_by` and caps files at roughly `rows_per_file` rows. With `keeps_closed_apart`, the
    table is stored as a `HistoryTable`. For daily-grain tables, `packed_on` names the integer day
    column used to pack rows into day blocks for shuffling.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    rows_per_file: int = 4_000_000
    keeps_closed_apart: bool = False
    columns: dict[str, str] = field(default_factory=dict)
    packed_on: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {type_}" for name, type_ in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order, or return `df` as is if there are none."""
        if not self.columns:
            return df
        return df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns.items())
        )


_SNAPSHOT_COLUMNS = {"city": "string", "quarter_label": "string"}
_HOST_COLUMNS = {"host_is_superhost": "boolean", "host_listings_count": "int"}
_HOST_AND_LOCATION_COLUMNS = {
    "listing_id": "string",
    "host_id": "string",
    "host_since_date": "date",
    **_HOST_COLUMNS,
    "neighbourhood": "string",
}
_ROOM_COLUMNS = {"room_type": "string", "accommodates": "int", "bedrooms": "int"}
_OFFER_COLUMNS = {
    "price": "double",
    "number_of_reviews": "int",
    "has_reviews": "boolean",
    "review_scores_rating": "double",
}
_NIGHT_COLUMNS = {
    "available": "boolean",
    "has_valid_availability": "boolean",
    "minimum_nights": "int",
    "maximum_nights": "int",
    "has_nights_anomaly": "boolean",
}
_OCCUPANCY_COLUMNS = {
    "total_listing_days": "bigint",
    "booked_days": "bigint",
    "occupancy_rate": "double",
}
_VALIDITY_COLUMNS = {
    "effective_start_quarter": "string",
    "effective_end_quarter": "string",
    "is_current": "boolean",
}


def _bronze_spec(dataset: Dataset) -> TableSpec:
    """Build a bronze spec with the minimum schema. The table also keeps extra source columns."""
    return TableSpec(
        "bronze",
        f"bronze_{dataset.name}",
        partition_by=SOURCE_SNAPSHOT_KEY if dataset.quarterly else (),
        columns=dict.fromkeys(dataset.columns + dataset.lineage_columns, "string"),
    )


BRONZE_TABLES_BY_DATASET = {
    dataset: _bronze_spec(dataset) for dataset in landing.DATASETS
}
BRONZE_LISTINGS = BRONZE_TABLES_BY_DATASET[landing.LISTINGS]
BRONZE_CALENDAR = BRONZE_TABLES_BY_DATASET[landing.CALENDAR]
BRONZE_NEIGHBOURHOODS = BRONZE_TABLES_BY_DATASET[landing.NEIGHBOURHOODS]
BRONZE_AUDIT = TableSpec(
    "bronze",
    "bronze_audit",
    columns=dict.fromkeys(
        ["file_path", "size_bytes", "validated_at", "status"], "string"
    ),
)
LOADED_FILES = TableSpec(
    "bronze",
    "loaded_files",
    key=("file_path",),
    columns={"file_path": "string", "size_bytes": "bigint", "modified_at": "bigint"},
)
FILE_OUTCOMES = TableSpec(
    "bronze",
    "file_outcomes",
    key=("file_path", "run"),
    columns={
        **LOADED_FILES.columns,
        "run": "int",
        "outcome": "string",
        "error": "string",
        "recorded_at": "string",
    },
)
MALFORMED_RECORDS = TableSpec(
    "bronze",
    "malformed_records",
    columns={
        "file_path": "string",
        "dataset": "string",
        "problem": "string",
        "header_fields": "int",
        "record_fields": "int",
        "record_text": "string",
    },
)

SILVER_LISTINGS = TableSpec(
    "silver",
    "silver_listings",
    key=LISTING_SNAPSHOT_KEY,
    partition_by=("city",),
    columns={
        **_HOST_AND_LOCATION_COLUMNS,
        **_ROOM_COLUMNS,
        "bathrooms_text": "string",
        **_OFFER_COLUMNS,
        **_SNAPSHOT_COLUMNS,
        "_ingested_at": "string",
    },
)
SILVER_CALENDAR = TableSpec(
    "silver",
    "silver_calendar",
    key=("listing_id", "date", *SNAPSHOT_KEY),
    partition_by=SNAPSHOT_KEY,
    columns={
        "listing_id": "string",
        "date": "date",
        **_NIGHT_COLUMNS,
        **_SNAPSHOT_COLUMNS,
        "_ingested_at": "string",
    },
)

# Intermediate tables for streaming jobs. Slim listings use the leading columns of silver listings,
# so deduplication keeps the same values in both.
PACKED_CALENDAR = TableSpec("silver", "packed_calendar", partition_by=SNAPSHOT_KEY)
SLIM_LISTINGS = TableSpec(
    "silver",
    "slim_listings",
    key=LISTING_SNAPSHOT_KEY,
    partition_by=("city",),
    columns={
        **_HOST_AND_LOCATION_COLUMNS,
        **_SNAPSHOT_COLUMNS,
        "_ingested_at": "string",
    },
)

DIM_DATE = TableSpec("gold", "dim_date", key=("date",))
DIM_NEIGHBOURHOOD = TableSpec(
    "gold", "dim_neighbourhood", key=("neighbourhood_name", "city")
)
FACT_LISTING_SNAPSHOT = TableSpec(
    "gold",
    "fact_listing_snapshot",
    key=LISTING_SNAPSHOT_KEY,
    partition_by=("city",),
    cluster_by="neighbourhood_key",
    columns={
        "listing_id": "string",
        "host_id": "string",
        "neighbourhood_key": "bigint",
        **_ROOM_COLUMNS,
        **_OFFER_COLUMNS,
        **_HOST_COLUMNS,
        **_SNAPSHOT_COLUMNS,
    },
)
FACT_CALENDAR_AVAILABILITY = TableSpec(
    "gold",
    "fact_calendar_availability",
    key=("listing_id", "date_key", *SNAPSHOT_KEY),
    partition_by=SNAPSHOT_KEY,
    cluster_by="listing_id",
    rows_per_file=32_000_000,
    packed_on="date_key",
    columns={
        "listing_id": "string",
        "date_key": "int",
        **_NIGHT_COLUMNS,
        **_SNAPSHOT_COLUMNS,
    },
)
DIM_LISTING_CURRENT = TableSpec(
    "gold",
    "dim_listing_current",
    key=("listing_id", "city"),
    partition_by=("city",),
    columns={
        "listing_id": "string",
        "host_id": "string",
        "neighbourhood": "string",
        **_ROOM_COLUMNS,
        **_SNAPSHOT_COLUMNS,
        "is_current": "boolean",
    },
)
DIM_HOST_CURRENT = TableSpec(
    "gold",
    "dim_host_current",
    key=("host_id", "city"),
    partition_by=("city",),
    columns={
        "host_id": "string",
        "host_since_date": "date",
        **_HOST_COLUMNS,
        **_SNAPSHOT_COLUMNS,
        "is_current": "boolean",
    },
)
DIM_HOST = TableSpec(
    "gold",
    "dim_host",
    key=("host_id", "city", "effective_start_quarter"),
    keeps_closed_apart=True,
    columns={
        "host_id": "string",
        "city": "string",
        **_HOST_COLUMNS,
        **_VALIDITY_COLUMNS,
    },
)
DIM_LISTING = TableSpec(
    "gold",
    "dim_listing",
    key=("listing_id", "city", "effective_start_quarter"),
    cluster_by="listing_id",
    keeps_closed_apart=True,
    columns={
        "listing_id": "string",
        "city": "string",
        "neighbourhood_key": "bigint",
        **_ROOM_COLUMNS,
        **_VALIDITY_COLUMNS,
    },
)

CALENDAR_LATEST_STATE = TableSpec(
    "gold",
    "calendar_latest_state",
    key=("listing_id", "city", "date"),
    partition_by=("city", "stay_quarter"),
    columns={
        "listing_id": "string",
        "city": "string",
        "date": "date",
        "available": "boolean",
        "minimum_nights": "int",
        "maximum_nights": "int",
        "first_quarter": "string",
        "latest_quarter": "string",
        "stay_quarter": "string",
    },
)
SUPPLY_SKETCHES = TableSpec("gold", "supply_sketches", key=SNAPSHOT_KEY)

LIVE_LISTING_CHANGES = TableSpec(
    "live",
    "listing_changes",
    key=DIM_LISTING_CURRENT.key,
    columns=DIM_LISTING_CURRENT.columns,
)
LIVE_OCCUPANCY_BY_CITY = TableSpec(
    "live",
    "occupancy_by_city",
    key=SNAPSHOT_KEY,
    columns={**_SNAPSHOT_COLUMNS, **_OCCUPANCY_COLUMNS},
)
LIVE_OCCUPANCY_BY_NEIGHBOURHOOD = TableSpec(
    "live",
    "occupancy_by_neighbourhood",
    key=("city", "neighbourhood_name", "quarter_label"),
    columns={
        "city": "string",
        "neighbourhood_name": "string",
        "quarter_label": "string",
        **_OCCUPANCY_COLUMNS,
    },
)
LIVE_INGEST_QUALITY = TableSpec(
    "live",
    "ingest_quality",
    key=("window_date", "city"),
    partition_by=("window_date",),
    columns={
        "window_date": "date",
        "city": "string",
        "total_rows": "bigint",
        "nights_anomaly_rows": "bigint",
        "invalid_availability_rows": "bigint",
        "null_date_rows": "bigint",
        "oldest_quarter": "string",
    },
)

BRONZE_SPECS = (BRONZE_LISTINGS, BRONZE_CALENDAR, BRONZE_NEIGHBOURHOODS, BRONZE_AUDIT)
SILVER_SPECS = (SILVER_LISTINGS, SILVER_CALENDAR, PACKED_CALENDAR, SLIM_LISTINGS)
STAR_SCHEMA_SPECS = (
    DIM_DATE,
    DIM_NEIGHBOURHOOD,
    FACT_LISTING_SNAPSHOT,
    FACT_CALENDAR_AVAILABILITY,
    DIM_LISTING_CURRENT,
    DIM_HOST_CURRENT,
)
HISTORY_SPECS = (DIM_HOST, DIM_LISTING)
FACT_SPECS = (FACT_CALENDAR_AVAILABILITY, FACT_LISTING_SNAPSHOT)
CLUSTERED_SPECS = (*FACT_SPECS, DIM_LISTING)
LIVE_SPECS = (
    LIVE_LISTING_CHANGES,
    LIVE_OCCUPANCY_BY_CITY,
    LIVE_OCCUPANCY_BY_NEIGHBOURHOOD,
    LIVE_INGEST_QUALITY,
)
OTHER_SPECS = (
    LOADED_FILES,
    FILE_OUTCOMES,
    MALFORMED_RECORDS,
    CALENDAR_LATEST_STATE,
    SUPPLY_SKETCHES,
)
ALL_SPECS = (
    *BRONZE_SPECS,
    *SILVER_SPECS,
    *STAR_SCHEMA_SPECS,
    *HISTORY_SPECS,
    *LIVE_SPECS,
    *OTHER_SPECS,
)
