"""Discover, validate and read the files in the landing directory.

A manifest is a DataFrame of the snapshots to load, with the columns `city` and `quarter_label`.
Only the files it requires are looked up or opened, so other landed files, valid or corrupt, affect
neither cost nor results. Files are processed in batches regardless of the manifest's size.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    bit_xor,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_arrays,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)

from quarterhouse.operators.slices import distinct_values, distinct_partitions
from quarterhouse.operators.unions import union_allow_missing, union_strict
from quarterhouse.sources.csv_files import (
    Header,
    find_ragged_records,
    read_headers,
    scan_csv,
)
from quarterhouse.sources.files import (
    damaged_files,
    discover_files,
    list_files,
    map_file_batches,
    waves,
)
from quarterhouse.sources.folder import partition_values
from quarterhouse.sources.local import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A source dataset's file layout. Headers missing any `expected_columns` log a warning."""

    name: str
    file_name: str
    expected_columns: tuple[str, ...] = ()
    optional_columns: tuple[str, ...] = ()
    quarterly: bool = True
    multiline: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.expected_columns + self.optional_columns

    @property
    def path_columns(self) -> dict[str, str]:
        """Mapping from the keys of `name=value` partition directories to lineage columns."""
        quarter = {"quarter": "_source_quarter"} if self.quarterly else {}
        return {"city": "_source_city", **quarter}

    @property
    def lineage_columns(self) -> tuple[str, ...]:
        return (
            *self.path_columns.values(),
            *(["_ingested_at"] if self.quarterly else []),
        )

    @property
    def pattern(self) -> str:
        return "/".join(
            [self.name, *(f"{key}=*" for key in self.path_columns), self.file_name]
        )

    def file_path(self, *path_values: Column | str) -> Column:
        """Build a path relative to the landing directory from a city and, if any, a quarter."""
        return format_string(self.pattern.replace("*", "%s"), *path_values).alias(
            "file_path"
        )


# File and column names as defined by the publisher.
LISTINGS = Dataset(
    "listings",
    "listings.csv.gz",
    expected_columns=(
        "id",
        "listing_url",
        "name",
        "host_id",
        "host_since",
        "host_is_superhost",
        "host_listings_count",
        "neighbourhood_cleansed",
        "room_type",
        "accommodates",
        "bedrooms",
        "bathrooms_text",
        "price",
        "number_of_reviews",
        "review_scores_rating",
    ),
    optional_columns=("last_scraped", "description"),
    multiline=True,
)
CALENDAR = Dataset(
    "calendar",
    "calendar.csv.gz",
    expected_columns=(
        "listing_id",
        "date",
        "available",
        "price",
        "adjusted_price",
        "minimum_nights",
    ),
    optional_columns=("maximum_nights",),
)
NEIGHBOURHOODS = Dataset(
    "neighbourhoods",
    "neighbourhoods.csv",
    optional_columns=("neighbourhood_group", "neighbourhood"),
    quarterly=False,
)
DATASETS = (LISTINGS, CALENDAR, NEIGHBOURHOODS)

FILE_COLUMNS = ("file_path", "dataset", "city", "quarter_label")


class BadFilesError(OSError):
    """Raised when expected files cannot be loaded; `problems` maps each path to the reason."""

    summary: str

    def __init__(self, problems: Mapping[str, str]):
        self.problems = dict(sorted(problems.items()))
        details = "".join(
            f"\n  {problem}: {file}" for file, problem in self.problems.items()
        )
        super().__init__(f"{self.summary}:{details}")


class IncompleteLandingError(BadFilesError, FileNotFoundError):
    summary = "The landing folder is incomplete"


class CorruptFilesError(BadFilesError):
    summary = "All sound files are loaded, but these must be fetched again"


def expected_files(manifest: DataFrame) -> DataFrame:
    """Return one row per required file, with its path relative to the landing directory."""

    def build_file_struct(dataset: Dataset) -> Column:
        quarter = (
            col("quarter_label") if dataset.quarterly else lit(None).cast("string")
        )
        return struct(
            dataset.file_path("city", quarter),
            lit(dataset.name).alias("dataset"),
            "city",
            quarter.alias("quarter_label"),
        )

    return manifest.select(inline(array(*map(build_file_struct, DATASETS)))).distinct()


def stat_expected_files(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Return `expected_files` with `size_bytes` and `modified_at`, both null for missing files."""
    return list_files(expected_files(manifest), landing_dir)


def check_manifest(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Mark each expected file FOUND, EMPTY or MISSING, and flag cities with all files found."""
    size = col("size_bytes")
    status = when(size.isNull(), "MISSING").when(size == 0, "EMPTY").otherwise("FOUND")
    return stat_expected_files(manifest, landing_dir).select(
        *FILE_COLUMNS,
        status.alias("status"),
        size,
        bool_and(status == "FOUND")
        .over(Window.partitionBy("city"))
        .alias("city_complete"),
    )


def city_readiness(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Count the found, empty and missing files for each city."""
    counts = [
        count_if(col("status") == status).alias(f"{status.lower()}_files")
        for status in ("FOUND", "EMPTY", "MISSING")
    ]
    is_complete = bool_and(col("status") == "FOUND").alias("city_complete")
    return (
        check_manifest(manifest, landing_dir).groupBy("city").agg(*counts, is_complete)
    )


def filter_complete_cities(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Drop cities with missing or empty files from the manifest so they do not block others."""
    incomplete_df = stat_expected_files(manifest, landing_dir).where(
        coalesce("size_bytes", lit(0)) == 0
    )
    return manifest.where(~col("city").isin(distinct_values(incomplete_df, "city")))


def check_contents(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Read each found file in full and mark it SOUND or DAMAGED, with any read `error`."""
    files = _inspect_landed_files(manifest, landing_dir, damaged_files, "error string")
    status = when(isnull("error"), "SOUND").otherwise("DAMAGED")
    return files.select(*FILE_COLUMNS, status.alias("status"), "error")


def read_landed_headers(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Return each found file with its `header` column names, or null if they are unreadable."""
    return _inspect_landed_files(
        manifest, landing_dir, _read_headers, "header array<string>"
    )


def header_drift(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Report schema drift between each found file's header and its expected columns.

    Each `column_name` is labelled MISSING, EXTRA or REPEATED. A file that is blank, or corrupt
    before the end of its header, reports all columns as missing and is also marked UNREADABLE.
    Bad files never cause the check to raise.
    """
    checked_datasets = [ds for ds in DATASETS if ds.expected_columns]
    header = coalesce("header", array())
    expected = coalesce(
        *(
            when(col("dataset") == ds.name, lit([*ds.expected_columns]))
            for ds in checked_datasets
        )
    )
    duplicates = F.filter(
        header, lambda name, position: array_position(header, name) <= position
    )
    drift_columns = {
        "MISSING": array_except(expected, header),
        "EXTRA": array_except(header, expected),
        "REPEATED": array_distinct(duplicates),
        "UNREADABLE": when(isnull("header"), array(lit(None).cast("string"))),
    }
    return _explode_column_names(
        read_landed_headers(manifest, landing_dir), FILE_COLUMNS, "drift", drift_columns
    )


def header_changes(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Report columns ADDED, DROPPED or MOVED since the previous readable file per city and dataset.

    This detects upstream schema changes, including those outside the expected columns. A column
    counts as moved if its position changed among the columns common to both files.
    """
    quarter_window = Window.partitionBy("dataset", "city").orderBy("quarter_label")
    readable_df = read_landed_headers(manifest, landing_dir).where(isnotnull("header"))
    lag_columns = {"previous_quarter": "quarter_label", "before": "header"}
    lagged_df = readable_df.withColumns(
        {name: lag(source).over(quarter_window) for name, source in lag_columns.items()}
    )
    old_order = array_intersect("before", "header")
    new_order = array_intersect("header", "before")
    changes = {
        "ADDED": array_except("header", "before"),
        "DROPPED": array_except("before", "header"),
        "MOVED": F.filter(
            new_order, lambda name, position: name != get(old_order, position)
        ),
    }
    return _explode_column_names(
        lagged_df, [*FILE_COLUMNS, "previous_quarter"], "change", changes
    )


def check_headers(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Return one row for each expected column missing from a found file's header."""
    missing_df = header_drift(manifest, landing_dir).where(col("drift") == "MISSING")
    return missing_df.drop("drift").withColumnRenamed("column_name", "missing_column")


def scan_dataset(spark: SparkSession, landing_dir: str, dataset: Dataset) -> DataFrame:
    """Read all of the dataset's landed files, whether or not a manifest lists them."""
    files = discover_files(spark, landing_dir, dataset.name)
    path_values = (
        regexp_extract("file_path", f"/{name}=([^/]*)", 1)
        for name in dataset.path_columns
    )
    is_dataset_file = col("file_path") == dataset.file_path(*path_values)
    scans = []
    for batch in Delivery(files.where(is_dataset_file), landing_dir).waves():
        scans.append(batch.opened().scan(dataset, scans[-1].columns if scans else ()))
    return union_allow_missing(scans)


class LandedFile(NamedTuple):
    """File metadata for change detection. Size alone may not reveal a corrected file."""

    file_path: str
    size_bytes: int | None
    modified_at: int | None


class Delivery:
    """The `files` to load in one run, as rows with the columns of `LandedFile`.

    The listing remains a DataFrame and is fetched in batches of at most `wave_files` files.
    """

    def __init__(
        self, files: DataFrame, landing_dir: str, wave_files: int | None = None
    ):
        self.files = files.select(*LandedFile._fields)
        self._landing_dir = str(landing_dir)
        self._wave_files = wave_files

    @classmethod
    def expected(
        cls, manifest: DataFrame, landing_dir: str, wave_files: int | None = None
    ) -> Delivery:
        return cls(stat_expected_files(manifest, landing_dir), landing_dir, wave_files)

    @cached_property
    def fingerprint(self) -> str:
        """Hash of the file listing, which changes when a file is added, removed or redelivered."""
        metadata_hash = self.files.agg(bit_xor(xxhash64(*LandedFile._fields))).first()[
            0
        ]
        return hashlib.sha256(
            repr((self._landing_dir, metadata_hash)).encode()
        ).hexdigest()[:16]

    def check(self) -> None:
        """Raise `IncompleteLandingError` if files are missing or empty."""
        missing_or_empty = self.files.where(
            coalesce("size_bytes", lit(0)) == 0
        ).collect()
        if missing_or_empty:
            statuses = {
                path: "MISSING" if size is None else "EMPTY"
                for path, size, _ in missing_or_empty
            }
            raise IncompleteLandingError(statuses)

    def with_files(self, files: DataFrame) -> Delivery:
        return Delivery(files, self._landing_dir, self._wave_files)

    def of(self, dataset: Dataset) -> Delivery:
        return self.with_files(
            self.files.where(col("file_path").startswith(f"{dataset.name}/"))
        )

    def without(self, files: DataFrame) -> Delivery:
        """Exclude entries that match `files` on path, size and modification time."""
        return self.with_files(self.files.join(files, list(LandedFile._fields), "anti"))

    def places(self, dataset: Dataset) -> frozenset[tuple[str, ...]]:
        """Return the partitions of a dataset's files: city and, where applicable, quarter."""
        paths = distinct_partitions(self.of(dataset).files, ["file_path"])
        return frozenset(partition_values(path) for (path,) in paths)

    def waves(self) -> Iterator[FileBatch]:
        """Batch files by descending size to limit skew, as each batch waits on its largest file."""
        sorted_df = self.files.orderBy(desc("size_bytes"), "file_path")
        return map(self._wave, waves(sorted_df, self._wave_files))

    def malformed_records(self) -> DataFrame:
        """Return records whose field count differs from the header's, labelled by `problem`."""
        non_empty_df = self.files.where(col("size_bytes") > 0)
        malformed_df = map_file_batches(
            non_empty_df,
            lambda rows: self._wave(rows).opened().ragged(),
            self._wave_files,
        )
        has_too_few_fields = col("record_fields") < col("header_fields")
        return malformed_df.withColumns(
            {
                "dataset": substring_index("file_path", "/", 1),
                "problem": when(has_too_few_fields, "TOO_FEW_FIELDS").otherwise(
                    "TOO_MANY_FIELDS"
                ),
            }
        )

    def _wave(self, rows: list[Row]) -> FileBatch:
        return FileBatch(
            self.files.sparkSession,
            self._landing_dir,
            list(map(LandedFile._make, rows)),
        )


@dataclass(frozen=True)
class FileBatch:
    """A batch of landed files small enough for scan planning. `opened` loads their headers."""

    spark: SparkSession
    landing_dir: str
    files: Sequence[LandedFile]
    headers: Mapping[str, Header] = field(default_factory=dict)

    def opened(self) -> FileBatch:
        """Return a copy with headers loaded, logging a warning for missing expected columns."""
        paths = [file.file_path for file in self.files]
        batch = replace(
            self, headers=_read_headers(self.spark, self.landing_dir, paths)
        )
        for dataset in DATASETS:
            for file, header in sorted(batch._headers(dataset).items()):
                if missing := [
                    name for name in dataset.expected_columns if name not in header
                ]:
                    log.warning(
                        "%s lacks the expected columns %s", file, ", ".join(missing)
                    )
        return batch

    def without(self, paths: Container[str]) -> FileBatch:
        return replace(
            self, files=[file for file in self.files if file.file_path not in paths]
        )

    def paths(self, dataset: Dataset) -> list[str]:
        return [
            path for path, _, _ in self.files if path.startswith(f"{dataset.name}/")
        ]

    def places(self, dataset: Dataset) -> frozenset[tuple[str, ...]]:
        """Return the dataset's partitions in this batch; see `Delivery.places`."""
        return frozenset(map(partition_values, self.paths(dataset)))

    def damage(self, dataset: Dataset) -> dict[str, str]:
        """Map each of a dataset's files that cannot be read in full to its error message."""
        return damaged_files(self.spark, self.landing_dir, self.paths(dataset))

    def scan(self, dataset: Dataset, stored_columns: Sequence[str] = ()) -> DataFrame:
        """Read the dataset's files that have a header, adding the source city and quarter.

        Missing columns are filled with null. `stored_columns` lists the target table's existing
        columns so that their names are preserved.
        """
        known_columns = dict.fromkeys([*dataset.columns, *stored_columns])
        return scan_csv(
            self.spark,
            self.landing_dir,
            self._headers(dataset),
            path_columns=dataset.path_columns,
            known_columns=[
                name for name in known_columns if name not in dataset.lineage_columns
            ],
            reserved_columns=dataset.lineage_columns,
            multiline=dataset.multiline,
        )

    def ragged(self) -> DataFrame:
        """Return the malformed records that `scan` pads or truncates."""
        return union_strict(
            find_ragged_records(
                self.spark, self.landing_dir, self._headers(ds), ds.multiline
            )
            for ds in DATASETS
        )

    def _headers(self, dataset: Dataset) -> dict[str, Header]:
        return {
            path: self.headers[path]
            for path in self.paths(dataset)
            if path in self.headers
        }


def _read_headers(
    spark: SparkSession, landing_dir: str, paths: Sequence[str]
) -> dict[str, Header]:
    header_rows = read_headers(spark, landing_dir, paths).collect() if paths else []
    return {path: tuple(header) for path, header in header_rows}


def _inspect_landed_files(
    manifest: DataFrame,
    landing_dir: str,
    inspect_files: Callable[[SparkSession, str, list[str]], Mapping[str, object]],
    result_ddl: str,
) -> DataFrame:
    """Run `inspect_files` on batches of found files, adding its result as column `result_ddl`."""
    spark = manifest.sparkSession
    schema = ", ".join([*(f"{name} string" for name in FILE_COLUMNS), result_ddl])

    def inspect_batch(batch: list[Row]) -> DataFrame:
        results = inspect_files(spark, landing_dir, [file.file_path for file in batch])
        return create_local_df(
            spark, [(*file, results.get(file.file_path)) for file in batch], schema
        )

    non_empty_df = stat_expected_files(manifest, landing_dir).where(
        col("size_bytes") > 0
    )
    return map_file_batches(non_empty_df.select(*FILE_COLUMNS), inspect_batch)


def _explode_column_names(
    files: DataFrame, id_columns: Sequence[str], label: str, names: Mapping[str, Column]
) -> DataFrame:
    """Explode each array in `names` into `column_name` rows, with its key in the `label` column."""
    names_by_label = map_from_arrays(lit(list(names)), array(*names.values()))
    labelled_df = files.select(
        *id_columns, explode(names_by_label).alias(label, "names")
    )
    return labelled_df.select(*id_columns, explode("names").alias("column_name"), label)
