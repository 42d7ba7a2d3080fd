"""Read CSV files with varying headers, treating every column as a string."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from quarterhouse.operators.unions import union_allow_missing, union_strict
from quarterhouse.sources.files import (
    STRICT_READ_OPTIONS,
    read_first_lines,
    relative_path,
)
from quarterhouse.sources.folder import Folder, escape_glob
from quarterhouse.sources.local import create_local_df

Header = tuple[str, ...]

# Quotes are escaped by doubling. Short records are padded and long ones are truncated.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    **STRICT_READ_OPTIONS,
}

# Matches a field and its trailing comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_headers(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Return the `file_path` and parsed `header` of each file that `read_first_lines` finds."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unquoted).otherwise(field)

    header = transform(_fields(col("line")), unquote).alias("header")
    return read_first_lines(spark, root, paths).select("file_path", header)


def scan_csv(
    spark: SparkSession,
    root: str,
    headers: Mapping[str, Header],
    *,
    path_columns: Mapping[str, str],
    known_columns: Sequence[str] = (),
    reserved_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the files in `headers` into one DataFrame, matching columns by exact name.

    Spark assigns CSV fields by position, so files are grouped into one scan per distinct header.
    `path_columns` maps each file's `name=value` partition folders to output columns.
    `known_columns` are always in the result, null where a file lacks them. `reserved_columns` are
    never populated from a file.
    """
    canonical_names = {name.lower(): name for name in known_columns}
    canonical_names |= {
        name.lower(): None for name in (*path_columns.values(), *reserved_columns)
    }
    dfs = [
        create_local_df(
            spark, [], _build_string_schema([*known_columns, *path_columns.values()])
        )
    ]
    for header, paths in _group_paths_by_header(root, headers).items():
        field_names = _normalize_column_names(header, dict.fromkeys(path_columns))
        reader = spark.read.options(**CSV_OPTIONS, basePath=root, multiLine=multiline)
        raw_df = reader.csv(paths, _build_string_schema([*field_names, *path_columns]))
        dfs.append(
            raw_df.toDF(
                *_normalize_column_names(header, canonical_names),
                *path_columns.values(),
            )
        )
    return union_allow_missing(dfs)


def find_ragged_records(
    spark: SparkSession,
    root: str,
    headers: Mapping[str, Header],
    multiline: bool = False,
) -> DataFrame:
    """Return the records that `scan_csv` pads or truncates, with their raw text."""
    schema = "file_path string, header_fields int, record_text string"
    dfs = [create_local_df(spark, [], schema)]
    file_path = relative_path(Folder(spark, root), col("_metadata.file_path"))
    for header, paths in _group_paths_by_header(root, headers).items():
        field_names = [f"field_{index}" for index in range(len(header))]
        reader = spark.read.options(
            **CSV_OPTIONS,
            multiLine=multiline,
            recursiveFileLookup=True,
            columnPruning=False,
        )
        raw_df = reader.csv(
            paths,
            _build_string_schema([*field_names, "raw"]),
            columnNameOfCorruptRecord="raw",
        )
        # Spark rejects queries on only the corrupt record column, so also reference a data field.
        corrupt_df = raw_df.where(
            isnotnull("raw") & coalesce("raw", field_names[0]).rlike("(?s).")
        )
        record_text = btrim("raw", lit("\r\n")).alias("record_text")
        dfs.append(
            corrupt_df.select(
                file_path, lit(len(header)).alias("header_fields"), record_text
            )
        )
    field_counts_df = union_strict(dfs).withColumn(
        "record_fields", size(_fields(col("record_text")))
    )
    return field_counts_df.where(col("record_fields") != col("header_fields"))


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def _group_paths_by_header(
    root: str, headers: Mapping[str, Header]
) -> dict[Header, list[str]]:
    paths_by_header = defaultdict(list)
    for file_path, header in sorted(headers.items()):
        paths_by_header[header].append(escape_glob(f"{root}/{file_path}"))
    return paths_by_header


def _normalize_column_names(
    header: Header, canonical_names: dict[str, str | None]
) -> list[str]:
    """Return unique column names for `header`, registering new ones in `canonical_names`.

    Spark is case-insensitive, so `canonical_names` maps each lowercase name to its only allowed
    casing, or to None if reserved. Empty, duplicate or conflicting names get a hash suffix that is
    stable across loads.
    """
    names = []
    for index, name in enumerate(header):
        duplicate_count = header[:index].count(name)
        is_valid = (
            name
            and not duplicate_count
            and canonical_names.setdefault(name.lower(), name) == name
        )
        names.append(
            name
            if is_valid
            else f"{name}_{zlib.crc32(name.encode(), duplicate_count):08x}"
        )
    return names


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
