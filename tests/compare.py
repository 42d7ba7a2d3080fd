"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterhouse.definitions import build_standalone_sql
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(statement).arrow())


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the library's reference SQL for `name` in DuckDB and return the result."""
    return run_sql(data_dir, build_standalone_sql(name))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-floating-point columns first, with nulls last."""
    table = _as_arrow(table)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    names = actual.column_names
    types = actual.schema.types
    assert names == expected.column_names, f"{names} are not {expected.column_names}"
    assert types == expected.schema.types, f"{types} are not {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row} in {names}"


def assert_stored_matches_sql(
    warehouse: Warehouse, data_dir: str, *specs: TableSpec
) -> None:
    """Assert that each stored table matches its reference SQL run on the extracts in `data_dir`."""
    for spec in specs:
        expected = run_reference_sql(data_dir, spec.name)
        stored_columns = list(spec.columns) or expected.column_names
        assert_tables_equal(warehouse.read(spec), expected.select(stored_columns))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
