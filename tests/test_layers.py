"""Tests that reports match between stored tables (daily rows) and extracts (packed days)."""

import re
from inspect import getsource

import pytest

from quarterhouse.cli import REPORTS
from quarterhouse.definitions import find_sql_files
from quarterhouse.jobs.clean import build_silver
from quarterhouse.jobs.star import build_star
from quarterhouse.plans import tables
from quarterhouse.plans.layers import Layers
from quarterhouse.session import map_in_parallel
from tests.compare import assert_tables_equal, run_reference_sql

CALENDAR_REPORTS = [
    name
    for name, report in REPORTS.items()
    if name in find_sql_files()
    and re.search(r"\.(calendar|days_and_listings)\(", getsource(report))
]


@pytest.mark.parametrize("top_layer", ["silver", "gold"])
def test_calendar_reports_on_a_warehouse_match_reference_sql(
    odd, odd_dir, warehouse, top_layer
):
    spark = warehouse.spark
    neighbourhoods_df = warehouse.store(
        tables.BRONZE_NEIGHBOURHOODS, odd.bronze_neighbourhoods
    )
    build_silver(warehouse, odd.bronze_listings, odd.bronze_calendar)
    if top_layer == "gold":
        build_star(warehouse, neighbourhoods_df)

    def assert_report_matches_sql(name: str) -> None:
        assert_tables_equal(
            REPORTS[name](spark, warehouse.path), run_reference_sql(odd_dir, name)
        )

    assert len(map_in_parallel(spark, assert_report_matches_sql, CALENDAR_REPORTS)) > 10
    layers = Layers(spark, warehouse.path)
    for df in (layers.calendar("available"), layers.listings("price")):
        assert all(f"/{top_layer}/" in file for file in df.inputFiles())
