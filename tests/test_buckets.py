"""Tests for the bucketed copies of the fact tables."""

import re
from pathlib import Path

import pytest

from quarterhouse.cli import main
from quarterhouse.jobs.queries import gold_star_schema
from quarterhouse.plans import tables
from quarterhouse.plans.buckets import bucket_facts, bucketed_facts, outdated_copies
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports import occupancy, queries
from tests.compare import assert_tables_equal, run_reference_sql
from tests.made_up import listing_row, calendar_row, write_extracts


@pytest.fixture(scope="module")
def bucketed(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bucketed") / "it's 50%"))
    gold_star_schema(spark, odd_dir, warehouse.path)
    bucket_facts(warehouse, buckets=5)
    return warehouse


def test_bucketed_copies_match_facts_and_leave_no_catalog_entry(spark, bucketed):
    for spec, bucketed_df in zip(tables.FACT_SPECS, bucketed_facts(bucketed)):
        assert_tables_equal(bucketed_df, bucketed.read(spec))
        assert len(bucketed_df.inputFiles()) == 5
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketed_join_avoids_shuffle_in_new_session(spark, bucketed, capsys):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    calendar, listings = Layers(new_session, bucketed.path).days_and_listings(
        "neighbourhood_key"
    )
    occupancy.with_listing_day_counts(listings, calendar, "inner").explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange" not in plan

    queries.occupancy_rate_by_neighbourhood(new_session, bucketed.path).explain()
    assert not re.search("Exchange.*listing_id", capsys.readouterr().out)


@pytest.mark.parametrize(
    "report",
    [
        queries.occupancy_rate_by_neighbourhood,
        queries.market_overview,
        queries.superhost_premium,
        queries.top_hosts_by_booked_nights,
    ],
)
def test_reports_on_bucketed_facts_match_reference_sql(
    spark, odd_dir, bucketed, report
):
    assert_tables_equal(
        report(spark, bucketed.path), run_reference_sql(odd_dir, report.__name__)
    )


def test_stale_bucketed_copy_is_ignored_after_fact_update(
    spark, tmp_path, warehouse, capsys
):
    data_dir = write_extracts(
        tmp_path, [listing_row("1")], [calendar_row("1", "2025-03-01")]
    )
    gold_star_schema(spark, data_dir, warehouse.path)
    assert bucketed_facts(warehouse) is None
    bucket_facts(warehouse)
    bucket_facts(warehouse)
    [copy_path] = Path(warehouse.path).rglob("copy-*")
    assert outdated_copies(warehouse) == []

    calendar_spec = tables.FACT_CALENDAR_AVAILABILITY
    warehouse.store(calendar_spec, warehouse.read(calendar_spec).limit(0))
    assert Layers(spark, warehouse.path).days_and_listings()[0].isEmpty()
    main(["bucket", warehouse.path])
    assert str(copy_path) in capsys.readouterr().out
    assert [df.count() for df in bucketed_facts(warehouse)] == [0, 1]
