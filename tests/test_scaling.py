"""Test the physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from quarterhouse.cli import get_public_functions
from quarterhouse.diagnostics import coverage, merges, values
from quarterhouse.jobs.queries import gold_star_schema
from quarterhouse.operators.diff import keyed_diff
from quarterhouse.operators.joins import join_small_totals, join_totals
from quarterhouse.operators.slices import partition_filter_from_rows
from quarterhouse.operators.survivors import upsert
from quarterhouse.plans import gold, silver, tables
from quarterhouse.plans.layers import Layers
from quarterhouse.quality import profiling
from quarterhouse.quality import queries as quality
from quarterhouse.reports import occupancy
from quarterhouse.reports import queries as reports

REPORTS = get_public_functions(reports, quality, values, coverage, merges)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> Layers:
    path = str(tmp_path_factory.mktemp("stored"))
    gold_star_schema(spark, odd_dir, path)
    return Layers(spark, path)


@pytest.mark.parametrize("name", REPORTS)
def test_no_forced_broadcast_cross_join_or_global_window(spark, odd_dir, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(REPORTS[name](spark, odd_dir))
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
    assert not re.search(r"Window \[.*\n.*Sort \[.*\n.*Exchange SinglePartition", plan)


def test_occupancy_reads_one_fact_column_and_shuffles_once(stored):
    plan = get_executed_plan(occupancy.by_city(stored.fact_calendar_availability))
    assert "ReadSchema: struct<available:boolean>" in plan
    assert "PushedFilters: [IsNotNull(available)]" in plan
    assert plan.count("Exchange") == 1


def test_calendar_fact_needs_no_shuffle(stored):
    assert "Exchange" not in get_executed_plan(
        gold.fact_calendar_availability(stored.silver_calendar)
    )


def test_bronze_report_prunes_unused_columns(spark, odd_dir):
    plan = get_executed_plan(quality.price_null_rate(spark, odd_dir))
    assert (
        "ReadSchema: struct<price:string,_source_city:string,_source_quarter:string>"
        in plan
    )


def test_deduplication_prunes_unused_columns(spark, odd_dir):
    assert "nights" not in get_executed_plan(
        reports.occupancy_rate_by_city(spark, odd_dir)
    )
    assert not re.search(
        "room_type|price", get_executed_plan(reports.lost_superhost(spark, odd_dir))
    )


def test_partition_filter_is_pushed_down_to_unpartitioned_scan(odd):
    city_filter = partition_filter_from_rows(
        odd.parsed_calendar.where("city = '007'"), tables.SNAPSHOT_KEY
    )
    assert "EqualTo(_source_city,007)" in get_executed_plan(
        odd.silver_calendar.where(city_filter)
    )


def test_snapshot_filter_is_pushed_down_through_deduplication(odd):
    plan = get_executed_plan(odd.silver_calendar.where("quarter_label = '2025-Q1'"))
    assert "EqualTo(_source_quarter,2025-Q1)" in plan


def test_per_listing_reports_reuse_deduplication_shuffle(spark, odd, odd_dir):
    shuffle_count = get_executed_plan(odd.silver_calendar).count("Exchange")
    for report in (reports.availability_stretches, quality.calendar_coverage_gaps):
        assert (
            get_executed_plan(report(spark, odd_dir)).count("Exchange") <= shuffle_count
        )


def test_multi_layer_reports_do_not_rescan_bronze(spark, odd_dir):
    for report in (
        quality.layer_row_counts,
        reports.occupancy_by_month_and_weekend,
        merges.opened_listing_versions,
    ):
        assert not re.search(
            "raw_calendar|raw_listings", get_executed_plan(report(spark, odd_dir))
        )


def test_jobs_and_reports_leave_session_config_unchanged(spark, odd_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    gold_star_schema(session, odd_dir).collect()
    reports.city_comparison_summary(session, odd_dir).collect()
    assert session.conf.getAll == conf_before


def test_partition_filter_prunes_partitions(stored):
    calendar = stored.silver_calendar
    city_filter = partition_filter_from_rows(
        calendar.where("city = '007'"), tables.SNAPSHOT_KEY
    )
    plan = get_executed_plan(calendar.where(city_filter))
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_join_totals_uses_skew_join_when_too_large_to_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = join_totals(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 200_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_join_small_totals_broadcasts_only_below_threshold(spark, setting):
    df = spark.range(5_000_000).selectExpr("id", "id % 3 AS key")
    joined_df = join_small_totals(df, df.groupBy("key").count(), ["key"])
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    setting("spark.sql.autoBroadcastJoinThreshold", 10)
    assert "Broadcast" not in get_executed_plan(joined_df.select("*"))


def test_null_safe_key_matching_avoids_nested_loop_joins(stored):
    listings = stored.silver_listings
    key = tables.SILVER_LISTINGS.key
    for operator in (keyed_diff, upsert):
        assert not re.search(
            "NestedLoop|Cartesian", get_executed_plan(operator(listings, listings, key))
        )


def test_clean_calendar_keeps_latest_record_for_heavily_duplicated_key(spark):
    bronze = spark.range(100_000).selectExpr(
        "CAST(NULL AS STRING) AS listing_id",
        "'2025-03-01' AS date",
        "'t' AS available",
        "CAST(id AS STRING) AS minimum_nights",
        "'30' AS maximum_nights",
        "'alba' AS _source_city",
        "'2025-Q1' AS _source_quarter",
        "format_string('2025-01-05T10:00:00.%06d', id) AS _ingested_at",
    )
    assert [row.minimum_nights for row in silver.clean_calendar(bronze).collect()] == [
        99_999
    ]


def test_top_hosts_apply_group_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(reports.top_hosts_by_booked_nights(spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_preview_avoids_global_sort(stored):
    plan = get_executed_plan(
        profiling.preview(stored.silver_calendar, tables.SILVER_CALENDAR.key)
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
