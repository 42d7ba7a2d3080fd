"""Test reading published global temp views from other sessions in the same Spark application."""

import pytest

from quarterhouse.jobs import histories, maintenance, serving, star
from quarterhouse.jobs.queries import gold_star_schema
from quarterhouse.plans import tables
from quarterhouse.plans.layers import Layers
from quarterhouse.plans.warehouse import Warehouse
from tests.compare import assert_tables_equal, run_reference_sql, sorted_rows
from tests.made_up import listing_row, calendar_row, write_extracts

LOOKUP = [{"neighbourhood": "Docks", "_source_city": "alba"}]
LISTING_ATTRIBUTES = {"neighbourhood_cleansed": "Docks", "price": "$5"}
OLD_EXTRACTS = [listing_row("1", host_is_superhost="t", **LISTING_ATTRIBUTES)], [
    calendar_row("1", "2025-03-01")
]
NEW_EXTRACTS = (
    [
        listing_row("1", "2025-Q2", host_is_superhost="f", **LISTING_ATTRIBUTES),
        listing_row("2", _source_city="bora"),
    ],
    [calendar_row("1", "2025-03-03", "2025-Q2")],
)


@pytest.fixture
def views(spark, tmp_path, warehouse) -> list[str]:
    gold_star_schema(
        spark, write_extracts(tmp_path / "old", *OLD_EXTRACTS, LOOKUP), warehouse.path
    )
    histories.load_histories(warehouse)
    return serving.publish_views(warehouse)


def assert_views_match_sql(session, views: list[str], data_dir: str) -> None:
    for view in views:
        view_df = session.sql(f"SELECT * FROM {view}")
        assert_tables_equal(
            view_df,
            run_reference_sql(data_dir, view.partition("vw_")[2]).select(
                view_df.columns
            ),
        )


def test_views_reflect_writes_from_any_session(spark, tmp_path, warehouse, views):
    reader_session = spark.newSession()
    writer_session = spark.newSession()
    assert len(views) == 12 and not reader_session.catalog.tableExists("vw_dim_host")
    assert_views_match_sql(reader_session, views, str(tmp_path / "old"))

    new_layers = Layers(writer_session, write_extracts(tmp_path / "new", *NEW_EXTRACTS))
    star.take_in(
        Warehouse(writer_session, warehouse.path),
        new_layers.bronze_listings,
        new_layers.bronze_calendar,
    )
    maintenance.compact_gold(warehouse)

    combined_dir = write_extracts(
        tmp_path / "whole",
        OLD_EXTRACTS[0] + NEW_EXTRACTS[0],
        OLD_EXTRACTS[1] + NEW_EXTRACTS[1],
        LOOKUP,
    )
    assert_views_match_sql(reader_session, views, combined_dir)
    selected_views = ["global_temp.vw_dim_date", "global_temp.vw_dim_host"]
    assert sorted_rows(
        serving.get_view_freshness(spark.newSession(), selected_views, by_city=True)
    ) == [
        ("vw_dim_date", None, 3, None),
        ("vw_dim_host", "alba", 2, "2025-Q2"),
        ("vw_dim_host", "bora", 1, "2025-Q1"),
    ]


def test_views_reflect_only_committed_writes_to_published_warehouse(
    spark, warehouse, views, stop_writes
):
    def count_hosts() -> int:
        return spark.newSession().table("global_temp.vw_dim_host").count()

    empty_df = warehouse.read(tables.DIM_HOST).limit(0)
    other_warehouse = Warehouse(spark)
    with stop_writes(warehouse.table(tables.DIM_HOST)):
        warehouse.store(tables.DIM_HOST, empty_df)
    other_warehouse.store(tables.DIM_HOST, empty_df)
    serving.register_base_view(other_warehouse, tables.DIM_HOST)
    assert count_hosts() == 1

    warehouse.store(tables.DIM_HOST, empty_df)
    assert count_hosts() == 0
