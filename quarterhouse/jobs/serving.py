"""SQL views over the gold tables: six base views, and six business views built on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.operators.unions import union_strict
from quarterhouse.plans import tables
from quarterhouse.plans.tables import TableSpec
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.reports import hosts, market, occupancy
from quarterhouse.session import map_in_parallel

SERVED_TABLES = (
    tables.FACT_LISTING_SNAPSHOT,
    tables.FACT_CALENDAR_AVAILABILITY,
    tables.DIM_LISTING,
    tables.DIM_HOST,
    tables.DIM_NEIGHBOURHOOD,
    tables.DIM_DATE,
)

_LISTING_NEIGHBOURHOOD_TABLES = (tables.FACT_LISTING_SNAPSHOT, tables.DIM_NEIGHBOURHOOD)

# Maps each business view to its report function and the tables whose base views it reads.
BUSINESS_VIEWS: dict[str, tuple[Callable[..., DataFrame], tuple[TableSpec, ...]]] = {
    "vw_avg_price_by_neighbourhood": (
        market.avg_price_by_neighbourhood,
        _LISTING_NEIGHBOURHOOD_TABLES,
    ),
    "vw_superhost_status_changes": (hosts.superhost_status_changes, (tables.DIM_HOST,)),
    "vw_occupancy_rate_by_city": (
        occupancy.by_city,
        (tables.FACT_CALENDAR_AVAILABILITY,),
    ),
    "vw_room_type_mix_by_city": (
        market.room_type_mix_by_city,
        (tables.FACT_LISTING_SNAPSHOT,),
    ),
    "vw_top_neighbourhoods_by_listing_count": (
        market.top_neighbourhoods,
        _LISTING_NEIGHBOURHOOD_TABLES,
    ),
    "vw_city_comparison_summary": (
        market.city_comparison_summary,
        (tables.FACT_LISTING_SNAPSHOT,),
    ),
}

# Columns that can hold a row's quarter, in order of precedence.
QUARTER_COLUMNS = ("quarter_label", "effective_start_quarter", "current_status_as_of")

# Serializes view refreshes: tables are written concurrently, and a business view may read two of them.
_view_definition_lock = Lock()


def register_base_view(warehouse: Warehouse, spec: TableSpec) -> str:
    """Register a view of a table with its declared schema, or its stored schema if it declares none."""
    return _register_with_refresh(warehouse, [spec], [], "")[0]


def register_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the twelve views in the warehouse's session, and return their names.

    The views refresh after every write by this application. Register them again to pick up writes
    from another application.
    """
    return _register_with_refresh(warehouse, SERVED_TABLES, list(BUSINESS_VIEWS), "")


def publish_views(warehouse: Warehouse) -> list[str]:
    """Like `register_views`, but for all current and future sessions of the application.

    The views are in Spark's global temp database, e.g. `global_temp.vw_dim_host`. Readers query
    them by name and never need to register or refresh them. Each query sees every table either
    before or after a write, never partway through. Only one warehouse can be published at a time.
    """
    database = warehouse.spark.conf.get("spark.sql.globalTempDatabase")
    return _register_with_refresh(
        warehouse, SERVED_TABLES, list(BUSINESS_VIEWS), f"{database}."
    )


def describe_views(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """Return each view's row count and column names, queried through SQL."""
    return union_strict(
        spark.sql(
            "SELECT :view AS view_name, count(*) AS row_count, :columns AS column_names "
            "FROM IDENTIFIER(:view)",
            {"view": view, "columns": ",".join(spark.table(view).columns)},
        )
        for view in views
    )


def get_view_freshness(
    spark: SparkSession, views: Sequence[str], by_city: bool = False
) -> DataFrame:
    """Return each view's current row count and latest quarter (if any), queried through SQL.

    With `by_city`, return one row per view and city. City is null for views without that column.
    """

    def query_freshness(view: str) -> DataFrame:
        def resolve_column(*candidates: str) -> str:
            return next(
                (name for name in candidates if name in columns), "string(NULL)"
            )

        columns = spark.table(view).columns
        city_expr, group_by = (
            (f"{resolve_column('city')} AS city,", "GROUP BY 2")
            if by_city
            else ("", "")
        )
        return spark.sql(
            f"SELECT :name AS view_name, {city_expr} count(*) AS row_count, "
            f"max({resolve_column(*QUARTER_COLUMNS)}) AS latest_quarter FROM IDENTIFIER(:view) {group_by}",
            {"view": view, "name": view.rpartition(".")[2]},
        )

    return union_strict(map(query_freshness, views))


SNAPSHOT_KPIS_SQL = """
WITH priced AS (
    SELECT city, quarter_label, count(*) AS n FROM vw_avg_price_by_neighbourhood GROUP BY ALL
), changes AS (
    SELECT city, current_status_as_of AS quarter_label, count(*) AS n
    FROM vw_superhost_status_changes GROUP BY ALL
), versions AS (
    SELECT city, effective_start_quarter AS quarter_label, count(*) AS n
    FROM vw_dim_listing GROUP BY ALL
)
SELECT city, quarter_label, total_listings, avg_price, superhost_count,
       total_listing_days, occupancy_rate,
       coalesce(priced.n, 0) AS priced_neighbourhoods,
       coalesce(changes.n, 0) AS status_changes,
       coalesce(versions.n, 0) AS listing_versions
FROM vw_city_comparison_summary
LEFT JOIN vw_occupancy_rate_by_city USING (city, quarter_label)
LEFT JOIN priced USING (city, quarter_label)
LEFT JOIN changes USING (city, quarter_label)
LEFT JOIN versions USING (city, quarter_label)
"""


def query_snapshot_kpis(spark: SparkSession) -> DataFrame:
    """Query the registered views for the dashboard's KPIs per snapshot."""
    return spark.sql(SNAPSHOT_KPIS_SQL)


def _base_view_name(spec: TableSpec) -> str:
    return f"vw_{spec.name}"


def _register_with_refresh(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    business_views: Sequence[str],
    namespace: str,
) -> list[str]:
    """Register views, and refresh a table's base view and dependent `business_views` after each write.

    An empty `namespace` scopes the views to the warehouse's own session.
    """
    for spec in specs:
        dependent_views = [
            name for name in business_views if spec in BUSINESS_VIEWS[name][1]
        ]
        refresh_views = partial(
            _define_views, warehouse, [spec], dependent_views, namespace
        )
        warehouse.table(spec).watch(
            (namespace or warehouse.spark, _base_view_name(spec)), refresh_views
        )
    _define_views(warehouse, specs, business_views, namespace)
    return [
        namespace + name for name in (*map(_base_view_name, specs), *business_views)
    ]


def _define_views(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    business_views: Sequence[str],
    namespace: str,
) -> None:
    spark = warehouse.spark

    def create_view(df: DataFrame, name: str) -> None:
        (df.createOrReplaceGlobalTempView if namespace else df.createOrReplaceTempView)(
            name
        )

    def define_base_view(spec: TableSpec) -> None:
        create_view(spec.conform(warehouse.read(spec)), _base_view_name(spec))

    def define_business_view(name: str) -> None:
        build_report, sources = BUSINESS_VIEWS[name]
        create_view(
            build_report(
                *(spark.table(namespace + _base_view_name(spec)) for spec in sources)
            ),
            name,
        )

    with _view_definition_lock:
        map_in_parallel(spark, define_base_view, specs)
        map_in_parallel(spark, define_business_view, business_views)
