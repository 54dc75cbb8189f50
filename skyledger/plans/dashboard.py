"""Reports for individual dashboard panels. Each materializes the datasets it needs and queries them.

To serve many panels or filter selections, build once and use ``skyledger.jobs.serve`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import dashboard, fleet, revenue, traffic
from skyledger.analytics.dashboard import DashboardFilters
from skyledger.jobs.outputs import publish, publish_all
from skyledger.jobs.serve import PreparedData
from skyledger.plans.airline import AirlineDataset
from skyledger.session import run_concurrently

FROM_EUROPE = DashboardFilters(continent="Europe")
MEDIUM_HAUL_FROM_EUROPE = DashboardFilters(continent="Europe", distance_band="medium")
MEDIUM_HAUL_AIRBUS = DashboardFilters(distance_band="medium", model_family="Airbus")
SHORT_HAUL_OTHER_MAKERS = DashboardFilters(distance_band="short", model_family="Other")


def dashboard_filter_options(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the available values for the continent, distance band and aircraft family filters."""
    return dashboard.filter_options(
        AirlineDataset(spark, raw_dir, work_dir).stored_master()
    )


def dashboard_kpis(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = MEDIUM_HAUL_AIRBUS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the KPIs for the given filters."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    run_concurrently(
        spark,
        airline.stored_master,
        lambda: publish_all(
            airline.output,
            revenue.build_revenue_outputs(*airline.tables("tickets", "routes")),
        ),
    )
    return PreparedData.open(airline.processed, airline.output).kpis(filters)


def dashboard_kpi_cards(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = DashboardFilters(),
    work_dir: str | None = None,
) -> DataFrame:
    """Return the five KPI cards, formatted for display."""
    master, route_revenue = _store_master_and_route_revenue(
        AirlineDataset(spark, raw_dir, work_dir)
    )
    return dashboard.build_kpi_cards(filters.view(master), route_revenue)


def dashboard_kpis_all_filters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of the three filters, so that serving a page is only a lookup."""
    airline = AirlineDataset(spark, raw_dir)
    return dashboard.compute_kpis_for_all_filters(
        airline.master(), _compute_route_revenue(airline)
    )


def dashboard_top_routes(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = FROM_EUROPE,
    n: int = 10,
    work_dir: str | None = None,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the busiest routes among the filtered flights."""
    return dashboard.top_routes(
        filters.view(AirlineDataset(spark, raw_dir, work_dir).stored_master()),
        n,
        lowest_first,
    )


def dashboard_continent_volume(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = SHORT_HAUL_OTHER_MAKERS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the flight count and kilometres flown per origin continent for the filtered flights."""
    return traffic.flights_by_continent(
        filters.view(AirlineDataset(spark, raw_dir, work_dir).stored_master())
    )


def dashboard_top_aircraft(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = MEDIUM_HAUL_FROM_EUROPE,
    n: int = 10,
    work_dir: str | None = None,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the top aircraft by filtered flight count, with their age and hours since overhaul."""
    filtered_flights = filters.view(
        AirlineDataset(spark, raw_dir, work_dir).stored_master()
    )
    return dashboard.get_top_aircraft(filtered_flights, n, lowest_first=lowest_first)


def dashboard_aircraft_maintenance(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = FROM_EUROPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the age and hours since overhaul of every aircraft in the filtered flights."""
    return fleet.compute_maintenance_status(
        filters.view(AirlineDataset(spark, raw_dir, work_dir).stored_master())
    )


def dashboard_route_revenue_detail(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = FROM_EUROPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the top 100 routes by revenue among those with a flight matching the filters."""
    master, route_revenue = _store_master_and_route_revenue(
        AirlineDataset(spark, raw_dir, work_dir)
    )
    return dashboard.route_revenue_detail(filters.view(master), route_revenue)


def dashboard_top_revenue_routes(
    spark: SparkSession,
    raw_dir: str,
    filters: DashboardFilters = MEDIUM_HAUL_AIRBUS,
    n: int = 10,
    work_dir: str | None = None,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the highest-revenue routes matching the filters, labelled for a bar chart."""
    master, route_revenue = _store_master_and_route_revenue(
        AirlineDataset(spark, raw_dir, work_dir)
    )
    return dashboard.get_top_revenue_routes(
        filters.view(master), route_revenue, n, lowest_first
    )


def dashboard_revenue_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Format each route's name, ticket count and revenue as labels and compact numbers, such as $1.76M."""
    return dashboard.format_revenue_labels(
        _compute_route_revenue(AirlineDataset(spark, raw_dir))
    )


def _compute_route_revenue(airline: AirlineDataset) -> DataFrame:
    return revenue.aggregate_by_route(*airline.tables("tickets", "routes"))


def _store_master_and_route_revenue(airline: AirlineDataset) -> list[DataFrame]:
    return run_concurrently(
        airline.spark,
        airline.stored_master,
        lambda: publish(
            airline.output, "revenue_by_route", _compute_route_revenue(airline)
        ),
    )
