"""Reports on ticket revenue, demand and taxes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import assurance, demand, revenue, taxes, views
from skyledger.analytics.revenue import RevenueFilters
from skyledger.analytics.taxes import TaxFilters
from skyledger.jobs.outputs import publish, publish_view
from skyledger.models import fares, forecast
from skyledger.operators.filters import Between
from skyledger.plans.airline import AirlineDataset
from skyledger.rules import LAST_FULL_YEAR, UPPER_CABINS

EUROPEAN_LEISURE_VIEW = RevenueFilters(
    departure_date=Between(date(2024, 1, 1), date(2025, 6, 30)),
    cabin=("economy", "premium"),
    origin_continent="Europe",
    distance=Between(low=1000),
    tax_share=Between(0.05, 0.4),
)
UPPER_CABINS_FROM_EUROPE = RevenueFilters(
    departure_date=Between(date(2024, 1, 1), date(2025, 6, 30)),
    cabin=UPPER_CABINS,
    origin_continent="Europe",
)
HIGH_TAXES_IN_EUROPE = TaxFilters(continent="Europe", tax_percent=Between(10, 50))
ALL_REVENUE = RevenueFilters()
ALL_TAXES = TaxFilters()


def revenue_by_route(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str | None = None,
    filters: RevenueFilters = ALL_REVENUE,
) -> DataFrame:
    """Publish ticket count, revenue and mean fare per route, with its airports and distance band."""
    dataset = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        dataset.output,
        "revenue_by_route",
        revenue.aggregate_by_route(*_load_filtered_tables(dataset, filters, "routes")),
    )


def revenue_by_month(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str | None = None,
    filters: RevenueFilters = ALL_REVENUE,
) -> DataFrame:
    """Publish ticket count and revenue per departure month."""
    dataset = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        dataset.output,
        "revenue_by_month",
        revenue.aggregate_by_month(*_load_filtered_tables(dataset, filters)),
    )


def revenue_by_class(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str | None = None,
    filters: RevenueFilters = ALL_REVENUE,
) -> DataFrame:
    """Publish ticket count, revenue and mean fare per cabin class."""
    dataset = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        dataset.output,
        "revenue_by_class",
        revenue.aggregate_by_class(*_load_filtered_tables(dataset, filters)),
    )


def revenue_by_week(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> DataFrame:
    """Aggregate ticket count, revenue and mean ticket value by departure week."""
    return revenue.aggregate_by_week(
        *_load_filtered_tables(AirlineDataset(spark, raw_dir), filters)
    )


def revenue_month_trend(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> DataFrame:
    """Return monthly revenue as a time series, with year-over-year growth and year-to-date totals."""
    return revenue.compute_monthly_trend(
        revenue.aggregate_by_month(
            *_load_filtered_tables(AirlineDataset(spark, raw_dir), filters)
        )
    )


def revenue_route_cabin_matrix(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> DataFrame:
    """Pivot each route's revenue by cabin."""
    return revenue.pivot_route_revenue_by_cabin(
        *_load_filtered_tables(AirlineDataset(spark, raw_dir), filters)
    )


def revenue_by_city_pair(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> DataFrame:
    """Aggregate routes, tickets and revenue by origin and destination city."""
    return revenue.aggregate_by_city_pair(
        *_load_filtered_tickets_routes_airports(spark, raw_dir, filters)
    )


def revenue_place_matrix(
    spark: SparkSession,
    raw_dir: str,
    place: str = "continent",
    filters: RevenueFilters = ALL_REVENUE,
) -> DataFrame:
    """Build an origin-destination revenue matrix by continent, country or city for a heatmap."""
    return revenue.build_origin_destination_matrix(
        *_load_filtered_tickets_routes_airports(spark, raw_dir, filters), place
    )


def revenue_by_airport(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> DataFrame:
    """Aggregate departing and arriving tickets and revenue by airport, with coordinates for a map."""
    return revenue.aggregate_by_airport(
        *_load_filtered_tickets_routes_airports(spark, raw_dir, filters)
    )


def revenue_filtered_summary(
    spark: SparkSession,
    raw_dir: str,
    filters: RevenueFilters = EUROPEAN_LEISURE_VIEW,
    by: str = "destination_country",
) -> DataFrame:
    """Apply the revenue view filters and aggregate revenue by a route column (destination country by default)."""
    return revenue.summarize_filtered_revenue(
        *_load_filtered_tickets_routes_airports(spark, raw_dir), filters, by
    )


def revenue_view_build(
    spark: SparkSession,
    raw_dir: str,
    filters: RevenueFilters = UPPER_CABINS_FROM_EUROPE,
    output_dir: str | None = None,
    n: int = 10,
    period: str = "month",
    lowest_first: bool = False,
) -> DataFrame:
    """Build and publish all panels of the revenue view for the given filters."""
    tables = _load_filtered_tickets_routes_airports(spark, raw_dir)
    panels = views.build_revenue_view(
        *tables, filters, n=n, period=period, lowest_first=lowest_first
    )
    return publish_view(
        AirlineDataset(spark, raw_dir).views(output_dir), "revenue", panels
    )


def top_routes_per_continent(
    spark: SparkSession,
    raw_dir: str,
    n: int = 10,
    filters: RevenueFilters = ALL_REVENUE,
) -> DataFrame:
    """Return the top ``n`` routes by revenue per origin continent, with their share of that continent's revenue."""
    return revenue.top_routes_per_continent(
        *_load_filtered_tickets_routes_airports(spark, raw_dir, filters), n
    )


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile dashboard revenue against deduplicated ticket revenue, breaking down the difference per route."""
    return assurance.reconcile_revenue(
        *AirlineDataset(spark, raw_dir).tables("tickets", "routes", "flights")
    )


def fare_realization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare fares paid with the flights' list fares, per route and cabin."""
    return assurance.fare_realization(
        *AirlineDataset(spark, raw_dir).tables("tickets", "flights")
    )


def premium_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flag high-revenue, low-volume routes and low-revenue, high-volume routes."""
    return revenue.premium_routes(AirlineDataset(spark, raw_dir).table("tickets"))


def seasonal_demand_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Index each route's monthly demand against its own average, alongside the network-wide index."""
    return demand.seasonal_index(AirlineDataset(spark, raw_dir).table("tickets"))


def ticket_value_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute exact box plot statistics of ticket value per cabin."""
    return demand.compute_ticket_value_quartiles(
        AirlineDataset(spark, raw_dir).table("tickets")
    )


def approx_ticket_value_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate ticket value percentiles per route and cabin."""
    return demand.approx_ticket_value_percentiles(
        AirlineDataset(spark, raw_dir).table("tickets")
    )


def airport_tax_by_geography(
    spark: SparkSession, raw_dir: str, filters: TaxFilters = ALL_TAXES
) -> DataFrame:
    """Compare listed airport tax with the tax paid on departing tickets, by airport, country and continent."""
    tickets, routes, airports = _load_filtered_tickets_routes_airports(
        spark, raw_dir, filters.as_revenue_filters()
    )
    return taxes.aggregate_tax_by_geography(
        tickets, routes, filters.on_airports(airports)
    )


def route_tax_burden(
    spark: SparkSession, raw_dir: str, filters: TaxFilters = ALL_TAXES
) -> DataFrame:
    """Rank routes by tax as a share of revenue."""
    return taxes.rank_routes_by_tax_burden(
        *_load_filtered_tables(
            AirlineDataset(spark, raw_dir), filters.as_revenue_filters(), "routes"
        )
    )


def tax_share_distribution(
    spark: SparkSession, raw_dir: str, filters: TaxFilters = ALL_TAXES
) -> DataFrame:
    """Aggregate ticket count and value by cabin and tax share of the amount paid, in 5-percentage-point bins."""
    return taxes.compute_tax_share_distribution(
        *_load_filtered_tables(
            AirlineDataset(spark, raw_dir), filters.as_revenue_filters()
        )
    )


def tax_view_build(
    spark: SparkSession,
    raw_dir: str,
    filters: TaxFilters = HIGH_TAXES_IN_EUROPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish all panels of the tax view for the given filters."""
    panels = views.build_tax_view(
        *_load_filtered_tickets_routes_airports(spark, raw_dir), filters
    )
    return publish_view(AirlineDataset(spark, raw_dir).views(output_dir), "tax", panels)


def fare_distance_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit a linear trend of ticket amount on distance per cabin, giving a base amount and a rate per kilometre."""
    return fares.fit_distance_trend(
        *AirlineDataset(spark, raw_dir).tables("tickets", "routes")
    )


def expected_fare_model(
    spark: SparkSession, raw_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Compare a year's mean fares with predictions from a cabin, distance and season model trained on earlier years."""
    return fares.predict_fares(
        *AirlineDataset(spark, raw_dir).tables("tickets", "routes"), year
    )


def route_demand_forecast(
    spark: SparkSession, raw_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Forecast each route's monthly ticket count for ``year`` from the previous two years, alongside actuals."""
    return forecast.forecast_route_demand(
        AirlineDataset(spark, raw_dir).table("tickets"), year
    )


def _load_filtered_tickets_routes_airports(
    spark: SparkSession, raw_dir: str, filters: RevenueFilters = ALL_REVENUE
) -> list[DataFrame]:
    return _load_filtered_tables(
        AirlineDataset(spark, raw_dir), filters, "routes", "airports"
    )


def _load_filtered_tables(
    dataset: AirlineDataset, filters: RevenueFilters, *lookup_names: str
) -> list[DataFrame]:
    """Return the filtered tickets, followed by the filtered routes and the airports if requested, in that order."""
    if not filters.chooses_routes():
        tickets, *lookup_dfs = dataset.tables("tickets", *lookup_names)
        return [filters.on_tickets(tickets), *lookup_dfs]
    tickets, routes, airports = dataset.tables("tickets", "routes", "airports")
    return [*filters.in_view(tickets, routes, airports), airports][
        : 1 + len(lookup_names)
    ]
