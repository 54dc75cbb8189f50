"""Reports on routes, the network and the fleet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import fleet, network, route_review, traffic
from skyledger.analytics.fleet import FleetFilters, FleetThresholds
from skyledger.analytics.route_review import ReviewThresholds
from skyledger.analytics.traffic import NetworkFilters
from skyledger.jobs.outputs import publish
from skyledger.operators.filters import Between
from skyledger.plans.airline import AirlineDataset
from skyledger.rules import AS_OF_DATE

OLDER_LARGE_AIRCRAFT = FleetFilters(
    total_seats=Between(low=60),
    build_year=Between(high=2015),
    maintenance_flight_hours=Between(low=1000),
)
FREQUENT_LONGER_ROUTES_FROM_EUROPE = NetworkFilters(
    origin_continent="Europe",
    distance=Between(low=1000),
    frequency=("daily", "weekdays"),
)


def flights_by_route(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the flight count, mean distance and mean duration per route."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        airline.output,
        "flights_by_route",
        traffic.aggregate_flights_by_route(airline.master()),
    )


def flights_by_continent(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the flight count and kilometres flown per origin continent."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        airline.output,
        "flights_by_continent",
        traffic.flights_by_continent(airline.master()),
    )


def fleet_usage(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the flight count and kilometres flown per aircraft."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        airline.output, "fleet_usage", fleet.compute_fleet_usage(airline.master())
    )


def fleet_maintenance(
    spark: SparkSession, raw_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the age, hours since overhaul and lifetime distance of each aircraft that has flights."""
    airline = AirlineDataset(spark, raw_dir, work_dir)
    return publish(
        airline.output,
        "fleet_maintenance",
        fleet.compute_maintenance_status(airline.master()),
    )


def route_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count routes and flights by distance band and by the domestic and same-continent flags."""
    return traffic.compute_route_mix(AirlineDataset(spark, raw_dir).master())


def flights_by_time_slot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the flight count and mean duration by month, weekday, hour and weekend flag."""
    return traffic.aggregate_flights_by_time_slot(
        AirlineDataset(spark, raw_dir).table("flights")
    )


def route_yield(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each route's flight and ticket counts, revenue per kilometre and ticket value per flight minute."""
    return traffic.compute_route_yield(
        *AirlineDataset(spark, raw_dir).tables("routes", "flights", "tickets")
    )


def route_filtered_yield(
    spark: SparkSession,
    raw_dir: str,
    filters: NetworkFilters = FREQUENT_LONGER_ROUTES_FROM_EUROPE,
) -> DataFrame:
    """Return the yield of routes matching the network view's continent, distance and frequency filters."""
    routes, airports, flights, tickets = AirlineDataset(spark, raw_dir).tables(
        "routes", "airports", "flights", "tickets"
    )
    return traffic.compute_route_yield(
        filters.on_routes(routes, airports, flights), flights, tickets
    )


def route_network_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the flown routes as map edges between airports, with coordinates and flight counts."""
    return traffic.build_network_map(
        *AirlineDataset(spark, raw_dir).tables("flights", "routes", "airports")
    )


def route_review_recommendations(
    spark: SparkSession, raw_dir: str, limits: ReviewThresholds = ReviewThresholds()
) -> DataFrame:
    """Return a fare or capacity recommendation per route, with the supporting load, yield and tax metrics."""
    tables = AirlineDataset(spark, raw_dir).tables(
        "tickets", "flights", "routes", "airplanes", "airports"
    )
    return route_review.with_recommendations(
        route_review.compute_route_indicators(*tables), limits
    )


def route_leg_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each route's first leg, depth and cumulative distance, or the reason its leg chain is broken."""
    return network.resolve_leg_chains(AirlineDataset(spark, raw_dir).table("routes"))


def airport_connections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the minimum leg count and shortest distance between airports, using only routes with flights."""
    return network.connections(
        *AirlineDataset(spark, raw_dir).tables("routes", "flights")
    )


def airport_hub_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score airports by PageRank, weighting each connection by tickets sold."""
    return network.compute_airport_pagerank(
        *AirlineDataset(spark, raw_dir).tables("tickets", "routes")
    )


def capacity_by_model_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return seat capacity by cabin for each aircraft model and route."""
    return fleet.compute_capacity_by_model_route(
        *AirlineDataset(spark, raw_dir).tables("flights", "airplanes")
    )


def flight_load_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each flight's load factor (tickets per seat) to identify empty and oversold flights."""
    return fleet.compute_load_factors(
        *AirlineDataset(spark, raw_dir).tables("flights", "airplanes", "tickets")
    )


def fleet_fuel_estimate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate fuel usage, hours and distance per aircraft, per model and for the whole fleet."""
    return fleet.estimate_fuel_usage(
        *AirlineDataset(spark, raw_dir).tables("flights", "routes", "airplanes")
    )


def fleet_review_list(
    spark: SparkSession, raw_dir: str, limits: FleetThresholds = FleetThresholds()
) -> DataFrame:
    """Return the aircraft due for review based on flight hours, takeoffs or utilization."""
    return fleet.get_aircraft_due_for_review(
        *AirlineDataset(spark, raw_dir).tables("airplanes", "flights"), limits
    )


def fleet_use_since_check(
    spark: SparkSession, raw_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the days, flights, hours and distance each aircraft has accumulated since its last two checks."""
    return fleet.compute_usage_since_checks(
        *AirlineDataset(spark, raw_dir).tables("airplanes", "flights", "routes"), as_of
    )


def seat_capacity_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count aircraft and flights by model and seat capacity, in bins of 10 seats."""
    return fleet.build_seat_capacity_histogram(
        *AirlineDataset(spark, raw_dir).tables("airplanes", "flights")
    )


def fleet_filtered_summary(
    spark: SparkSession, raw_dir: str, filters: FleetFilters = OLDER_LARGE_AIRCRAFT
) -> DataFrame:
    """Summarize aircraft, flights, seats, age and fuel burn per model after applying the fleet view's filters."""
    return fleet.summarize_by_model(
        *AirlineDataset(spark, raw_dir).tables("airplanes", "flights"), filters
    )
