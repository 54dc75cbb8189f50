"""Flight counts by route, continent and time, and route revenue per distance flown.

Functions that take the master table also accept its ``count_flights`` pre-aggregation and return the same results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.sales import aggregate_sales
from skyledger.functions.measures import divide_if_positive, total
from skyledger.operators.filters import FilterValue, apply_filters, is_open
from skyledger.operators.joins import semi_join, lookup

MASTER_ROUTE_COLUMNS = ("route_code", "route_origin", "route_destination")

# Maps each departure time dimension to its column in the enriched flights table.
TIME_SLOT_COLUMNS = {
    "month": "departure_month",
    "weekday": "departure_weekday",
    "hour": "departure_hour",
    "weekend": "is_weekend",
}


@dataclass(frozen=True)
class NetworkFilters:
    """Filters for the network view. Each accepts a value, a list or a ``Between``; unset filters are ignored.

    All filters apply to routes: ``frequency`` matches routes with at least one flight of that frequency.
    """

    route_code: FilterValue = None
    distance: FilterValue = None
    origin_continent: FilterValue = None
    destination_continent: FilterValue = None
    frequency: FilterValue = None

    def on_routes(
        self, routes: DataFrame, airports: DataFrame, flights: DataFrame
    ) -> DataFrame:
        filtered = apply_filters(
            routes, {"route_code": self.route_code, "distance": self.distance}
        )
        for endpoint, continent in (
            ("origin", self.origin_continent),
            ("destination", self.destination_continent),
        ):
            if not is_open(continent):
                filtered = semi_join(
                    filtered,
                    endpoint,
                    apply_filters(airports, {"continent": continent}),
                    "iata_code",
                )
        if is_open(self.frequency):
            return filtered
        return semi_join(
            filtered,
            "route_code",
            apply_filters(flights, {"frequency": self.frequency}),
        )


def flight_weight_sql(flights: DataFrame) -> str:
    """Return a SQL expression for the number of flights each row represents."""
    return "total_flights" if "total_flights" in flights.columns else "1L"


def count_flights(
    flights: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``total_flights`` and any extra aggregates per group."""
    flight_count = F.expr(f"sum({flight_weight_sql(flights)}) AS total_flights")
    return flights.groupBy(*keys).agg(
        flight_count, *(agg.alias(name) for name, agg in extra_aggs.items())
    )


def sum_distance_flown(master: DataFrame) -> Column:
    """Return an aggregate expression for the total kilometres flown."""
    return total(F.expr(f"{flight_weight_sql(master)} * route_distance"))


def aggregate_flights_by_route(master: DataFrame) -> DataFrame:
    """Aggregate flight count, average distance and average planned duration by route."""
    weight_sql = flight_weight_sql(master)

    def weighted_avg(column: str) -> Column:
        return F.expr(
            f"double(sum({weight_sql} * {column}) / sum(if({column} IS NULL, NULL, {weight_sql})))"
        )

    return count_flights(
        master,
        *MASTER_ROUTE_COLUMNS,
        avg_distance_km=weighted_avg("route_distance"),
        avg_duration_min=weighted_avg("route_flight_minutes"),
    )


def flights_by_continent(master: DataFrame) -> DataFrame:
    """Aggregate flight count and kilometres flown by origin continent."""
    return count_flights(
        master, "origin_continent", total_distance_km=sum_distance_flown(master)
    )


def compute_route_mix(master: DataFrame) -> DataFrame:
    """Count flights and routes by distance band and by the domestic and same-continent flags.

    The unpartitioned window for the shares runs on the aggregated result, which has at most nine rows per band.
    """
    group_keys = (
        F.col("route_distance_band").alias("distance_band"),
        "is_domestic_route",
        "is_same_continent_route",
    )
    route_mix = count_flights(
        master, *group_keys, n_routes=F.count_distinct("route_code")
    )
    return route_mix.withColumn(
        "flight_share",
        F.col("total_flights") / F.sum("total_flights").over(Window.partitionBy()),
    )


def aggregate_flights_by_time_slot(flights: DataFrame) -> DataFrame:
    """Count enriched flights and average their duration by month, weekday, hour and weekend flag in one pass."""
    stack_args = ", ".join(
        f"'{dimension}', int({column})"
        for dimension, column in TIME_SLOT_COLUMNS.items()
    )
    return (
        flights.groupBy(*TIME_SLOT_COLUMNS.values())
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("count(scheduled_duration_minutes) AS timed"),
            F.expr("sum(scheduled_duration_minutes) AS minutes"),
        )
        .selectExpr(
            f"stack({len(TIME_SLOT_COLUMNS)}, {stack_args}) AS (dimension, slot)",
            "flights",
            "timed",
            "minutes",
        )
        .groupBy("dimension", "slot")
        .agg(
            F.expr("sum(flights) AS total_flights"),
            F.expr("try_divide(sum(minutes), sum(timed)) AS avg_duration_minutes"),
        )
    )


def compute_route_yield(
    routes: DataFrame, flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute each route's flights, tickets, revenue per kilometre and average ticket value per flight minute.

    Flights and tickets are aggregated separately to avoid join fan-out.
    """
    return (
        routes.join(count_flights(flights, "route_code"), "route_code", "left")
        .join(aggregate_sales(tickets, "route_code"), "route_code", "left")
        .fillna(0, ["total_flights", "n_tickets", "total_revenue"])
        .select(
            "route_code",
            "origin",
            "destination",
            "distance",
            "flight_minutes",
            "total_flights",
            "n_tickets",
            "total_revenue",
            "avg_ticket_value",
            divide_if_positive("total_revenue", "distance").alias("revenue_per_km"),
            F.expr(
                "if(flight_minutes > 0, avg_ticket_value / flight_minutes, NULL) AS fare_per_minute"
            ),
        )
    )


def build_network_map(
    flights: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per flown airport pair with known coordinates, with its flight count and departure range."""
    geocoded_airports = airports.dropna(subset=["latitude", "longitude"])
    coordinate_columns = [
        f"{endpoint}_{axis}"
        for endpoint in ("origin", "destination")
        for axis in ("latitude", "longitude")
    ]
    return (
        flights.groupBy("route_code")
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("min(departure) AS earliest"),
            F.expr("max(departure) AS latest"),
        )
        .join(routes, "route_code")
        .transform(lookup, geocoded_airports, "origin", "iata_code", "origin_")
        .transform(
            lookup, geocoded_airports, "destination", "iata_code", "destination_"
        )
        .dropna(subset=coordinate_columns)
        .groupBy("origin", "destination", *coordinate_columns)
        .agg(
            F.expr("sum(flights) AS total_flights"),
            F.expr("count(DISTINCT route_code) AS n_routes"),
            F.expr("min(earliest) AS first_departure"),
            F.expr("max(latest) AS last_departure"),
        )
    )
