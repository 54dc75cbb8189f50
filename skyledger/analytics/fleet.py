"""Fleet utilization metrics: flights, seat capacity, load factor, fuel and maintenance."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.sales import aggregate_sales
from skyledger.analytics.traffic import count_flights, sum_distance_flown
from skyledger.functions.measures import total
from skyledger.operators.filters import FilterValue, apply_filters, matches_filter
from skyledger.operators.joins import null_safe_join, with_totals
from skyledger.operators.ranking import aggregate_subtotals
from skyledger.rules import AS_OF_DATE
from skyledger.schemas import FLIGHT_KEY

# Master table columns that describe an aircraft's age and usage.
MASTER_AIRCRAFT_COLUMNS = (
    "airplane",
    "airplane_model",
    "airplane_build_date",
    "airplane_maintenance_flight_hours",
    "airplane_total_flight_distance",
)


@dataclass(frozen=True)
class FleetFilters:
    """Filters for the fleet view. Each accepts a value, a list or a ``Between``; unset filters are ignored."""

    aircraft_registration: FilterValue = None
    model: FilterValue = None
    model_family: FilterValue = None
    total_seats: FilterValue = None
    maintenance_flight_hours: FilterValue = None
    build_year: FilterValue = None

    def on_airplanes(self, airplanes: DataFrame) -> DataFrame:
        column_filters = {
            name: value for name, value in vars(self).items() if name != "build_year"
        }
        return apply_filters(airplanes, column_filters).where(
            matches_filter(F.year("build_date"), self.build_year)
        )


@dataclass(frozen=True)
class FleetThresholds:
    """Review thresholds: hours and takeoffs since overhaul, and flight count relative to the fleet mean."""

    hours: float = 4000
    takeoffs: int = 2000
    use_ratio: float = 2


def aircraft_age(build_date: Column | str, year: int = AS_OF_DATE.year) -> Column:
    """Return the number of calendar years from the build year to ``year``."""
    return year - F.year(build_date)


def compute_fleet_usage(master: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute flight count and kilometres flown per aircraft, plus any ``extra_aggs``."""
    return count_flights(
        master,
        "airplane",
        "airplane_model",
        total_distance_km=sum_distance_flown(master),
        **extra_aggs,
    )


def compute_maintenance_status(
    master: DataFrame, year: int = AS_OF_DATE.year
) -> DataFrame:
    """Return hours since overhaul, lifetime distance and age in ``year`` for each aircraft with flights."""
    aircraft = master.select(*MASTER_AIRCRAFT_COLUMNS).distinct()
    return aircraft.withColumn(
        "aircraft_age_years", aircraft_age("airplane_build_date", year)
    )


def with_aircraft(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Left join the aircraft columns on ``airplane``; they are null for unmatched aircraft."""
    return flights.join(airplanes, F.expr("airplane = aircraft_registration"), "left")


def with_flight_counts(airplanes: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``total_flights`` to every aircraft, using 0 for aircraft with no flights."""
    counts = count_flights(flights, "airplane").withColumnRenamed(
        "airplane", "aircraft_registration"
    )
    return airplanes.join(counts, "aircraft_registration", "left").fillna(
        0, ["total_flights"]
    )


def compute_capacity_by_model_route(
    flights: DataFrame, airplanes: DataFrame
) -> DataFrame:
    """Compute seat capacity by cabin per aircraft model and route. Unmatched aircraft contribute no seats."""
    seat_columns = {
        f"{cabin}_seats": f"seats_{cabin}"
        for cabin in ("business", "premium", "economy")
    }
    return (
        with_aircraft(flights.groupBy("airplane", "route_code").count(), airplanes)
        .groupBy("model", "route_code")
        .agg(
            F.expr("sum(count) AS total_flights"),
            F.expr("count(DISTINCT airplane) AS n_aircraft"),
            *(
                total(F.expr(f"count * {source_column}")).alias(output_column)
                for output_column, source_column in seat_columns.items()
            ),
            total(F.expr("count * total_seats")).alias("total_seats"),
        )
        .selectExpr("*", "total_seats / total_flights AS seats_per_flight")
    )


def compute_load_factors(
    flights: DataFrame, airplanes: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute each flight's load factor (tickets / seats), or null if its seat count is unknown.

    The null-safe join adds a shuffle of the per-flight totals. Without that shuffle after the
    aggregation, Spark could not split a skewed join key shared by many flight rows.
    """
    sales = aggregate_sales(tickets, *FLIGHT_KEY).dropna(subset=list(FLIGHT_KEY))
    return (
        null_safe_join(with_aircraft(flights, airplanes), sales, FLIGHT_KEY, "left")
        .fillna(0, ["n_tickets", "total_revenue"])
        .selectExpr(
            *FLIGHT_KEY,
            "airplane",
            "total_seats",
            "n_tickets",
            "total_revenue",
            "if(total_seats > 0, n_tickets / total_seats, NULL) AS load_factor",
            "if(total_seats > 0, n_tickets > total_seats, NULL) AS is_oversold",
        )
    )


def estimate_fuel_usage(
    flights: DataFrame, routes: DataFrame, airplanes: DataFrame
) -> DataFrame:
    """Estimate distance, flight hours and fuel per aircraft, per model and for the whole fleet.

    Fuel is the aircraft's hourly burn rate times the route's planned duration. Flights missing either
    value add no fuel and are counted in ``unrated_flights``, which shows how much the estimate omits.
    """
    legs = (
        flights.groupBy("airplane", "route_code")
        .count()
        .join(routes, "route_code", "left")
    )
    return aggregate_subtotals(
        with_aircraft(legs, airplanes),
        {"aircraft": ["model", "airplane"], "model": ["model"], "fleet": []},
        total("count").alias("total_flights"),
        total(F.expr("count * distance")).alias("total_distance_km"),
        (total(F.expr("count * flight_minutes")) / 60).alias("flight_hours"),
        (
            total(F.expr("double(count) * flight_minutes * fuel_gallons_hour")) / 60
        ).alias("fuel_gallons"),
        total(
            F.expr("if(flight_minutes IS NULL OR fuel_gallons_hour IS NULL, count, 0)")
        ).alias("unrated_flights"),
    )


def get_aircraft_due_for_review(
    airplanes: DataFrame,
    flights: DataFrame,
    thresholds: FleetThresholds = FleetThresholds(),
) -> DataFrame:
    """Return the aircraft that meet or exceed any threshold, with one flag column per threshold."""
    conditions = {
        "high_hours": F.col("maintenance_flight_hours") >= thresholds.hours,
        "high_takeoffs": F.col("maintenance_takeoffs") >= thresholds.takeoffs,
        "heavy_use": F.col("use_ratio") >= thresholds.use_ratio,
    }
    flags = {
        flag: F.coalesce(condition, F.lit(False))
        for flag, condition in conditions.items()
    }
    return (
        with_flight_counts(airplanes, flights)
        .select(
            "aircraft_registration",
            "model",
            "maintenance_flight_hours",
            "maintenance_takeoffs",
            "total_flights",
        )
        .transform(
            with_totals, fleet_size=F.count("*"), fleet_flights=F.sum("total_flights")
        )
        .withColumn(
            "use_ratio", F.expr("try_divide(total_flights * fleet_size, fleet_flights)")
        )
        .drop("fleet_size", "fleet_flights")
        .withColumns(flags)
        .where(" OR ".join(flags))
    )


def compute_usage_since_checks(
    airplanes: DataFrame,
    flights: DataFrame,
    routes: DataFrame,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Compute days, flights, hours and kilometres from each aircraft's last A and B check to ``as_of``.

    Flights on the check date or on ``as_of`` are excluded, and the metrics are null without a check date.
    To avoid double-counting flights, duplicate registrations use their latest check dates and duplicate
    routes use their maximum duration and distance.
    """
    last_checks = (
        airplanes.where("aircraft_registration IS NOT NULL")
        .groupBy("aircraft_registration")
        .agg(
            F.expr("max(maintenance_last_acheck) AS A"),
            F.expr("max(maintenance_last_bcheck) AS B"),
        )
        .unpivot("aircraft_registration", ["A", "B"], "check_type", "last_check")
    )
    legs = routes.groupBy("route_code").agg(
        F.expr("greatest(max(flight_minutes), 0) AS minutes"),
        F.expr("greatest(max(distance), 0) AS km"),
    )
    daily_usage = (
        count_flights(
            flights, "airplane", "route_code", F.to_date("departure").alias("day")
        )
        .where(F.col("day") < as_of)
        .join(legs, "route_code", "left")
        .groupBy("airplane", "day")
        .agg(
            F.expr("sum(total_flights) AS n"),
            F.expr("sum(total_flights * minutes) AS minutes"),
            F.expr("sum(total_flights * km) AS km"),
        )
    )
    metrics = {
        "flights_since": total("n"),
        "hours_since": total("minutes") / 60,
        "distance_since_km": total("km"),
    }
    return (
        last_checks.join(
            daily_usage,
            F.expr("aircraft_registration = airplane AND day > last_check"),
            "left",
        )
        .groupBy(
            *last_checks.columns,
            F.datediff(F.lit(as_of), "last_check").alias("days_since"),
        )
        .agg(
            *(
                F.when(F.isnotnull("last_check"), metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def build_seat_capacity_histogram(
    airplanes: DataFrame, flights: DataFrame, bin_width: int = 10
) -> DataFrame:
    """Count aircraft and their flights per model and seat capacity bin."""
    seats = F.col("total_seats")
    return (
        with_flight_counts(airplanes, flights)
        .groupBy("model", (seats - F.pmod(seats, F.lit(bin_width))).alias("bin_start"))
        .agg(
            F.expr("count(*) AS n_aircraft"),
            F.expr("sum(total_flights) AS total_flights"),
        )
    )


def summarize_by_model(
    airplanes: DataFrame, flights: DataFrame, filters: FleetFilters = FleetFilters()
) -> DataFrame:
    """Summarize the filtered fleet by model: aircraft and flight counts, and mean seats, age, fuel burn and hours."""
    return (
        with_flight_counts(filters.on_airplanes(airplanes), flights)
        .groupBy("model")
        .agg(
            F.expr("count(*) AS n_aircraft"),
            F.expr("sum(total_flights) AS total_flights"),
            F.expr("avg(total_seats) AS avg_seats"),
            F.avg(aircraft_age("build_date")).alias("avg_age_years"),
            F.expr("avg(fuel_gallons_hour) AS avg_fuel_gallons_hour"),
            F.expr("avg(maintenance_flight_hours) AS avg_maintenance_flight_hours"),
        )
    )
