"""Flag routes that need a pricing or capacity review, with the reasons for each.

Capacity is benchmarked against the network load factor. Fares are benchmarked against routes in the
same distance band, because a short route always earns more per kilometre than a long one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.fleet import with_aircraft
from skyledger.analytics.sales import aggregate_sales
from skyledger.functions.labels import band_label
from skyledger.functions.measures import (
    TICKET_TAX_SQL,
    sum_money,
    safe_divide,
    divide_if_positive,
)
from skyledger.operators.joins import with_totals
from skyledger.rules import DISTANCE_BANDS
from skyledger.schemas import FLIGHT_KEY
from skyledger.session import materialize


@dataclass(frozen=True)
class ReviewThresholds:
    """Thresholds for flagging a route. An index is the route's metric divided by its benchmark, so 1 is typical."""

    min_tickets: int = 30
    low_load_index: float = 0.75
    high_load_index: float = 1.25
    low_yield_index: float = 0.8
    high_yield_index: float = 1.25
    high_tax_share: float = 0.3


def compute_route_indicators(
    tickets: DataFrame,
    flights: DataFrame,
    routes: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Compute demand, load factor, yield and tax burden for every route code that has flights or tickets.

    Lookup tables are deduplicated on their join keys first to avoid double counting.
    """
    sales = aggregate_sales(
        tickets,
        "route_code",
        total_tax=sum_money(f"if(total_amount IS NULL, NULL, {TICKET_TAX_SQL})"),
        taxed_revenue=sum_money(f"if({TICKET_TAX_SQL} IS NULL, NULL, total_amount)"),
    )
    route_metrics = materialize(
        sales.join(_compute_route_capacity(flights, airplanes), "route_code", "full")
        .where("route_code IS NOT NULL")
        .fillna(0, ["total_flights", "n_tickets", "total_revenue"])
        .join(_get_route_attributes(routes, airports), "route_code", "left")
        .withColumn("priced_km", F.expr("double(n_prices) * distance"))
    )
    network_load = F.expr(
        "try_divide(sum(if(seats_offered > 0, n_tickets, NULL)), sum(seats_offered))"
    )
    return (
        route_metrics.transform(
            with_totals,
            "distance_band",
            peer_yield=safe_divide(F.sum("total_price"), F.sum("priced_km")),
        )
        .withColumn("network_load", route_metrics.agg(network_load).scalar())
        .withColumns(
            {
                "load_factor": divide_if_positive("n_tickets", "seats_offered"),
                "fare_per_km": safe_divide("total_price", "priced_km"),
            }
        )
        .select(
            "route_code",
            "origin",
            "destination",
            "distance_band",
            "total_flights",
            "seats_offered",
            "n_tickets",
            "total_revenue",
            "load_factor",
            F.expr("try_divide(load_factor, network_load) AS load_index"),
            "fare_per_km",
            F.expr("if(peer_yield > 0, fare_per_km / peer_yield, NULL) AS yield_index"),
            divide_if_positive("total_tax", "taxed_revenue").alias("tax_share"),
            "origin_airport_tax",
        )
    )


def with_recommendations(
    indicators: DataFrame, thresholds: ReviewThresholds = ReviewThresholds()
) -> DataFrame:
    """Add the first matching ``recommendation`` and all ``reasons`` to the ``compute_route_indicators`` output.

    Routes with fewer than ``min_tickets`` tickets skip the fare and tax checks, and also skip the load
    check unless they offered at least that many seats. When load or yield is flagged, ``seat_change``
    or ``fare_change`` (a fraction) is the adjustment needed to reach the benchmark at constant demand.
    """
    has_min_sales = F.col("n_tickets") >= thresholds.min_tickets
    has_min_volume = F.greatest("n_tickets", "seats_offered") >= thresholds.min_tickets
    is_high_load = has_min_volume & (F.col("load_index") >= thresholds.high_load_index)
    is_low_load = has_min_volume & (F.col("load_index") <= thresholds.low_load_index)
    is_high_yield = has_min_sales & (
        F.col("yield_index") >= thresholds.high_yield_index
    )
    is_low_yield = has_min_sales & (F.col("yield_index") <= thresholds.low_yield_index)
    is_high_tax = has_min_sales & (F.col("tax_share") >= thresholds.high_tax_share)
    recommendation = (
        F.when(~has_min_volume, "too little data")
        .when(is_high_load & is_low_yield, "raise fares")
        .when(is_high_load, "add capacity")
        .when(is_low_load & is_high_yield, "lower fares")
        .when(is_low_load, "reduce capacity")
        .when(is_low_yield | is_high_tax, "review pricing")
        .otherwise("no change")
    )
    conditions = {
        "high load": is_high_load,
        "low load": is_low_load,
        "high yield": is_high_yield,
        "low yield": is_low_yield,
        "high taxes": is_high_tax,
    }
    reasons = F.concat_ws(
        ", ", *(F.when(condition, reason) for reason, condition in conditions.items())
    )
    return indicators.withColumns(
        {
            "recommendation": recommendation,
            "reasons": reasons,
            "seat_change": F.when(
                is_high_load | is_low_load,
                F.expr("bigint(rint(seats_offered * (load_index - 1)))"),
            ),
            "fare_change": F.when(
                is_high_yield | is_low_yield,
                F.expr("if(yield_index > 0, 1 / yield_index - 1, NULL)"),
            ),
        }
    )


def _compute_route_capacity(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Count flights and seats per route, imputing the route's average seat count for unknown aircraft.

    Flights are deduplicated on ``FLIGHT_KEY``. Rows with a null flight number or departure cannot be
    identified as duplicates, so each counts as a separate flight.
    """
    seat_counts = (
        airplanes.where("total_seats > 0")
        .groupBy("aircraft_registration")
        .agg(F.expr("max(total_seats) AS seats"))
    )
    has_complete_key = " AND ".join(f"{key} IS NOT NULL" for key in FLIGHT_KEY)
    return (
        with_aircraft(flights, seat_counts)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.expr(f"if({has_complete_key}, 1, count(*)) AS flights"),
            F.expr(
                f"if({has_complete_key}, least(count(seats), 1), count(seats)) AS sized"
            ),
            F.expr(f"if({has_complete_key}, max(seats), sum(seats)) AS known_seats"),
        )
        .groupBy("route_code")
        .agg(
            F.expr("sum(flights) AS total_flights"),
            F.expr(
                "sum(known_seats) * sum(flights) DIV nullif(sum(sized), 0) AS seats_offered"
            ),
        )
    )


def _get_route_attributes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per route code, keeping the longest distance so that null and invalid ones rank last."""
    listed_tax = airports.groupBy(F.col("iata_code").alias("origin")).agg(
        F.expr("max(airport_tax) AS origin_airport_tax")
    )
    distance = F.col("distance")
    return (
        routes.groupBy("route_code")
        .agg(
            F.expr(
                "max(struct(if(distance > 0, distance, NULL) AS distance, origin, destination)) AS route"
            )
        )
        .select("route_code", "route.*")
        .withColumn(
            "distance_band",
            F.when(distance.isNotNull(), band_label(distance, DISTANCE_BANDS)),
        )
        .join(listed_tax, "origin", "left")
    )
