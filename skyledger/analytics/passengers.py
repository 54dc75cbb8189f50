"""Passenger analytics. No output contains names, birth dates or card numbers.

A ticket is matched to a passenger only if exactly one cleaned passenger row has its id. Duplicate
ids with conflicting attributes are ambiguous, and joining to both rows would double-count the
ticket. Tickets are pre-aggregated per passenger before any join, which avoids skew by reducing a
group-booking account with millions of tickets to one row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.functions.measures import sum_money, zero_if_null, safe_divide
from skyledger.operators.columns import prefix_columns
from skyledger.operators.filters import FilterValue, apply_filters, is_open
from skyledger.operators.joins import semi_join, salted_left_join, with_totals
from skyledger.operators.ranking import descending_order, top_n
from skyledger.rules import CABINS

PROFILE_COLUMNS = ("country", "gender", "age_group", "has_vip_card")
SEGMENT_COLUMNS = ("country", "age_group", "has_vip_card")
TICKET_FACT_COLUMNS = (
    "ticket_id",
    "passenger_id",
    "route_code",
    "departure",
    "class",
    "total_amount",
)


@dataclass(frozen=True)
class PassengerFilters:
    """Filters for the passenger view. Each accepts a value or a list; unset filters are ignored.

    ``continent`` keeps tickets whose route code has at least one route departing from that continent.
    """

    country: FilterValue = None
    age_group: FilterValue = None
    has_vip_card: bool | None = None
    cabin: FilterValue = None
    route_code: FilterValue = None
    continent: FilterValue = None

    def on_tickets(
        self, tickets: DataFrame, routes: DataFrame, airports: DataFrame
    ) -> DataFrame:
        filtered_tickets = apply_filters(
            tickets, {"class": self.cabin, "route_code": self.route_code}
        )
        if is_open(self.continent):
            return filtered_tickets
        origins = apply_filters(airports, {"continent": self.continent})
        return semi_join(
            filtered_tickets,
            "route_code",
            semi_join(routes, "origin", origins, "iata_code"),
        )

    def on_profiles(self, profiles: DataFrame) -> DataFrame:
        return apply_filters(
            profiles, {name: getattr(self, name) for name in SEGMENT_COLUMNS}
        )


def get_passenger_profiles(passengers: DataFrame) -> DataFrame:
    """Return the ``id`` and non-identifying columns of each enriched passenger whose id is unique."""
    return (
        passengers.groupBy("id")
        .agg(
            F.expr("count(*) = 1 AS matched"),
            *(F.any_value(name).alias(name) for name in PROFILE_COLUMNS),
        )
        .where("matched")
    )


def join_tickets_with_profiles(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Left join tickets to passenger profiles, returning exactly one row per ticket."""
    profiles = prefix_columns(get_passenger_profiles(passengers), "passenger_")
    return salted_left_join(
        tickets.select(*TICKET_FACT_COLUMNS),
        profiles,
        "passenger_id",
        spread_by="ticket_id",
    ).select(
        *TICKET_FACT_COLUMNS,
        F.isnotnull("passenger_matched").alias("passenger_matched"),
        *(f"passenger_{name}" for name in PROFILE_COLUMNS),
    )


def aggregate_revenue_by_country(
    tickets: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Aggregate tickets, revenue and spend per passenger by home country. Unmatched tickets have a null country.

    Tickets with a null passenger id are included in the totals but not in the per-passenger metrics.
    """
    country_sales = reaggregate_sales(
        _join_profiles(aggregate_sales(tickets, "passenger_id"), passengers),
        "country",
        n_passengers=F.count("passenger_id"),
        own_tickets=F.expr("sum(if(passenger_id IS NULL, 0, n_tickets))"),
        own_spend=sum_money("if(passenger_id IS NULL, 0, total_revenue)"),
    )
    return country_sales.select(
        "country",
        "n_tickets",
        "n_passengers",
        "total_revenue",
        safe_divide("own_tickets", "n_passengers").alias("tickets_per_passenger"),
        safe_divide("own_spend", "n_passengers").alias("spend_per_passenger"),
    )


def compute_passenger_spend(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute ticket count, spend, travel period and top route per passenger id, including ids with no tickets."""
    per_route = aggregate_sales(
        tickets,
        "passenger_id",
        "route_code",
        first_departure=F.min("departure"),
        last_departure=F.max("departure"),
    )
    per_passenger = reaggregate_sales(
        per_route,
        "passenger_id",
        first_departure=F.min("first_departure"),
        last_departure=F.max("last_departure"),
        n_routes=F.count("route_code"),
        favourite=F.expr(
            "min(if(route_code IS NULL, NULL, struct(-n_tickets, route_code)))"
        ),
    )
    passenger_ids = passengers.selectExpr("id AS passenger_id").distinct()
    return passenger_ids.join(per_passenger, "passenger_id", "left").select(
        "passenger_id",
        zero_if_null("n_tickets").alias("n_tickets"),
        zero_if_null("total_revenue").alias("total_spend"),
        "avg_ticket_value",
        "first_departure",
        "last_departure",
        zero_if_null("n_routes").alias("n_routes"),
        F.col("favourite.route_code").alias("top_route"),
    )


def compute_vip_revenue_share(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute the ticket and revenue shares of VIP card holders, regular passengers and unmatched tickets."""
    segment = F.expr(
        "CASE has_vip_card WHEN true THEN 'vip' WHEN false THEN 'regular' ELSE 'unknown' END AS segment"
    )
    segment_sales = reaggregate_sales(
        _join_profiles(aggregate_sales(tickets, "passenger_id"), passengers),
        segment,
        n_passengers=F.count("passenger_id"),
    )
    share_columns = {"ticket_share": "n_tickets", "revenue_share": "total_revenue"}
    return segment_sales.select(
        "segment",
        "n_tickets",
        "n_passengers",
        "total_revenue",
        "avg_ticket_value",
        *(
            safe_divide(metric, F.sum(metric).over(Window.partitionBy())).alias(name)
            for name, metric in share_columns.items()
        ),
    )


def compute_cabin_preference(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute each cabin's ticket share per age group and VIP status, flagging the best-selling cabin as preferred."""
    segment_window = Window.partitionBy("age_group", "has_vip_card")
    n_tickets = F.col("n_tickets")
    return (
        _join_profiles(tickets.groupBy("passenger_id", "class").count(), passengers)
        .groupBy("age_group", "has_vip_card", "class")
        .agg(F.expr("sum(count) AS n_tickets"))
        .withColumns(
            {
                "class_share": n_tickets / F.sum(n_tickets).over(segment_window),
                "is_preferred": n_tickets == F.max(n_tickets).over(segment_window),
            }
        )
    )


def aggregate_by_segment(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Aggregate tickets, passengers and revenue by country, age group and VIP status, for matched tickets only."""
    passenger_sales = _join_profiles(
        aggregate_sales(tickets, "passenger_id"), passengers, "inner"
    )
    return reaggregate_sales(
        passenger_sales, *SEGMENT_COLUMNS, n_passengers=F.count("*")
    ).select(
        *SEGMENT_COLUMNS,
        "n_tickets",
        "n_passengers",
        "total_revenue",
        safe_divide("total_revenue", "n_passengers").alias("revenue_per_passenger"),
    )


def get_top_segments(
    tickets: DataFrame, passengers: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` rows of ``aggregate_by_segment`` by revenue."""
    return top_n(
        aggregate_by_segment(tickets, passengers),
        n,
        descending_order("total_revenue", *SEGMENT_COLUMNS),
    )


def market_cabin_index(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Compute the ratio of each cabin's ticket share in a country to its overall share.

    An index above 1 means the cabin is over-represented in that country.
    """
    per_passenger = tickets.groupBy("passenger_id").agg(
        *(F.count_if(F.col("class") == cabin).alias(cabin) for cabin in CABINS)
    )
    return (
        _join_profiles(per_passenger, passengers, "inner")
        .groupBy("country")
        .agg(*(F.sum(cabin).alias(cabin) for cabin in CABINS))
        .withColumn("country_tickets", F.expr(" + ".join(CABINS)))
        .where("country IS NOT NULL AND country_tickets > 0")
        .unpivot(["country", "country_tickets"], list(CABINS), "class", "n_tickets")
        .transform(
            with_totals,
            "class",
            overall_share=F.expr("sum(n_tickets) / sum(country_tickets)"),
        )
        .selectExpr(
            "country",
            "class",
            "n_tickets",
            "n_tickets / country_tickets AS country_share",
            "overall_share",
        )
        .withColumn("cabin_index", F.try_divide("country_share", "overall_share"))
    )


def _join_profiles(
    totals: DataFrame, passengers: DataFrame, how: str = "left"
) -> DataFrame:
    return totals.join(
        get_passenger_profiles(passengers), F.expr("passenger_id = id"), how
    )
