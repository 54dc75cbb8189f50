"""Build the tables for the dashboard panels.

A ``view`` is the flight master table with the three dashboard filters applied. Revenue is filtered by
route only: a route with at least one flight in the view contributes the revenue of all its tickets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics import fleet, traffic
from skyledger.analytics.traffic import MASTER_ROUTE_COLUMNS
from skyledger.functions.labels import (
    UNKNOWN_PLACEHOLDER,
    format_compact_number,
    format_route_endpoints,
    format_route_label,
)
from skyledger.functions.measures import sum_money, total
from skyledger.functions.text import named
from skyledger.operators.filters import ALL, FilterValue, apply_filters
from skyledger.operators.joins import semi_join, null_safe_join
from skyledger.operators.ranking import descending_order, aggregate_subtotals, top_n
from skyledger.rules import AS_OF_DATE

FILTER_COLUMNS = ("origin_continent", "route_distance_band", "airplane_model_family")
TOP_N_CHOICES = range(5, 31)
MAX_DETAIL_ROWS = 100


@dataclass(frozen=True)
class DashboardFilters:
    """Filter values for the ``FILTER_COLUMNS``. ``All``, None or an empty string disables a filter."""

    continent: FilterValue = ALL
    distance_band: FilterValue = ALL
    model_family: FilterValue = ALL

    def view(self, master: DataFrame) -> DataFrame:
        """Apply the filters to the master table, ignoring any filter whose column is missing."""
        filter_values = dict(
            zip(FILTER_COLUMNS, (self.continent, self.distance_band, self.model_family))
        )
        return apply_filters(master, filter_values, ignore_absent=True)


def condensed(master: DataFrame) -> DataFrame:
    """Pre-aggregate flight counts per route and aircraft, keeping every column the panels use.

    The result can be used in place of the master table and does not grow with the number of flights.
    """
    panel_columns = (
        *FILTER_COLUMNS,
        *MASTER_ROUTE_COLUMNS,
        "route_distance",
        "route_flight_minutes",
        *fleet.MASTER_AIRCRAFT_COLUMNS,
    )
    return traffic.count_flights(
        master, *(name for name in panel_columns if name in master.columns)
    )


def filter_options(
    master: DataFrame, columns: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Return each filter's distinct values, numbered in sorted order. A missing column yields no rows."""
    values = [
        (named(name) if name in master.columns else F.lit(None)).cast("string")
        for name in columns
    ]
    return (
        master.select(*(value.alias(name) for name, value in zip(columns, values)))
        .distinct()
        .unpivot([], [named(name) for name in columns], "filter", "value")
        .dropna()
        .distinct()
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("filter").orderBy("value")),
        )
    )


def filter_revenue_to_view(view: DataFrame, route_revenue: DataFrame) -> DataFrame:
    """Filter ``route_revenue`` to routes with at least one flight in the view."""
    return semi_join(route_revenue, "route_code", view)


def kpis(view: DataFrame, route_revenue: DataFrame) -> DataFrame:
    """Return the headline metrics as a single row, or no rows if the view is empty."""
    return _compute_headline_metrics(view, route_revenue).drop("top_route_ends")


def build_kpi_cards(view: DataFrame, route_revenue: DataFrame) -> DataFrame:
    """Format the ``kpis`` as one row per card, with ``title``, ``text`` and the top route's full label as ``help``."""
    cards = {
        "Flights": format_compact_number(F.col("flights")),
        "Total revenue": format_compact_number(F.col("total_revenue"), "$"),
        "Tickets": format_compact_number(F.col("n_tickets")),
        "Aircraft in view": format_compact_number(F.col("aircraft")),
        "Top route": F.col("top_route_ends"),
    }
    text_by_title = F.map_from_arrays(F.lit(list(cards)), F.array(*cards.values()))
    return (
        _compute_headline_metrics(view, route_revenue)
        .select(
            "top_route", F.posexplode(text_by_title).alias("place", "title", "text")
        )
        .selectExpr(
            "place + 1 AS position",
            "title",
            "text",
            "if(title = 'Top route', top_route, NULL) AS help",
        )
    )


def compute_kpis_for_all_filters(
    master: DataFrame, route_revenue: DataFrame
) -> DataFrame:
    """Compute flights, aircraft, tickets and revenue for every filter combination; null means unfiltered.

    The master table is aggregated to aircraft-route pairs before each pair is exploded into the
    filter combinations it matches (up to eight).
    """
    flight_counts = _explode_filter_combinations(
        traffic.count_flights(master, *FILTER_COLUMNS, "airplane", "route_code")
    )
    flight_totals = flight_counts.groupBy(*FILTER_COLUMNS).agg(
        F.expr("sum(total_flights) AS flights"),
        F.expr("count(DISTINCT airplane) + int(bool_or(airplane IS NULL)) AS aircraft"),
    )
    sales = (
        flight_counts.select(*FILTER_COLUMNS, "route_code")
        .distinct()
        .join(route_revenue, "route_code", "left")
        .groupBy(*FILTER_COLUMNS)
        .agg(
            total("n_tickets").alias("n_tickets"),
            sum_money("total_revenue").alias("total_revenue"),
        )
    )
    return null_safe_join(flight_totals, sales, FILTER_COLUMNS)


def top_routes(view: DataFrame, n: int = 10, lowest_first: bool = False) -> DataFrame:
    """Return the top ``n`` routes in the view by flight count."""
    order = descending_order("total_flights", *MASTER_ROUTE_COLUMNS)
    return _with_route_endpoints(
        top_n(
            traffic.aggregate_flights_by_route(view),
            _validate_top_n(n),
            order,
            lowest_first,
        )
    )


def get_top_aircraft(
    view: DataFrame,
    n: int = 10,
    year: int = AS_OF_DATE.year,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the top ``n`` aircraft in the view by flight count, with age in ``year`` and hours since overhaul."""
    aircraft = fleet.compute_fleet_usage(
        view,
        aircraft_age_years=F.max(fleet.aircraft_age("airplane_build_date", year)),
        maintenance_flight_hours=F.max("airplane_maintenance_flight_hours"),
    )
    return top_n(
        aircraft,
        _validate_top_n(n),
        descending_order("total_flights", "airplane", "airplane_model"),
        lowest_first,
    )


def route_revenue_detail(
    view: DataFrame,
    route_revenue: DataFrame,
    n: int = MAX_DETAIL_ROWS,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the top ``n`` routes in the view by revenue."""
    order = descending_order("total_revenue", *MASTER_ROUTE_COLUMNS, "distance_band")
    return top_n(filter_revenue_to_view(view, route_revenue), n, order, lowest_first)


def get_top_revenue_routes(
    view: DataFrame, route_revenue: DataFrame, n: int = 10, lowest_first: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of ``route_revenue_detail``, labelled for a bar chart."""
    return _with_route_endpoints(
        route_revenue_detail(view, route_revenue, _validate_top_n(n), lowest_first)
    )


def format_revenue_labels(route_revenue: DataFrame) -> DataFrame:
    """Format each route's name, ticket count and revenue as dashboard labels."""
    return route_revenue.select(
        "route_code",
        format_route_label(*MASTER_ROUTE_COLUMNS).alias("route_label"),
        "n_tickets",
        "total_revenue",
        format_compact_number(F.col("n_tickets")).alias("tickets_label"),
        format_compact_number(F.col("total_revenue"), "$").alias("revenue_label"),
    )


def _validate_top_n(n: int) -> int:
    if n not in TOP_N_CHOICES:
        raise ValueError(
            f"A chart shows from {TOP_N_CHOICES[0]} to {TOP_N_CHOICES[-1]} bars, not {n}."
        )
    return n


def _with_route_endpoints(ranked: DataFrame) -> DataFrame:
    leading_columns = ["rank", *MASTER_ROUTE_COLUMNS]
    other_columns = [name for name in ranked.columns if name not in leading_columns]
    return ranked.select(
        *leading_columns,
        format_route_endpoints("route_origin", "route_destination").alias("route"),
        *other_columns,
    )


def _compute_headline_metrics(view: DataFrame, route_revenue: DataFrame) -> DataFrame:
    """Compute all headline metrics in one scan by counting flights once and rolling up to four grouping sets."""
    levels = {
        "aircraft": ["airplane"],
        "code": ["route_code"],
        "route": MASTER_ROUTE_COLUMNS,
        "origin": ["origin_continent"],
    }
    flight_counts = traffic.count_flights(
        view, "airplane", *MASTER_ROUTE_COLUMNS, "origin_continent"
    )
    sales = route_revenue.selectExpr(
        "route_code AS sold_on", "n_tickets", "total_revenue"
    )
    route_code, *endpoints = (
        F.coalesce(f"top_route.{name}", F.lit(UNKNOWN_PLACEHOLDER))
        for name in MASTER_ROUTE_COLUMNS
    )
    return (
        aggregate_subtotals(flight_counts, levels, F.expr("sum(total_flights) AS n"))
        .join(sales, F.expr("level = 'code' AND route_code = sold_on"), "left")
        .agg(
            F.expr("sum(if(level = 'aircraft', n, 0)) AS flights"),
            F.expr("count_if(level = 'aircraft') AS aircraft"),
            total("n_tickets").alias("n_tickets"),
            sum_money("total_revenue").alias("total_revenue"),
            _top_by_flight_count("route", MASTER_ROUTE_COLUMNS).alias("top_route"),
            _top_by_flight_count("origin", ["origin_continent"])[
                "origin_continent"
            ].alias("top_continent"),
        )
        .where("flights > 0")
        .withColumns(
            {
                "top_route": format_route_label(route_code, *endpoints),
                "top_route_ends": format_route_endpoints(*endpoints),
            }
        )
    )


def _top_by_flight_count(level: str, keys: Sequence[str]) -> Column:
    """Build an aggregate that selects the keys with the most flights at ``level``. Ties break by key, nulls last."""
    tie_breakers = ", ".join(f"{key} IS NULL, {key}" for key in keys)
    return F.expr(f"min(if(level = '{level}', struct(-n, {tie_breakers}), NULL))")


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row so that every filter column takes both its own value and null (unfiltered).

    A row whose value is already null appears only in the unfiltered case.
    """
    for name in FILTER_COLUMNS:
        df = df.withColumn(
            name, F.expr(f"explode(array_distinct(array({name}, NULL)))")
        )
    return df
