"""Build the panels of the revenue, tax and passenger views for a given set of filters.

Each view scans the tickets once and derives all of its panels from a shared aggregate. Panels are keyed by
name, have their rows sorted in display order, and are empty when no rows match the filters.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.demand import BOX_PLOT_QUANTILES
from skyledger.analytics.passengers import (
    SEGMENT_COLUMNS,
    PassengerFilters,
    get_passenger_profiles,
)
from skyledger.analytics.revenue import (
    REVENUE_METRIC_COLUMNS,
    RevenueFilters,
    with_airports,
)
from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.analytics.taxes import TaxFilters
from skyledger.functions.dates import week_start
from skyledger.functions.measures import TICKET_TAX_SQL, sum_money, safe_divide
from skyledger.operators.filters import ALL
from skyledger.operators.joins import null_safe_join, lookup
from skyledger.operators.quantiles import group_quantiles, interpolate_quantile
from skyledger.operators.ranking import descending_order, top_n
from skyledger.session import materialize

PERCENT_BIN_WIDTH = 5

Panels = dict[str, DataFrame]


def build_revenue_view(
    tickets: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    filters: RevenueFilters = RevenueFilters(),
    *,
    n: int = 10,
    period: str = "month",
    lowest_first: bool = False,
) -> Panels:
    """Build revenue panels for the total, top ``n`` routes, monthly or weekly trend, cabins, origins and destinations.

    Every row has an ``item`` and its ``rank`` by revenue within the panel. Weeks are labelled by their Monday.
    """
    period_labels = {
        "month": F.date_format("departure", "yyyy-MM"),
        "week": week_start("departure").cast("string"),
    }
    if period not in period_labels:
        raise ValueError(f"The trend goes by month or week, not by {period}.")
    period_start = F.trunc(F.to_date("departure"), period).alias("departure")
    sales = aggregate_sales(
        filters.on_tickets(tickets).drop("price"), "route_code", "class", period_start
    )
    panel_dimensions = {
        "total": F.lit(ALL),
        "route": F.col("route_code"),
        "trend": period_labels[period],
        "cabin": F.col("class"),
        "origin": F.col("origin"),
        "destination": F.col("destination"),
    }
    filtered_sales = filters.on_routes(
        with_airports(sales.join(routes, "route_code", "left"), airports)
    )
    totals = materialize(
        reaggregate_sales(
            _explode_by_panel(filtered_sales, panel_dimensions), "panel", "item"
        )
    )

    sort_order = descending_order("total_revenue", "item")
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("panel").orderBy(*sort_order))
    )
    panels = {
        name: _filter_panel(ranked, name).orderBy("rank") for name in panel_dimensions
    }
    panels["route"] = top_n(_filter_panel(totals, "route"), n, sort_order, lowest_first)
    panels["trend"] = _filter_panel(ranked, "trend").orderBy(F.asc_nulls_last("item"))
    return {
        name: panel.select("panel", "item", "rank", *REVENUE_METRIC_COLUMNS)
        for name, panel in panels.items()
    }


def build_tax_view(
    tickets: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    filters: TaxFilters = TaxFilters(),
) -> Panels:
    """Build panels of tax paid in total and by origin country, origin airport, route and tax percentage bin.

    Only tickets with a positive amount and both taxes are included, since the percentage is undefined otherwise.
    """
    revenue_filters = filters.as_revenue_filters()
    taxed_tickets = (
        revenue_filters.on_tickets(tickets)
        .where(f"total_amount > 0 AND {TICKET_TAX_SQL} IS NOT NULL")
        .drop("price")
    )
    bin_numerator_sql = f"100 * {TICKET_TAX_SQL} - pmod(100 * {TICKET_TAX_SQL}, {PERCENT_BIN_WIDTH} * total_amount)"
    percent_bin = F.expr(
        f"cast(({bin_numerator_sql}) / total_amount AS decimal(24,0)) AS percent"
    )
    sales = aggregate_sales(
        taxed_tickets, "route_code", percent_bin, total_tax=sum_money(TICKET_TAX_SQL)
    ).join(routes, "route_code", "left")
    panel_dimensions = {
        "total": F.lit(ALL),
        "country": F.col("origin_country"),
        "airport": F.col("origin"),
        "route": F.col("route_code"),
        "percent": F.col("percent").cast("string"),
    }
    avg_listed_tax_sql = "sum(n_tickets * origin_airport_tax) / sum(if(origin_airport_tax IS NULL, NULL, n_tickets))"
    panel_sales = _explode_by_panel(
        revenue_filters.on_routes(
            lookup(sales, airports, "origin", "iata_code", "origin_")
        ),
        panel_dimensions,
    )
    totals = materialize(
        reaggregate_sales(
            panel_sales,
            "panel",
            "item",
            total_tax=sum_money("total_tax"),
            avg_listed_tax=F.expr(avg_listed_tax_sql),
        ).select(
            "panel",
            "item",
            "n_tickets",
            "total_revenue",
            "total_tax",
            safe_divide("total_tax", "n_tickets").alias("avg_ticket_tax"),
            "avg_listed_tax",
            safe_divide("total_tax", "total_revenue").alias("tax_share"),
        )
    )
    sort_orders = {
        "airport": descending_order("avg_ticket_tax", "item"),
        "route": descending_order("tax_share", "item"),
        "percent": [F.asc("tax_share")],
    }
    return {
        name: _filter_panel(totals, name).orderBy(
            *sort_orders.get(name, descending_order("total_tax", "item"))
        )
        for name in panel_dimensions
    }


def build_passenger_view(
    tickets: DataFrame,
    passengers: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    filters: PassengerFilters = PassengerFilters(),
) -> Panels:
    """Build panels of tickets, passengers and spend in total and by country, VIP status, cabin and segment.

    Only tickets that match a passenger are included. The cabin panel also has the exact quartiles of the
    amount paid. Key columns that a panel does not use are null.
    """
    profiles = filters.on_profiles(get_passenger_profiles(passengers)).select(
        F.col("id").alias("passenger_id"), *SEGMENT_COLUMNS
    )
    ticket_counts = (
        filters.on_tickets(tickets, routes, airports)
        .groupBy("passenger_id", "class", "total_amount")
        .count()
    )
    purchases = materialize(null_safe_join(ticket_counts, profiles, ["passenger_id"]))

    def aggregate_purchases(*keys: str) -> DataFrame:
        per_passenger = purchases.groupBy("passenger_id", *keys).agg(
            F.expr("sum(count) AS n_tickets"),
            sum_money("count * total_amount").alias("total_revenue"),
        )
        return _sum_passenger_metrics(
            per_passenger.withColumn("n_passengers", F.lit(1)), *keys
        )

    amount_counts = materialize(
        purchases.dropna(subset="total_amount")
        .groupBy("class", "total_amount")
        .sum("count")
    )
    quantile_bounds = group_quantiles(
        amount_counts.toDF("class", "total_amount", "count"),
        ["class"],
        "total_amount",
        BOX_PLOT_QUANTILES,
    )
    quartiles = quantile_bounds.select(
        "class",
        *(
            interpolate_quantile(name).cast("double").alias(name)
            for name in BOX_PLOT_QUANTILES
        ),
    )
    segments = materialize(aggregate_purchases(*SEGMENT_COLUMNS))
    panels = {
        "total": _sum_passenger_metrics(segments).where("n_tickets > 0"),
        "country": _sum_passenger_metrics(segments, "country"),
        "vip": _sum_passenger_metrics(segments, "has_vip_card"),
        "cabin": null_safe_join(
            aggregate_purchases("class"), quartiles, ["class"], "left"
        ),
        "segment": segments,
    }
    key_types = {
        "country": "string",
        "age_group": "string",
        "has_vip_card": "boolean",
        "class": "string",
    }
    return {
        name: panel.select(
            F.lit(name).alias("panel"),
            *(
                _column_or_null(panel, key, data_type)
                for key, data_type in key_types.items()
            ),
            "n_tickets",
            "n_passengers",
            "total_revenue",
            safe_divide("total_revenue", "n_passengers").alias("spend_per_passenger"),
            *(
                _column_or_null(panel, quartile, "double")
                for quartile in BOX_PLOT_QUANTILES
            ),
        ).orderBy(*descending_order("total_revenue", *key_types))
        for name, panel in panels.items()
    }


def _explode_by_panel(
    sales: DataFrame, panel_dimensions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per ``panel``, with that panel's dimension value as ``item``."""
    panel_map = F.map_from_arrays(
        F.lit(list(panel_dimensions)), F.array(*panel_dimensions.values())
    )
    return sales.select("*", F.explode(panel_map).alias("panel", "item"))


def _filter_panel(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("panel") == name)


def _sum_passenger_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    """Sum the metrics by ``keys``. Rows in a group must cover disjoint passengers to avoid double counting."""
    count_aggs = (F.sum(name).alias(name) for name in ("n_tickets", "n_passengers"))
    return metrics.groupBy(*keys).agg(
        *count_aggs, sum_money("total_revenue").alias("total_revenue")
    )


def _column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    return (
        F.col(name) if name in df.columns else F.lit(None).cast(data_type).alias(name)
    )
