"""Airport and local ticket taxes by geography, route and cabin."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.revenue import RevenueFilters
from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.functions.measures import (
    TICKET_TAX_SQL,
    sum_money,
    safe_divide,
    divide_if_positive,
    total,
)
from skyledger.operators.filters import (
    Between,
    FilterValue,
    apply_filters,
    get_decimal_bounds,
)
from skyledger.operators.ranking import aggregate_subtotals, add_rank
from skyledger.session import materialize

GEO_GROUPING_SETS = {
    "airport": ["continent", "country", "iata_code"],
    "country": ["continent", "country"],
    "continent": ["continent"],
}


@dataclass(frozen=True)
class TaxFilters:
    """Filters for the tax view. Each accepts a value or a list; unset filters are ignored.

    Continent and country refer to the origin, where the tax is levied. ``tax_percent`` is a range for
    airport plus local tax as a percentage of the amount paid. Setting it excludes tickets without a
    positive amount.
    """

    continent: FilterValue = None
    country: FilterValue = None
    origin: FilterValue = None
    destination: FilterValue = None
    tax_percent: Between | None = None

    def as_revenue_filters(self) -> RevenueFilters:
        return RevenueFilters(
            origin_continent=self.continent,
            origin_country=self.country,
            origin=self.origin,
            destination=self.destination,
            tax_share=Between(
                *(
                    None if bound is None else bound / 100
                    for bound in get_decimal_bounds(self.tax_percent)
                )
            ),
        )

    def on_airports(self, airports: DataFrame) -> DataFrame:
        return apply_filters(
            airports,
            {
                "continent": self.continent,
                "country": self.country,
                "iata_code": self.origin,
            },
        )


def aggregate_tax_by_geography(
    tickets: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the average listed airport tax and average departing ticket tax by airport, country and continent."""
    departures = (
        tickets.withColumn("tax", F.expr(TICKET_TAX_SQL))
        .groupBy("route_code")
        .agg(
            F.expr("count(*) AS sold"),
            F.expr("count(tax) AS taxed"),
            sum_money("tax").alias("tax"),
        )
        .join(routes, "route_code")
        .groupBy(F.col("origin").alias("iata_code"))
        .agg(
            F.expr("sum(sold) AS sold"),
            F.expr("sum(taxed) AS taxed"),
            sum_money("tax").alias("tax"),
        )
    )
    return aggregate_subtotals(
        airports.join(departures, "iata_code", "left"),
        GEO_GROUPING_SETS,
        F.expr("count(*) AS n_airports"),
        F.expr("avg(airport_tax) AS avg_airport_tax"),
        total("sold").alias("n_tickets"),
        safe_divide(sum_money("tax"), F.sum("taxed")).alias("avg_ticket_tax"),
    )


def rank_routes_by_tax_burden(tickets: DataFrame, routes: DataFrame) -> DataFrame:
    """Rank routes by tax as a share of revenue, excluding tickets where either tax or the amount is null."""
    route_keys = ("route_code", "origin", "destination")
    complete_tickets = tickets.dropna(
        subset=["airport_tax", "local_tax", "total_amount"]
    )
    sales = aggregate_sales(
        complete_tickets, "route_code", total_tax=sum_money(TICKET_TAX_SQL)
    ).join(routes, "route_code", "left")
    route_taxes = reaggregate_sales(
        sales, *route_keys, total_tax=sum_money("total_tax")
    ).select(
        *route_keys,
        "n_tickets",
        "total_revenue",
        "total_tax",
        safe_divide("total_tax", "n_tickets").alias("avg_ticket_tax"),
        divide_if_positive("total_tax", "total_revenue").alias("tax_share"),
    )
    return add_rank(materialize(route_taxes), "tax_share", "burden_rank")


def compute_tax_share_distribution(tickets: DataFrame, bin_width: int = 5) -> DataFrame:
    """Aggregate tickets and revenue by cabin and by binned tax percentage of the amount paid.

    ``pct_from`` is the bin's lower bound, clamped to [0, 100]. It is null if either tax is null or the ticket
    has no positive amount. The division is exact, so a ticket on a bin boundary falls in the upper bin.
    """
    bin_index_sql = (
        f"((airport_tax + local_tax) * 100) DIV (total_amount * {bin_width:d})"
    )
    pct_from = F.expr(f"""
        CASE WHEN total_amount > 0 THEN
            CASE WHEN airport_tax + local_tax <= 0 THEN 0
                 WHEN airport_tax + local_tax >= total_amount THEN 100
                 ELSE int({bin_index_sql}) * {bin_width:d}
            END
        END AS pct_from
        """)
    return aggregate_sales(tickets, "class", pct_from).select(
        "class", "pct_from", "n_tickets", "total_revenue", "avg_ticket_value"
    )
