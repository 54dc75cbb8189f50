"""Ticket revenue by route, time period, cabin and geography.

Tickets are cleaned but not deduplicated, and refunds count as negative revenue.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.functions.dates import week_start, year_and_month
from skyledger.functions.measures import (
    MONEY_TYPE,
    TICKET_TAX_SQL,
    sum_money,
    zero_if_null,
    safe_divide,
    total,
)
from skyledger.operators.filters import (
    Between,
    FilterValue,
    apply_filters,
    get_decimal_bounds,
    is_open,
    matches_filter,
)
from skyledger.operators.joins import semi_join, lookup
from skyledger.operators.quantiles import MEDIAN, interpolate_quantile, series_quantiles
from skyledger.operators.ranking import (
    descending_order,
    aggregate_subtotals,
    top_n_per_group,
)
from skyledger.rules import CABINS, UPPER_CABINS
from skyledger.schemas import OUTPUT_COLUMNS
from skyledger.session import materialize

REVENUE_METRIC_COLUMNS = ("n_tickets", "total_revenue", "avg_ticket_value")
CITY_PAIR_COLUMNS = (
    "origin_city",
    "origin_country",
    "destination_city",
    "destination_country",
)

# Key columns for each geographic level. Cities also need the country because their names are not unique.
GEO_LEVEL_KEYS = {
    "continent": ("continent",),
    "country": ("country",),
    "city": ("city", "country"),
}
MAX_MATRIX_COLUMNS = 1000


@dataclass(frozen=True)
class RevenueFilters:
    """Filters for the revenue view. Each accepts a value, a list or a ``Between``; unset filters are ignored.

    ``tax_share`` is airport plus local tax as a fraction of the amount paid. Setting it excludes tickets
    without a positive amount.
    """

    departure_date: FilterValue = None
    cabin: FilterValue = None
    tax_share: Between | None = None
    route_code: FilterValue = None
    distance: FilterValue = None
    origin: FilterValue = None
    origin_country: FilterValue = None
    origin_continent: FilterValue = None
    destination: FilterValue = None
    destination_country: FilterValue = None
    destination_continent: FilterValue = None

    def on_tickets(self, tickets: DataFrame) -> DataFrame:
        filtered = apply_filters(
            tickets, {"class": self.cabin, "route_code": self.route_code}
        )
        filtered = filtered.where(
            matches_filter(F.to_date("departure"), self.departure_date)
        )
        if is_open(self.tax_share):
            return filtered
        amount = F.col("total_amount")
        tax_range = Between(
            *(
                None if bound is None else amount * bound
                for bound in get_decimal_bounds(self.tax_share)
            )
        )
        return filtered.where(
            (amount > 0) & matches_filter(F.expr(TICKET_TAX_SQL), tax_range)
        )

    def on_routes(self, routes_with_airports: DataFrame) -> DataFrame:
        return apply_filters(routes_with_airports, self._route_choices())

    def in_view(
        self, tickets: DataFrame, routes: DataFrame, airports: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the filtered tickets and routes, which can replace the full tables in any report."""
        if not self.chooses_routes():
            return self.on_tickets(tickets), routes
        filtered_routes = (
            self.on_routes(with_airports(routes, airports))
            .select(*routes.columns)
            .distinct()
        )
        return (
            semi_join(self.on_tickets(tickets), "route_code", filtered_routes),
            filtered_routes,
        )

    def chooses_routes(self) -> bool:
        """Return whether any active filter requires the routes and airports tables."""
        return not all(map(is_open, self._route_choices().values()))

    def _route_choices(self) -> dict[str, FilterValue]:
        geo_fields = (
            f"{endpoint}{suffix}"
            for endpoint in ("origin", "destination")
            for suffix in ("", "_country", "_continent")
        )
        return {name: getattr(self, name) for name in ("distance", *geo_fields)}


def aggregate_by_route(tickets: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate ticket count, revenue and average fare by route code, with the airports and distance band.

    ``routes`` must be enriched. A duplicate code in it repeats the full totals on each matching row;
    an unmatched code keeps its totals and has null route attributes.
    """
    return _join_route_labels(aggregate_sales(tickets, "route_code"), routes).select(
        *OUTPUT_COLUMNS["revenue_by_route"]
    )


def aggregate_by_month(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket count and revenue by departure month. Null dates form one group; ``tickets`` may be a stream."""
    return aggregate_sales(tickets, *year_and_month("departure")).select(
        *OUTPUT_COLUMNS["revenue_by_month"]
    )


def aggregate_by_class(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket count, revenue and average fare by cabin class."""
    return aggregate_sales(tickets, "class").select(*OUTPUT_COLUMNS["revenue_by_class"])


def build_revenue_outputs(
    tickets: DataFrame, routes: DataFrame
) -> dict[str, DataFrame]:
    """Build the route, month and class aggregates from a single scan of the tickets, keyed by output name."""
    sales = materialize(
        aggregate_sales(tickets, "route_code", "class", *year_and_month("departure"))
    )
    outputs = {
        "revenue_by_route": _join_route_labels(
            reaggregate_sales(sales, "route_code"), routes
        ),
        "revenue_by_month": reaggregate_sales(sales, "year", "month"),
        "revenue_by_class": reaggregate_sales(sales, "class"),
    }
    return {name: df.select(*OUTPUT_COLUMNS[name]) for name, df in outputs.items()}


def aggregate_by_week(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket count, revenue and average ticket value by departure week (Monday to Sunday)."""
    return aggregate_sales(tickets, week_start("departure").alias("week_start")).select(
        "week_start", *REVENUE_METRIC_COLUMNS
    )


def to_monthly_series(monthly: DataFrame) -> DataFrame:
    """Add ``period``, the first day of the month, to the ``aggregate_by_month`` output and drop undated rows."""
    return monthly.where("year IS NOT NULL").withColumn(
        "period", F.expr("make_date(year, month, 1)")
    )


def compute_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Compute year-over-year growth and year-to-date revenue from the ``aggregate_by_month`` output."""
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    ytd_window = Window.partitionBy("year").orderBy("month")
    prior_revenue = F.max("total_revenue").over(prior_year_window)
    return (
        to_monthly_series(monthly)
        .select(
            "period",
            "n_tickets",
            "total_revenue",
            prior_revenue.alias("prior_year_revenue"),
            safe_divide(F.col("total_revenue") - prior_revenue, prior_revenue).alias(
                "growth"
            ),
            F.sum("total_revenue")
            .over(ytd_window)
            .cast(MONEY_TYPE)
            .alias("year_to_date_revenue"),
        )
        .orderBy("period")
    )


def pivot_route_revenue_by_cabin(tickets: DataFrame) -> DataFrame:
    """Pivot route revenue into one column per cabin and add the upper cabins' share of revenue."""
    cabin = F.when(F.col("class").isin(*CABINS), F.col("class")).otherwise("other")
    cabin_aggs = {
        f"{name}_revenue": sum_money(f"if(cabin = '{name}', total_revenue, 0)")
        for name in (*CABINS, "other")
    }
    upper_cabin_revenue = F.expr(" + ".join(f"{name}_revenue" for name in UPPER_CABINS))
    return reaggregate_sales(
        aggregate_sales(tickets, "route_code", cabin.alias("cabin")),
        "route_code",
        **cabin_aggs,
    ).select(
        "route_code",
        "n_tickets",
        *cabin_aggs,
        "total_revenue",
        safe_divide(upper_cabin_revenue, "total_revenue").alias("upper_cabin_share"),
    )


def aggregate_by_city_pair(
    tickets: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate routes, tickets and revenue by origin and destination city, each keyed by name and country."""
    sales = _aggregate_route_sales_with_airports(tickets, routes, airports)
    pairs = reaggregate_sales(
        sales, *CITY_PAIR_COLUMNS, n_routes=F.count_distinct("route_code")
    )
    return pairs.select(*CITY_PAIR_COLUMNS, "n_routes", *REVENUE_METRIC_COLUMNS)


def build_origin_destination_matrix(
    tickets: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    geo_level: str,
    max_columns: int = MAX_MATRIX_COLUMNS,
) -> DataFrame:
    """Pivot revenue into a heatmap table with one row per origin and one column per destination in the data.

    ``geo_level`` must be a key of ``GEO_LEVEL_KEYS``. City columns are named like ``Madrid, Spain``, with
    ``unknown`` for null parts. Spark column names are case-insensitive, so names that differ only by case
    get a numeric suffix after the first. More than ``max_columns`` destinations raise ``ValueError``;
    filter the input or use ``aggregate_by_city_pair`` instead.
    """
    if geo_level not in GEO_LEVEL_KEYS:
        raise ValueError(
            f"A place is one of {', '.join(GEO_LEVEL_KEYS)}, not {geo_level}."
        )
    origin_keys = [f"origin_{key}" for key in GEO_LEVEL_KEYS[geo_level]]
    destination_label = F.concat_ws(
        ", ",
        *(
            F.coalesce(f"destination_{key}", F.lit("unknown"))
            for key in GEO_LEVEL_KEYS[geo_level]
        ),
    )
    sales = reaggregate_sales(
        _aggregate_route_sales_with_airports(tickets, routes, airports),
        *origin_keys,
        destination_label.alias("reached"),
    )
    cells = materialize(sales.select(*origin_keys, "reached", "total_revenue"))
    destinations = sorted(
        row.reached for row in cells.select("reached").distinct().take(max_columns + 1)
    )
    if len(destinations) > max_columns:
        raise ValueError(
            f"A matrix by {geo_level} would have more than {max_columns} columns."
        )

    name_counts, pivot_columns = Counter(), []
    for name in destinations:
        name_counts[name.lower()] += 1
        column_name = (
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
        pivot_columns.append(zero_if_null(F.col("row")[name]).alias(column_name))
    revenue_maps = cells.groupBy(*origin_keys).agg(
        F.expr("map_from_entries(collect_list((reached, total_revenue))) AS row")
    )
    return revenue_maps.select(*origin_keys, *pivot_columns)


def aggregate_by_airport(
    tickets: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each airport's coordinates with its departing and arriving tickets and revenue, defaulting to 0."""
    endpoint_sales = (
        aggregate_sales(tickets, "route_code")
        .join(routes, "route_code")
        .selectExpr(
            "stack(2, 'departing', origin, 'arriving', destination) AS (side, iata_code)",
            *REVENUE_METRIC_COLUMNS,
        )
    )
    aggs = {}
    for direction in ("departing", "arriving"):
        aggs[f"{direction}_tickets"] = F.expr(
            f"sum(if(side = '{direction}', n_tickets, 0))"
        )
        aggs[f"{direction}_revenue"] = sum_money(
            f"if(side = '{direction}', total_revenue, 0)"
        )
    per_airport = endpoint_sales.groupBy("iata_code").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return airports.join(per_airport, "iata_code", "left").select(
        "iata_code",
        "city",
        "latitude",
        "longitude",
        *(zero_if_null(name).alias(name) for name in aggs),
    )


def summarize_filtered_revenue(
    tickets: DataFrame,
    routes: DataFrame,
    airports: DataFrame,
    filters: RevenueFilters = RevenueFilters(),
    group_by: str = "destination_country",
) -> DataFrame:
    """Apply the filters, then aggregate tickets, routes and revenue by a route or airport column."""
    sales = filters.on_routes(
        _aggregate_route_sales_with_airports(
            filters.on_tickets(tickets), routes, airports
        )
    )
    return reaggregate_sales(
        sales, group_by, n_routes=F.count_distinct("route_code")
    ).select(group_by, "n_tickets", "n_routes", "total_revenue", "avg_ticket_value")


def top_routes_per_continent(
    tickets: DataFrame, routes: DataFrame, airports: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` routes by revenue per origin continent, with their share of its total revenue.

    The continent subtotal is ranked ahead of its routes so that it is still available after the top-N filter.
    """
    route_keys = ("route_code", "origin", "destination")
    totals = aggregate_subtotals(
        lookup(
            _aggregate_route_sales(tickets, routes),
            airports,
            "origin",
            "iata_code",
            "origin_",
        ),
        {"continent": ["origin_continent"], "route": ["origin_continent", *route_keys]},
        total("n_tickets").alias("n_tickets"),
        sum_money("total_revenue").alias("total_revenue"),
    )
    sort_order = [
        F.expr("level = 'route'"),
        *descending_order("total_revenue", *route_keys),
    ]
    continent_revenue = F.first("total_revenue").over(
        Window.partitionBy("origin_continent").orderBy("rank")
    )
    return (
        top_n_per_group(totals, ["origin_continent"], n + 1, sort_order)
        .withColumn("revenue_share", safe_divide("total_revenue", continent_revenue))
        .where("level = 'route'")
        .selectExpr(
            "origin_continent",
            "rank - 1 AS rank",
            *route_keys,
            "n_tickets",
            "total_revenue",
            "revenue_share",
        )
    )


def premium_routes(tickets: DataFrame) -> DataFrame:
    """Flag routes above the median in revenue but not in tickets as premium, and the reverse as low-yield."""
    sales = materialize(
        aggregate_sales(tickets, "route_code").select(
            "route_code", *REVENUE_METRIC_COLUMNS
        )
    )
    route_sales = sales.where("route_code IS NOT NULL")
    metric_values = route_sales.selectExpr(
        f"posexplode(array(cast(n_tickets AS {MONEY_TYPE}), total_revenue)) AS (series, value)"
    )
    series_stats = metric_values.groupBy("series").agg(
        *map(F.expr, ("count(*) AS n", "min(value) AS min", "max(value) AS max"))
    )
    median_bounds = series_quantiles(series_stats, lambda _: metric_values, MEDIAN)
    medians = dict(
        median_bounds.select("series", interpolate_quantile("median")).collect()
    )
    median_tickets = F.lit(medians.get(0))
    median_revenue = F.lit(medians.get(1))
    is_high_volume = F.col("n_tickets") > median_tickets
    is_high_revenue = F.col("total_revenue") > median_revenue
    return route_sales.withColumns(
        {
            "median_tickets": median_tickets.cast("double"),
            "median_revenue": median_revenue.cast("double"),
            "is_premium": is_high_revenue & ~is_high_volume,
            "is_low_yield": is_high_volume & ~is_high_revenue,
        }
    )


def with_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Join the origin and destination airport columns, prefixed with ``origin_`` and ``destination_``."""
    with_origin = lookup(routes, airports, "origin", "iata_code", "origin_")
    return lookup(with_origin, airports, "destination", "iata_code", "destination_")


def _join_route_labels(sales: DataFrame, routes: DataFrame) -> DataFrame:
    labels = routes.withColumnsRenamed(
        {"origin": "route_origin", "destination": "route_destination"}
    )
    return sales.join(labels, "route_code", "left")


def _aggregate_route_sales(tickets: DataFrame, routes: DataFrame) -> DataFrame:
    return aggregate_sales(tickets, "route_code").join(routes, "route_code", "left")


def _aggregate_route_sales_with_airports(
    tickets: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    return with_airports(_aggregate_route_sales(tickets, routes), airports)
