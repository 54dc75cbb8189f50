"""Demand analytics: seasonality, ticket value distributions and distinct passenger counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import MONTHS
from skyledger.functions.measures import zero_if_null, total
from skyledger.operators.joins import broadcast_if_small, null_safe_join, with_totals
from skyledger.operators.quantiles import group_quantiles, interpolate_quantile
from skyledger.operators.ranking import aggregate_subtotals
from skyledger.session import materialize

BOX_PLOT_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PERCENTILES = {
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
# 2^13 HyperLogLog registers give a standard error of 1.2% and use 4 kB per route and year.
SKETCH_SIZE_BITS = 13


def collect_monthly_counts(count_column: str, condition: str = "true") -> Column:
    """Aggregate a count column into an array from January to December, with 0 for a month without rows."""
    monthly_sums = ", ".join(
        f"sum(if(month = {month} AND {condition}, {count_column}, 0))"
        for month in MONTHS
    )
    return F.expr(f"array({monthly_sums})")


def seasonal_index(tickets: DataFrame) -> DataFrame:
    """Compute each route's ticket count per calendar month relative to its monthly average, pooling all years.

    An index of 1 is an average month, for the route itself or for the whole network. The peak is
    the month with the most tickets; ties go to the earliest month.
    """
    monthly_counts = (
        tickets.groupBy("route_code", F.month("departure").alias("month"))
        .count()
        .dropna()
        .groupBy("route_code")
        .agg(
            collect_monthly_counts("count").alias("by_month"),
            F.sum("count").alias("route_tickets"),
        )
        .selectExpr("*", "posexplode(by_month) AS (position, n_tickets)")
    )
    return with_totals(
        monthly_counts,
        "position",
        network_index=F.expr("12 * sum(n_tickets) / sum(route_tickets)"),
    ).select(
        "route_code",
        F.expr("position + 1 AS month"),
        "n_tickets",
        F.expr("12 * n_tickets / route_tickets AS seasonal_index"),
        "network_index",
        F.expr(
            "position + 1 = array_position(by_month, array_max(by_month)) AS is_peak"
        ),
    )


def compute_ticket_value_quartiles(tickets: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of the amount paid per cabin, using the 1.5 * IQR rule for outliers.

    Tickets are scanned once and materialized as counts per cabin and amount, which all later passes reuse.
    """
    amount_counts = materialize(
        tickets.where("total_amount IS NOT NULL")
        .groupBy("class", "total_amount")
        .count()
    )
    quartiles = group_quantiles(
        amount_counts, ["class"], "total_amount", BOX_PLOT_QUANTILES
    ).select(
        "class",
        *(interpolate_quantile(name).alias(name) for name in BOX_PLOT_QUANTILES),
    )
    is_inlier = "total_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return (
        null_safe_join(
            amount_counts, broadcast_if_small(materialize(quartiles)), ["class"]
        )
        .groupBy("class")
        .agg(
            F.expr("sum(count) AS n_tickets"),
            F.expr("min(total_amount) AS min_value"),
            *(F.expr(f"double(min({name})) AS {name}") for name in BOX_PLOT_QUANTILES),
            F.expr("max(total_amount) AS max_value"),
            F.expr(f"sum(if({is_inlier}, 0, count)) AS n_outliers"),
        )
    )


def approx_ticket_value_percentiles(
    tickets: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of the amount paid per route and cabin, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(
        F.expr("double(total_amount)"),
        list(percentiles.values()),
        round(1 / rank_error),
    )
    return (
        tickets.where("total_amount IS NOT NULL")
        .groupBy("route_code", "class")
        .agg(F.count("*").alias("n_tickets"), estimates.alias("estimates"))
        .withColumns(
            {
                name: F.col("estimates")[position]
                for position, name in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def approx_route_passengers(
    tickets: DataFrame, size_bits: int = SKETCH_SIZE_BITS
) -> DataFrame:
    """Estimate distinct passengers per route and year, per route, and for the whole network.

    The coarser levels merge the yearly HyperLogLog sketches. Each sketch is also unioned with itself
    before estimation, because the estimate of an unmerged sketch depends on insertion order.
    """
    yearly_sketches = tickets.groupBy(
        "route_code", F.year("departure").alias("year")
    ).agg(
        F.count("*").alias("n_tickets"),
        F.expr(f"hll_sketch_agg(passenger_id, {size_bits:d}) AS sketch"),
    )
    levels = {
        "route_year": ["route_code", "year"],
        "route": ["route_code"],
        "network": [],
    }
    merged_sketches = aggregate_subtotals(
        yearly_sketches,
        levels,
        total("n_tickets").alias("n_tickets"),
        F.expr("hll_union_agg(sketch) AS sketch"),
    )
    estimate = zero_if_null(F.expr("hll_sketch_estimate(hll_union(sketch, sketch))"))
    return merged_sketches.withColumn("approx_passengers", estimate).drop("sketch")
