"""Forecast a year of monthly ticket demand per route from the previous two years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.demand import collect_monthly_counts
from skyledger.functions.dates import year_and_month
from skyledger.operators.joins import with_totals
from skyledger.session import materialize

# Growth outside these bounds is more likely an incomplete year of data than a lasting trend.
GROWTH_LIMITS = (2 / 3, 3 / 2)


def forecast_route_demand(tickets: DataFrame, year: int) -> DataFrame:
    """Return monthly forecasts and actuals for each route with tickets in the two years before ``year``.

    Monthly counts for a single route are noisy, so the forecast distributes the route's two-year total
    by network-wide seasonality and scales it by network growth. The route's own seasonality is blended
    in, weighted by how consistently route-level patterns repeated from the first year to the second.
    """
    years_by_column = {"first": year - 2, "second": year - 1, "actual": year}
    monthly_df = materialize(
        tickets.groupBy("route_code", *year_and_month("departure"))
        .count()
        .where(F.isnotnull("route_code") & F.col("year").between(year - 2, year))
        .groupBy("route_code")
        .agg(
            *(
                collect_monthly_counts("count", f"year = {column_year:d}").alias(name)
                for name, column_year in years_by_column.items()
            ),
            F.expr(f"sum(if(year = {year - 2:d}, count, 0)) AS first_year"),
            F.expr(f"sum(if(year < {year:d}, count, 0)) AS both_years"),
        )
        .where("both_years > 0")
        .withColumn("month", F.expr("sequence(1, 12)"))
        .selectExpr(
            "route_code",
            "first_year",
            "both_years",
            "inline(arrays_zip(month, first, second, actual))",
        )
        .transform(
            with_totals, "month", season=F.expr("sum(first + second) / sum(both_years)")
        )
    )
    scale, route_weight = _estimate_network_parameters(monthly_df)
    forecast = scale * (
        route_weight * F.expr("first + second")
        + (1 - route_weight) * F.expr("both_years * season")
    )
    return monthly_df.select(
        "route_code",
        "month",
        F.col("actual").alias("actual_tickets"),
        F.col("second").alias("prior_year_tickets"),
        forecast.alias("forecast_tickets"),
    )


def _estimate_network_parameters(monthly_df: DataFrame) -> tuple[float, float]:
    """Return the scale factor from two-year totals to next year's demand, and the weight of route-level seasonality.

    The weight is the split-half reliability of the two-year sum: the share of its variance around
    network seasonality that is common to both years.
    """
    first_residual = "(first - first_year * season)"
    second_residual = "(second - (both_years - first_year) * season)"
    first_total, second_total, reliability = monthly_df.selectExpr(
        "sum(first)",
        "sum(second)",
        f"round(try_divide(4 * sum({first_residual} * {second_residual}), sum(pow({first_residual} + {second_residual}, 2))), 6)",
    ).first()
    if not first_total or not second_total:
        return 1.0, 0.0
    growth = min(max(second_total / first_total, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
    return second_total * growth / (first_total + second_total), min(
        max(reliability or 0.0, 0.0), 1.0
    )
