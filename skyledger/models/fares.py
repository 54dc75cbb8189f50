"""Fare models: a simple linear regression on distance, and a log-linear model for benchmarking actual fares."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.sales import aggregate_sales
from skyledger.functions.dates import MONTHS, year_and_month
from skyledger.operators.joins import with_totals
from skyledger.rules import CABINS
from skyledger.session import materialize

log = logging.getLogger(__name__)

# Knots of the fare-distance spline, in kilometres.
DISTANCE_KNOTS = (400, 1000, 2500, 6000)
# Departure age is capped at this many years so that an invalid date cannot skew the trend.
TREND_YEARS = 3
RIDGE_PENALTY = 1e-4
# Predictions are clamped to the range of positive prices that a ticket can store.
FARE_LIMITS = (0.01, 1e16)


def fit_distance_trend(tickets: DataFrame, routes: DataFrame) -> DataFrame:
    """Regress amount paid on distance per cabin, returning the least-squares slope, intercept and R-squared.

    All tickets on a route share one distance, so the fit needs only each route's count, mean and
    variance. Sums of squares are centered on the cabin means for numerical stability.
    """
    route_stats_df = materialize(
        tickets.where("total_amount > 0")
        .selectExpr("route_code", "class", "double(total_amount) AS amount")
        .groupBy("route_code", "class")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(amount) AS amount"),
            F.expr("var_pop(amount) AS variance"),
            F.expr("min(amount) AS least"),
            F.expr("max(amount) AS most"),
        )
        .join(routes.where("distance > 0"), "route_code")
    )
    weighted_means = {
        f"mean_{name}": F.expr(f"sum(double(n) * {name}) / sum(n)")
        for name in ("distance", "amount")
    }
    return (
        with_totals(route_stats_df, "class", **weighted_means)
        .groupBy("class", *weighted_means)
        .agg(
            F.expr("sum(n) AS n_tickets"),
            F.expr(
                "sum(n * (distance - mean_distance) * (amount - mean_amount)) AS xy"
            ),
            F.expr(
                "if(min(distance) < max(distance), sum(n * pow(distance - mean_distance, 2)), NULL) AS xx"
            ),
            F.expr(
                "if(min(least) < max(most), sum(n * (variance + pow(amount - mean_amount, 2))), NULL) AS yy"
            ),
        )
        .selectExpr(
            "class",
            "n_tickets",
            "try_divide(xy, xx) AS slope",
            "mean_amount - mean_distance * try_divide(xy, xx) AS intercept",
            "try_divide(xy * xy, xx * yy) AS r_squared",
        )
    )


def predict_fares(tickets: DataFrame, routes: DataFrame, year: int) -> DataFrame:
    """Return the actual and predicted mean fare per route, cabin and month of ``year``, trained on earlier years.

    The model is multiplicative: a distance spline, cabin and month factors, and an annual trend.
    The route is not a feature, so routes priced differently from comparable ones show up as outliers.
    """
    valid_df = tickets.where(
        (F.col("price") > 0)
        & F.col("class").isin(*CABINS)
        & (F.year("departure") <= year)
    )
    distances_df = (
        routes.where("distance > 0")
        .groupBy("route_code")
        .agg(F.min("distance").alias("distance"))
    )
    output_columns = ["route_code", "class", "month", "n_tickets", "distance"]
    features_df = materialize(
        aggregate_sales(valid_df, "route_code", "class", *year_and_month("departure"))
        .join(distances_df, "route_code")
        .selectExpr(*output_columns, "year", "avg_ticket_price AS avg_price")
    ).withColumns({"features": _build_feature_vector(year), "label": F.ln("avg_price")})
    train_df = features_df.where(F.col("year") < year)
    scoring_df = features_df.where(F.col("year") == year)
    if train_df.isEmpty():
        log.warning(
            "No fares before %d to learn from; every expected price is 1.", year
        )
        predictions_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            weightCol="n_tickets",
            regParam=RIDGE_PENALTY,
            standardization=False,
            solver="normal",
        )
        predictions_df = regression.fit(train_df).transform(scoring_df)
    min_fare, max_fare = map(F.lit, FARE_LIMITS)
    expected_price = F.round(
        F.greatest(F.least(F.exp("prediction"), max_fare), min_fare), 2
    )
    return predictions_df.select(
        *output_columns, "avg_price", expected_price.alias("expected_price")
    )


def _build_feature_vector(year: int) -> Column:
    terms = [
        "ln(distance)",
        *(f"greatest(ln(distance / {knot}), 0)" for knot in DISTANCE_KNOTS),
        *(f"double(class = '{cabin}')" for cabin in CABINS),
        *(f"double(month = {month})" for month in MONTHS),
        f"greatest(year + (month - 1) / 12 - {year:d}, -{TREND_YEARS})",
    ]
    return array_to_vector(F.expr(f"array({', '.join(terms)})"))
