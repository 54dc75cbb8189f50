"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import clusters, fares, forecast
from skyledger.operators.kmeans import assign_clusters
from skyledger.plans.airline import AirlineDataset
from skyledger.plans.registry import REPORTS, add_cleaned_table_ctes
from tests.comparison import (
    assert_same_rows,
    collect_row_counts,
    collect_rows,
    run_sql,
    collect_values,
)

PRICED_TICKETS_SQL = """
    sold JOIN (SELECT route_code, min(distance) AS distance FROM clean_routes WHERE distance > 0 GROUP BY 1)
    USING (route_code) WHERE price > 0 AND class IN ('economy', 'premium', 'business')
"""

# Model name -> (prediction column, reference SQL for the remaining columns).
TRAINING_DATA_QUERIES = {
    "expected_fare_model": (
        "expected_price",
        f"""
        SELECT route_code, class, month(departure)::INT AS month, count(*) AS n_tickets, distance,
            avg(price) AS avg_price
        FROM {PRICED_TICKETS_SQL} AND year(departure) = 2025 GROUP BY ALL
        """,
    ),
    "route_demand_forecast": (
        "forecast_tickets",
        """
        SELECT route_code, slot::INT AS month,
            count(*) FILTER (month(departure) = slot AND year(departure) = 2025) AS actual_tickets,
            count(*) FILTER (month(departure) = slot AND year(departure) = 2024) AS prior_year_tickets
        FROM (SELECT *, unnest(range(1, 13)) AS slot FROM sold WHERE route_code NOTNULL)
        GROUP BY route_code, slot HAVING bool_or(year(departure) IN (2023, 2024))
        """,
    ),
    "passenger_clusters": (
        "cluster",
        """
        SELECT passenger_id, count(*) AS n_tickets, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spend,
            count(*) FILTER (class IN ('premium', 'business')) / count(*) AS upper_cabin_share
        FROM sold WHERE passenger_id NOTNULL GROUP BY ALL
        """,
    ),
}


@pytest.fixture(scope="module")
def typical(spark, typical_dir):
    return AirlineDataset(spark, typical_dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", TRAINING_DATA_QUERIES)
def test_observed_columns_match_sql_and_predictions_are_finite(
    spark, request, model, tables
):
    raw_dir, (prediction_col, query) = (
        request.getfixturevalue(tables),
        TRAINING_DATA_QUERIES[model],
    )
    result = REPORTS[model](spark, raw_dir).toArrow()
    assert_same_rows(
        result.drop_columns(prediction_col),
        run_sql(raw_dir, add_cleaned_table_ctes(query)),
    )
    assert all(0 <= value < math.inf for value in result[prediction_col].to_pylist())


def test_fare_model_beats_cabin_mean_baseline_without_leakage(typical, typical_dir):
    tickets, routes = typical.tables("tickets", "routes")
    predictions_df = fares.predict_fares(tickets, routes, 2025)
    query = f"SELECT class, avg(price) AS mean FROM {PRICED_TICKETS_SQL} AND year(departure) < 2025 GROUP BY ALL"
    eval_pdf = predictions_df.toPandas().merge(
        run_sql(typical_dir, add_cleaned_table_ctes(query)).to_pandas()
    )
    model_error, baseline_error = (
        eval_pdf.n_tickets @ abs(eval_pdf[column] - eval_pdf.avg_price)
        for column in ("expected_price", "mean")
    )
    assert model_error <= 0.6 * baseline_error

    perturbed_tickets = tickets.withColumn(
        "price", F.expr("if(year(departure) = 2025, price * 9, price)")
    )
    columns = ("route_code", "class", "month", "expected_price")
    assert collect_row_counts(
        fares.predict_fares(perturbed_tickets, routes, 2025), *columns
    ) == collect_row_counts(predictions_df, *columns)


@pytest.mark.parametrize(("history", "expected"), [([], 1), ([2024], 80)])
def test_fare_model_with_little_or_no_training_data(table, history, expected):
    ticket_rows = [
        ("R1", "economy", datetime(year, 5, 1), Decimal(80), Decimal(90))
        for year in (*history, 2025)
    ]
    schema = "route_code string, class string, departure timestamp_ntz, price decimal(18,2), total_amount decimal(18,2)"
    routes = table("route_code string, distance int", ("R1", 700))
    assert collect_values(
        fares.predict_fares(table(schema, *ticket_rows), routes, 2025), "expected_price"
    ) == [expected]


def test_forecast_beats_prior_year_baseline_without_leakage(typical):
    tickets = typical.table("tickets")
    forecast_df = forecast.forecast_route_demand(tickets, 2025)
    actual, prior_year, predicted = np.array(
        collect_rows(
            forecast_df, "actual_tickets", "prior_year_tickets", "forecast_tickets"
        )
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        prior_year - actual
    )

    training_tickets = tickets.where("year(departure) < 2025").repartition(5)
    columns = ("route_code", "month", "forecast_tickets")
    assert collect_row_counts(
        forecast.forecast_route_demand(training_tickets, 2025), *columns
    ) == collect_row_counts(forecast_df, *columns)


def test_forecast_reproduces_stable_seasonality(table):
    ticket_rows = [
        (route, datetime(year, month, 1))
        for year in (2023, 2024)
        for route, month in [("ski", 1), ("sun", 7)] * 6
    ]
    forecast_df = forecast.forecast_route_demand(
        table("route_code string, departure timestamp_ntz", *ticket_rows), 2025
    )
    expected = {("ski", 1, 6), ("sun", 7, 6)}
    assert (
        set(
            collect_rows(
                forecast_df.where("forecast_tickets > 0"),
                "route_code",
                "month",
                "forecast_tickets",
            )
        )
        == expected
    )


def test_passenger_clusters_are_compact_and_deterministic(typical):
    tickets = typical.table("tickets")
    clustered_df = clusters.passenger_clusters(tickets)
    rows = collect_rows(
        clustered_df, "n_tickets", "total_spend", "upper_cabin_share", "cluster"
    )
    n_tickets, spend, upper_cabin_share, labels = np.array(rows, dtype=float).T
    features = np.column_stack(
        [np.log(n_tickets), np.log1p(spend.clip(0)), upper_cabin_share]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    inertia = sum(
        scaled_features[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    assert inertia <= 0.35 * (scaled_features**2).sum()
    assert collect_row_counts(
        clusters.passenger_clusters(tickets.repartition(7))
    ) == collect_row_counts(clustered_df)


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([0.0, 0.1, 0.2, 50.0, 50.1, 99.0], [1, 2, 3]),
        ([0.0] * 40 + [1e-7, 1000.0], [1, 1, 40]),
        ([1.0, 1.0, 2.0], [1, 2]),
        ([5.0, 5.0], [2]),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(table, values, sizes):
    clustered_df = assign_clusters(
        table("x double", *values), [F.col("x"), F.lit(3.0)], k=3
    )
    assert sorted(Counter(collect_values(clustered_df, "cluster")).values()) == sizes
