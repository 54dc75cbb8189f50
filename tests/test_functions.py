"""Tests for monetary sums, ratios and label formatting."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.sales import reaggregate_sales, aggregate_sales
from skyledger.functions.labels import (
    format_compact_number,
    format_route_endpoints,
    format_route_label,
)
from skyledger.functions.measures import sum_money, safe_divide, divide_if_positive
from skyledger.session import create_small_dataframe
from tests.comparison import collect_rows, collect_values

MAX_DECIMAL = Decimal("9999999999999999.99")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_money_is_exact_across_magnitudes(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    groups = {
        "around a million": [
            Decimal(text)
            for text in ("999999.99", "1000000", "-1000000.01", "-999999.99", "0.01")
        ],
        "largest": [MAX_DECIMAL] * 500,
        "cancelling": [MAX_DECIMAL, -MAX_DECIMAL, Decimal("0.07")],
        "mixed": [
            Decimal(rng.randrange(-(10**digits), 10**digits)) / 100
            for digits in [*range(1, 18)] * 20
        ],
    }
    rows = [
        (name, amount)
        for name, amounts in groups.items()
        for amount in (*amounts, None)
    ] + [("unpaid", None)]
    amounts_df = create_small_dataframe(
        session, rows, "name string, amount decimal(18,2)"
    ).repartition(3)
    totals_df = amounts_df.groupBy("name").agg(sum_money("amount").alias("total"))
    assert totals_df.dtypes[1] == ("total", "decimal(28,2)")
    assert dict(collect_rows(totals_df)) == {"unpaid": 0} | {
        name: sum(values) for name, values in groups.items()
    }
    assert collect_rows(
        amounts_df.where("name = 'nobody'").agg(sum_money("amount"))
    ) == [(0,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reaggregating_revenue_above_1e16_does_not_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    amount_expr = f"cast({MAX_DECIMAL} AS decimal(18,2)) AS total_amount"
    tickets = session.range(3000).selectExpr("id % 3 AS route_code", amount_expr)
    assert collect_values(
        reaggregate_sales(aggregate_sales(tickets, "route_code")), "total_revenue"
    ) == [3000 * MAX_DECIMAL]


def test_sum_money_sums_doubles_with_cent_precision(table):
    assert collect_rows(
        table("amount double", 0.1, 0.2, 2.5e6).agg(sum_money("amount"))
    ) == [(Decimal("2500000.30"),)]


def test_equal_fractions_give_equal_ratios(table):
    df = table(
        "a decimal(18,2), b int",
        *zip(map(Decimal, ("0.30", "0.10", "1", "1")), (3, 1, 0, -2)),
    )
    assert collect_rows(
        df.select(safe_divide("a", "b"), divide_if_positive("a", "b"))
    ) == [
        (0.1, 0.1),
        (0.1, 0.1),
        (None, None),
        (-0.5, None),
    ]


def test_format_compact_number(table):
    expected = {
        "0": "$0",
        "-0.30": "$-0",
        "2.5": "$2",
        "999.5": "$1,000",
        "1000": "$1.0K",
        "1150": "$1.1K",
        "1250": "$1.2K",
        "-48200": "$-48.2K",
        "999999": "$1000.0K",
        "3141592": "$3.14M",
        "7200000000000": "$7200.00B",
    }
    df = table("value decimal(28,2)", *map(Decimal, expected))
    assert collect_values(
        df.select(format_compact_number(F.col("value"), "$").alias("text")), "text"
    ) == [*expected.values()]


def test_format_compact_number_matches_python_midpoint_rounding(spark):
    midpoints = range(1050, 200_000, 100)
    formatted_df = spark.range(midpoints.start, midpoints.stop, midpoints.step).select(
        format_compact_number(F.col("id")).alias("text")
    )
    assert collect_values(formatted_df, "text") == [
        format(value / 1000, ".1f") + "K" for value in midpoints
    ]


def test_format_route_label_and_endpoints(table):
    routes = table(
        "code string, a string, b string", ("R1", "OSL", "LIS"), ("R2", None, "LIS")
    )
    assert collect_rows(
        routes.select(
            format_route_label("code", "a", "b"), format_route_endpoints("a", "b")
        )
    ) == [
        ("R1 (OSL -> LIS)", "OSL -> LIS"),
        ("R2 (None -> LIS)", None),
    ]
