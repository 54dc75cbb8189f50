"""Tests that approximate counts and percentiles stay within their error bounds."""

import math

import pytest

from skyledger.analytics import demand
from skyledger.operators.profiling import approx_column_profile
from skyledger.plans.registry import REPORTS, get_report_sql, add_cleaned_table_ctes
from tests.comparison import collect_rows, run_sql


@pytest.fixture(params=["typical_dir", "awkward_dir", "empty_dir"])
def raw_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_percentiles_within_rank_tolerance(row, sorted_amounts):
    n = len(sorted_amounts)
    assert row.n_tickets == n
    for name, fraction in demand.PERCENTILES.items():
        min_rank = max(math.floor((fraction - 0.005) * n), 1)
        max_rank = min(math.ceil((fraction + 0.005) * n) + 1, n)
        assert sorted_amounts[min_rank - 1] <= row[name] <= sorted_amounts[max_rank - 1]


def test_approx_distinct_count_per_column(spark, raw_dir):
    exact = run_sql(raw_dir, get_report_sql("column_profile")).to_pylist()
    estimated = REPORTS["approx_column_profile"](spark, raw_dir).collect()
    assert {
        (row.table, row.column): (row.nulls, row.approx_unique) for row in estimated
    } == {
        (row["table"], row["column"]): (row["nulls"], approx_count(row["n_unique"]))
        for row in exact
    }


def test_column_sketches_are_merged_across_partitions(spark):
    df = spark.range(500_000, numPartitions=40).selectExpr(
        "id", "string(nullif(id % 70000, 0)) AS code"
    )
    assert collect_rows(approx_column_profile({"t": df})) == [
        ("t", "id", 500_000, 0, approx_count(500_000)),
        ("t", "code", 500_000, 8, approx_count(70_000)),
    ]


def test_approx_distinct_passengers_per_route(spark, raw_dir):
    query = """
        SELECT ['route_year', 'route', NULL, 'network'][grouping(route_code, year) + 1] AS level, route_code, year,
            count(*) AS n_tickets, count(DISTINCT passenger_id) AS people
        FROM (SELECT *, year(departure) AS year FROM sold)
        GROUP BY ROLLUP (route_code, year)
    """
    exact = (
        row.values()
        for row in run_sql(raw_dir, add_cleaned_table_ctes(query)).to_pylist()
    )
    estimated = REPORTS["approx_route_passengers"](spark, raw_dir).collect()
    assert {row[:3]: row[3:] for row in estimated} == {
        tuple(key): (n, approx_count(n_passengers)) for *key, n, n_passengers in exact
    }


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    tickets = spark.range(300_000, numPartitions=1).selectExpr(
        "id * 7 AS passenger_id",
        "'R1' AS route_code",
        "TIMESTAMP_NTZ '2024-01-01' AS departure",
    )
    estimates, estimates_with_duplicates = (
        {row.approx_passengers for row in demand.approx_route_passengers(df).collect()}
        for df in (tickets, tickets.union(tickets).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert [*estimates] == [approx_count(300_000)]


def test_percentiles_per_route_and_cabin(spark, raw_dir):
    query = """
        SELECT route_code, class, list(total_amount::DOUBLE ORDER BY total_amount) AS amounts
        FROM sold WHERE total_amount NOTNULL GROUP BY ALL
    """
    exact = {
        (row["route_code"], row["class"]): row
        for row in run_sql(raw_dir, add_cleaned_table_ctes(query)).to_pylist()
    }
    estimated = REPORTS["approx_ticket_value_percentiles"](spark, raw_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        assert_percentiles_within_rank_tolerance(row, exact[row[:2]]["amounts"])


def test_percentiles_of_large_group_across_partitions(spark):
    n = 400_009
    tickets = spark.range(n, numPartitions=64).selectExpr(
        "'R1' AS route_code", "'economy' AS class", f"id * 7919 % {n} AS total_amount"
    )
    assert_percentiles_within_rank_tolerance(
        demand.approx_ticket_value_percentiles(tickets).first(), range(n)
    )
