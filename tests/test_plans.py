"""Test the physical plan properties that the reports rely on to scale."""

import re

import pytest

from skyledger.analytics import assurance, fleet, revenue
from skyledger.operators.cleaning import drop_duplicate_rows
from skyledger.operators.explore import numeric_summary_by_category
from skyledger.operators.joins import lookup
from skyledger.plans.airline import AirlineDataset
from skyledger.plans.registry import REPORTS
from skyledger.rules import CABINS
from skyledger.schemas import MASTER_TABLE
from tests.comparison import get_query_plan, collect_rows


def get_executed_plan(df):
    """Execute the DataFrame and return its final operator tree (root first) and the full plan text."""
    df.collect()
    plan = get_query_plan(df)
    return (
        "".join(
            re.findall(r"== Final Plan ==(.*?)== Initial Plan ==", plan, re.DOTALL)
        ),
        plan,
    )


def get_scanned_columns(df, table_name):
    """Return the set of columns read by each executed scan of the table."""
    tree, details = get_executed_plan(df)
    scans = dict(
        re.findall(
            r"^\((\d+)\) Scan parquet \n(.*?ReadSchema: .*?)$",
            details,
            re.DOTALL | re.MULTILINE,
        )
    )
    executed_scans = (
        scans[node_id] for node_id in re.findall(r"Scan parquet +\((\d+)\)", tree)
    )
    return [
        set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]))
        for scan in executed_scans
        if f"/{table_name}.parquet" in scan
    ]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        ("revenue_by_week", "departure total_amount"),
        ("revenue_by_city_pair", "route_code total_amount"),
        ("top_routes_per_continent", "route_code total_amount"),
        ("airport_tax_by_geography", "route_code airport_tax local_tax"),
        ("seasonal_demand_index", "route_code departure"),
        ("market_cabin_index", "passenger_id class"),
        ("approx_route_passengers", "passenger_id route_code departure"),
        ("dashboard_kpis_all_filters", "route_code total_amount"),
    ],
)
def test_tickets_are_scanned_once_with_column_pruning(
    spark, awkward_dir, report, columns
):
    assert get_scanned_columns(REPORTS[report](spark, awkward_dir), "tickets") == [
        set(columns.split())
    ]


@pytest.mark.parametrize(
    "report",
    [
        "fleet_review_list",
        "fleet_fuel_estimate",
        "dashboard_kpis_all_filters",
        "flight_master_join_checks",
    ],
)
def test_flights_are_scanned_once(spark, awkward_dir, report):
    assert len(get_scanned_columns(REPORTS[report](spark, awkward_dir), "flights")) == 1


def test_join_checks_scan_disjoint_ticket_columns(spark, awkward_dir):
    scans = get_scanned_columns(
        REPORTS["ticket_join_checks"](spark, awkward_dir), "tickets"
    )
    assert sorted(scans, key=len) == [
        {"passenger_id"},
        {"flight_id", "route_code", "departure"},
    ]


def test_lookup_tables_are_broadcast_only_below_threshold(spark, awkward_dir):
    tree, _ = get_executed_plan(AirlineDataset(spark, awkward_dir).master())
    assert tree.count("BroadcastHashJoin") == 4 and "Python" not in tree

    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert (
        "Broadcast"
        not in get_executed_plan(
            AirlineDataset(low_threshold_session, awkward_dir).master()
        )[0]
    )


@pytest.fixture
def crowded(spark):
    """Return skewed flights (a third share one key) in a session with no auto-broadcast and an 8 kB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skewed_keys_df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS n"
    )
    return skewed_keys_df.selectExpr(
        "'F' || n AS flight_id",
        "'R' || n AS route_code",
        "make_timestamp_ntz(2000 + n, 1, 1, 0, 0, 0) AS departure",
        "md5(string(id)) AS airplane",
    )


def test_route_lookup_uses_skew_join_when_broadcast_is_disabled(crowded):
    routes = drop_duplicate_rows(crowded.select("route_code"))
    assert (
        "skew=true"
        in get_executed_plan(
            lookup(crowded, routes, "route_code", "route_code", "route_")
        )[0]
    )


def test_load_factors_use_skew_join_for_hot_flight_key(crowded):
    airplanes = crowded.sparkSession.range(1).selectExpr(
        "'A' AS aircraft_registration", "100 AS total_seats"
    )
    load_factors = fleet.compute_load_factors(
        crowded, airplanes, crowded.selectExpr("*", "1.00 AS total_amount")
    )
    assert "skew=true" in get_executed_plan(load_factors)[0]


def test_fare_realization_uses_skew_join_for_hot_flight_key(crowded):
    tickets = crowded.selectExpr("*", "airplane AS class", "1.00 AS price")
    flights = crowded.selectExpr("*", *(f"2.00 AS price_{cabin}" for cabin in CABINS))
    assert (
        "skew=true"
        in get_executed_plan(assurance.fare_realization(tickets, flights))[0]
    )


@pytest.mark.parametrize(
    ("report", "table"),
    [
        ("duplicate_keys", "tickets"),
        ("revenue_reconciliation", "tickets"),
        ("fare_realization", "tickets"),
        ("dashboard_kpis", MASTER_TABLE),
        ("dashboard_kpi_cards", MASTER_TABLE),
    ],
)
def test_table_is_scanned_once_when_broadcast_is_disabled(
    spark, awkward_dir, report, table
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = REPORTS[report](session, awkward_dir)
    assert len(get_scanned_columns(result, table)) == 1
    assert "Broadcast" not in get_query_plan(
        result
    ) and "ExistingRDD" not in get_query_plan(result)


def test_high_cardinality_medians_do_not_collect_to_driver(spark, monkeypatch):
    df = spark.range(9000).selectExpr("id % 3000 AS category", "id AS amount")
    with monkeypatch.context() as patched:
        for method_name in ("collect", "toArrow", "toPandas"):
            patched.setattr(type(df), method_name, None)
        summary = numeric_summary_by_category(df, "category", "amount", n=10**6)
    assert dict(collect_rows(summary, "category", "median_amount")) == {
        key: key + 3000 for key in range(3000)
    }


def test_tickets_are_aggregated_at_full_precision_before_join(spark, awkward_dir):
    tree, details = get_executed_plan(
        revenue.aggregate_by_route(
            *AirlineDataset(spark, awkward_dir).tables("tickets", "routes")
        )
    )
    assert "Join" not in tree[tree.index("HashAggregate") : tree.index("Scan parquet")]
    assert "partial_sum(total_amount#" in details and "UnscaledValue" not in details


def test_parameterized_filters_are_pushed_down(spark, awkward_dir):
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_query_plan(REPORTS["source_parameter_query"](spark, awkward_dir)),
    ).group()
    assert (
        "EqualTo(class,business)" in pushed_filters
        and "LessThan(departure,2025-01-01" in pushed_filters
    )


def test_departure_date_range_is_pushed_down(spark, awkward_dir):
    plan = get_query_plan(REPORTS["revenue_filtered_summary"](spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(departure,2024-01-01" in plan
        and "LessThan(departure,2025-07-01" in plan
    )
