"""Test route indicators against hand-calculated values, and the recommendations derived from them."""

from datetime import datetime
from decimal import Decimal

import pytest

from skyledger.analytics.route_review import (
    ReviewThresholds,
    with_recommendations,
    compute_route_indicators,
)
from skyledger.plans.flights import route_review_recommendations
from skyledger.plans.registry import add_cleaned_table_ctes
from tests.comparison import assert_matches_sql, collect_rows, collect_values

INDICATORS_SCHEMA = "n_tickets int, seats_offered int, load_index double, yield_index double, tax_share double"


def test_indicators_do_not_double_count_duplicate_keys(table):
    def make_ticket(route, fare, tax):
        return route, Decimal(fare), Decimal(tax), Decimal(0), Decimal(fare + tax)

    amounts_ddl = ", ".join(
        f"{name} decimal(18,2)"
        for name in ("price", "airport_tax", "local_tax", "total_amount")
    )
    ticket_rows = (
        [make_ticket("A", 100, 25)] * 9
        + [make_ticket("B", 400, 0)] * 3
        + [make_ticket(None, 1, 1)]
    )
    tickets = table(f"route_code string, {amounts_ddl}", *ticket_rows)
    noon = datetime(2024, 5, 1, 12)
    flight_rows = [
        ("F1", "A", noon, "X"),
        ("F1", "A", noon, "Y"),
        ("F2", "B", noon, "X"),
        ("F3", "B", noon, "leased"),
    ]
    indicators = compute_route_indicators(
        tickets,
        table(
            "flight_id string, route_code string, departure timestamp_ntz, airplane string",
            *flight_rows,
        ),
        table(
            "route_code string, origin string, destination string, distance int",
            ("A", "OSL", "BGO", 500),
            ("A", "OSL", "BGO", -1),
            ("B", "OSL", "TOS", 1000),
        ),
        table(
            "aircraft_registration string, total_seats bigint",
            ("X", 10),
            ("X", 10),
            ("Y", 6),
        ),
        table("iata_code string, airport_tax double", ("OSL", 10.0), ("OSL", 12.0)),
    )
    network_load = 12 / 30
    peer_yield = (900 + 1200) / (9 * 500 + 3 * 1000)
    columns = (
        "total_flights",
        "seats_offered",
        "load_index",
        "yield_index",
        "tax_share",
    )
    assert collect_rows(indicators.orderBy("route_code"), *columns) == [
        pytest.approx((1, 10, 0.9 / network_load, 0.2 / peer_yield, 0.2)),
        pytest.approx((2, 20, 0.15 / network_load, 0.4 / peer_yield, 0)),
    ]


def test_flights_with_null_departure_are_not_deduplicated(table):
    amounts_ddl = ", ".join(
        f"{name} decimal(18,2)"
        for name in ("price", "airport_tax", "local_tax", "total_amount")
    )
    undated_flights = [("F1", "A", None, "X"), ("F1", "A", None, "Y")]
    indicators = compute_route_indicators(
        table(
            f"route_code string, {amounts_ddl}", *[("A", None, None, None, None)] * 8
        ),
        table(
            "flight_id string, route_code string, departure timestamp_ntz, airplane string",
            *undated_flights,
        ),
        table("route_code string, origin string, destination string, distance int"),
        table("aircraft_registration string, total_seats bigint", ("X", 10), ("Y", 6)),
        table("iata_code string, airport_tax double"),
    )
    assert collect_rows(
        indicators, "total_flights", "seats_offered", "load_factor"
    ) == [(2, 16, 0.5)]


def test_first_matching_rule_determines_recommendation(table):
    cases = {
        (5, 10, 2.0, 0.1, 0.9): ("too little data", ""),
        (99, 100, 1.5, 0.5, 0.1): ("raise fares", "high load, low yield"),
        (99, 100, 1.5, 1.0, 0.4): ("add capacity", "high load, high taxes"),
        (40, 900, 0.2, 1.6, 0.1): ("lower fares", "low load, high yield"),
        (0, 900, 0.0, None, None): ("reduce capacity", "low load"),
        (99, None, None, 1.0, 0.4): ("review pricing", "high taxes"),
        (99, 200, 1.0, 1.0, 0.1): ("no change", ""),
    }
    assert collect_rows(
        with_recommendations(table(INDICATORS_SCHEMA, *cases)),
        "recommendation",
        "reasons",
    ) == [*cases.values()]


def test_seat_and_fare_changes_are_computed_only_for_outlier_routes(table):
    routes = table(
        INDICATORS_SCHEMA,
        (99, 100, 1.5, 0.5, 0.1),
        (40, 900, 0.2, 2.0, 0.1),
        (99, 200, 1.1, 0.9, 0.1),
    )
    assert collect_rows(with_recommendations(routes), "seat_change", "fare_change") == [
        (50, 1),
        (-720, -0.5),
        (None, None),
    ]


def test_thresholds_are_configurable(table):
    recommendations = with_recommendations(
        table(INDICATORS_SCHEMA, (5, 10, 2.0, 1.0, 0.1)),
        ReviewThresholds(min_tickets=5),
    )
    assert collect_values(recommendations, "recommendation") == ["add capacity"]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_each_route_with_flights_or_tickets_gets_one_recommendation(
    spark, request, tables
):
    raw_dir = request.getfixturevalue(tables)
    query = """
        SELECT route_code, count(DISTINCT flight) FILTER (keyed) + count(*) FILTER (NOT keyed) AS total_flights,
            count(ticket_id) AS n_tickets
        FROM (
            FROM sold UNION ALL BY NAME
            SELECT route_code, (flight_id, departure) AS flight, flight_id NOTNULL AND departure NOTNULL AS keyed
            FROM clean_flights
        )
        WHERE route_code NOTNULL GROUP BY ALL
    """
    recommendations = route_review_recommendations(spark, raw_dir).where(
        "recommendation IS NOT NULL"
    )
    assert_matches_sql(
        recommendations.select("route_code", "total_flights", "n_tickets"),
        raw_dir,
        add_cleaned_table_ctes(query),
    )
