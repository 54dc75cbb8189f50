"""Tests for reports run with non-default parameters."""

from datetime import date

import pytest

from skyledger.analytics.dashboard import DashboardFilters
from skyledger.analytics.fleet import FleetFilters, FleetThresholds
from skyledger.analytics.passengers import PassengerFilters
from skyledger.analytics.revenue import RevenueFilters
from skyledger.analytics.taxes import TaxFilters
from skyledger.analytics.traffic import NetworkFilters
from skyledger.operators.filters import Between
from skyledger.plans.registry import REPORTS, add_cleaned_table_ctes
from tests.comparison import assert_same_rows, run_sql

TICKETS_WITH_AIRPORTS_SQL = """
    sold LEFT JOIN clean_routes USING (route_code)
    LEFT JOIN clean_airports o ON origin = o.iata_code LEFT JOIN clean_airports d ON destination = d.iata_code
"""
ROUTES_FROM_SPAIN_SQL = "SELECT route_code FROM clean_routes JOIN clean_airports ON origin = iata_code WHERE country = 'Spain'"

# Each case is (report name, parameters, reference SQL for a subset of the report's columns).
CASES = [
    ("tickets_clean", {"drop_repeats": False}, "FROM sold"),
    (
        "passengers_enrich",
        {"as_of": date(2000, 2, 29)},
        "SELECT id, floor((DATE '2000-02-29' - birth_date) / 365.25)::BIGINT AS age_years FROM clean_passengers",
    ),
    (
        "top_categories",
        {
            "columns": ["seat"],
            "n": 2,
            "where": {"class": "premium", "route_code": "All"},
        },
        """
        SELECT seat AS value, count(*) AS n_rows FROM tickets
        WHERE class = 'premium' GROUP BY ALL ORDER BY n_rows DESC, value LIMIT 2
        """,
    ),
    (
        "numeric_summary_by_category",
        {"category": "class", "value": "passenger_id"},
        "SELECT class, median(passenger_id) AS median_passenger_id FROM sold GROUP BY ALL",
    ),
    (
        "revenue_filtered_summary",
        {"filters": RevenueFilters()},
        f"SELECT d.country AS destination_country, count(*) AS n_tickets FROM {TICKETS_WITH_AIRPORTS_SQL} GROUP BY ALL",
    ),
    (
        "revenue_filtered_summary",
        {
            "filters": RevenueFilters(
                origin_country=["Spain", "Chile"],
                destination=["MAD", "LHR", "JFK"],
                tax_share=Between(high=0.1),
            )
        },
        f"""
        SELECT d.country AS destination_country, count(*) AS n_tickets FROM {TICKETS_WITH_AIRPORTS_SQL}
        WHERE o.country IN ('Spain', 'Chile') AND destination IN ('MAD', 'LHR', 'JFK')
            AND total_amount > 0 AND 10 * (sold.airport_tax::DECIMAL(28, 2) + local_tax) <= total_amount
        GROUP BY ALL
        """,
    ),
    (
        "revenue_filtered_summary",
        {"filters": RevenueFilters(), "by": "origin_city"},
        f"SELECT o.city AS origin_city, count(*) AS n_tickets FROM {TICKETS_WITH_AIRPORTS_SQL} GROUP BY ALL",
    ),
    (
        "revenue_place_matrix",
        {"place": "country"},
        f"""
        SELECT o.country AS origin_country,
            coalesce(sum(total_amount) FILTER (d.country = 'Spain'), 0)::DECIMAL(28, 2) AS Spain
        FROM {TICKETS_WITH_AIRPORTS_SQL} GROUP BY ALL
        """,
    ),
    (
        "revenue_by_class",
        {"filters": RevenueFilters(origin_country="Spain")},
        f"SELECT class, count(*) AS n_tickets FROM sold WHERE route_code IN ({ROUTES_FROM_SPAIN_SQL}) GROUP BY ALL",
    ),
    (
        "revenue_by_month",
        {"filters": RevenueFilters(cabin="business")},
        "SELECT count(*) AS n_tickets FROM sold WHERE class = 'business' GROUP BY year(departure), month(departure)",
    ),
    (
        "revenue_by_route",
        {"filters": RevenueFilters(origin="MAD", cabin="economy")},
        """
        SELECT route_code, n_tickets FROM clean_routes
        JOIN (SELECT route_code, count(*) AS n_tickets FROM sold WHERE class = 'economy' GROUP BY 1) USING (route_code)
        WHERE origin = 'MAD'
        """,
    ),
    (
        "revenue_by_airport",
        {"filters": RevenueFilters(destination="LHR")},
        """
        SELECT iata_code, (
            SELECT count(*) FROM sold JOIN clean_routes USING (route_code)
            WHERE origin = iata_code AND destination = 'LHR'
        ) AS departing_tickets
        FROM clean_airports
        """,
    ),
    (
        "route_tax_burden",
        {"filters": TaxFilters(origin="MAD", tax_percent=Between(high=10))},
        """
        SELECT route_code, origin, destination, count(*) AS n_tickets FROM sold JOIN clean_routes USING (route_code)
        WHERE origin = 'MAD' AND total_amount > 0 AND 10 * (airport_tax::DECIMAL(28, 2) + local_tax) <= total_amount
        GROUP BY ALL
        """,
    ),
    (
        "airport_tax_by_geography",
        {"filters": TaxFilters(country="Spain")},
        """
        SELECT iata_code, count(*) AS n_airports FROM clean_airports WHERE country = 'Spain'
        GROUP BY continent, ROLLUP (country, iata_code)
        """,
    ),
    (
        "tax_share_distribution",
        {"filters": TaxFilters(country="Spain", tax_percent=Between(5, 9))},
        f"""
        SELECT class, 5 AS pct_from, count(*) AS n_tickets FROM sold
        WHERE route_code IN ({ROUTES_FROM_SPAIN_SQL}) AND total_amount > 0
            AND (airport_tax::DOUBLE + local_tax) / total_amount BETWEEN 0.05 AND 0.09
        GROUP BY ALL
        """,
    ),
    (
        "passenger_filtered_segments",
        {"filters": PassengerFilters(continent="Europe")},
        """
        SELECT country, age_group, has_vip_card, count(*) AS n_tickets FROM sold_to
        WHERE matched AND route_code IN (
            SELECT route_code FROM clean_routes JOIN clean_airports ON origin = iata_code WHERE continent = 'Europe'
        )
        GROUP BY ALL
        """,
    ),
    (
        "route_filtered_yield",
        {
            "filters": NetworkFilters(
                destination_continent="Europe", distance=Between(high=4000)
            )
        },
        """
        SELECT route_code, distance FROM clean_routes
        WHERE distance <= 4000 AND destination IN (SELECT iata_code FROM clean_airports WHERE continent = 'Europe')
        """,
    ),
    (
        "fleet_review_list",
        {"limits": FleetThresholds(hours=3999.75, takeoffs=5000, use_ratio=99)},
        "SELECT aircraft_registration, true AS high_hours FROM clean_airplanes WHERE maintenance_flight_hours > 3999",
    ),
    (
        "fleet_filtered_summary",
        {"filters": FleetFilters(model_family="Airbus")},
        "SELECT model, count(*) AS n_aircraft FROM rich_airplanes WHERE model_family = 'Airbus' GROUP BY ALL",
    ),
    (
        "passenger_filtered_segments",
        {"filters": PassengerFilters(country="Spain", age_group=["55+", "under 18"])},
        """
        SELECT age_group, has_vip_card, count(*) AS n_tickets FROM sold_to
        WHERE country = 'Spain' AND age_group IN ('55+', 'under 18') GROUP BY ALL
        """,
    ),
    (
        "dashboard_continent_volume",
        {
            "filters": DashboardFilters(
                continent="", distance_band=["long", "very long"], model_family=None
            )
        },
        """
        SELECT origin_continent, count(*) AS total_flights FROM master
        WHERE route_distance_band IN ('long', 'very long') GROUP BY ALL
        """,
    ),
]


@pytest.mark.parametrize(
    ("report", "parameters", "query"), CASES, ids=[report for report, _, _ in CASES]
)
def test_report_with_custom_parameters_matches_sql(
    spark, awkward_dir, report, parameters, query
):
    expected = run_sql(awkward_dir, add_cleaned_table_ctes(query))
    assert expected.num_rows
    actual = REPORTS[report](spark, awkward_dir, **parameters).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)


def test_ticket_passenger_table_excludes_pii_columns(
    spark, awkward_dir, tmp_path, folder
):
    REPORTS["ticket_passenger_table"](spark, awkward_dir, work_dir=str(tmp_path))
    stored_columns = folder("processed").read("ticket_passengers").columns
    assert not any(
        name.endswith(("firstnme", "lastname", "birth_date", "vipcard", "age_years"))
        for name in stored_columns
    )
