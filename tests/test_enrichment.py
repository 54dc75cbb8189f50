"""Tests for derived business columns and the flight master join."""

from datetime import date, datetime

import pytest

from skyledger.operators.enrichment import (
    select_business_columns,
    enrich_airplanes,
    enrich_airports,
    enrich_flights,
    enrich_passengers,
    enrich_routes,
    enrich_table,
    enrich_tables,
)
from skyledger.operators.master import build_flight_master, join_master
from skyledger.plans.airline import AirlineDataset
from skyledger.rules import Bands
from skyledger.schemas import RAW_TABLES
from tests.comparison import collect_row_counts, collect_rows, collect_values


def test_flight_duration_ignores_dst_and_truncates_toward_zero(table):
    flights = table(
        "departure timestamp_ntz, arrival timestamp_ntz",
        (datetime(2024, 3, 31, 2, 30), datetime(2024, 3, 31, 4, 0, 59)),
        (datetime(2024, 12, 30, 23, 1, 30), datetime(2024, 12, 30, 23)),
        (None, datetime(2024, 1, 1)),
    )
    assert collect_rows(
        select_business_columns("flights", enrich_flights(flights))
    ) == [
        (date(2024, 3, 31), 2024, 3, 7, 2, True, 90),
        (date(2024, 12, 30), 2024, 12, 1, 23, False, -1),
        (None,) * 7,
    ]


def test_derives_aircraft_capacity_and_model_family(table):
    airplanes = table(
        "model string, seats_business int, seats_premium int, seats_economy int",
        ("airbus a321", 16, None, 170),
        ("Boeing, ex Airbus", 0, 21, 2**31 - 1),
        ("BOEING 787", None, None, None),
        (None, 0, 0, 50),
    )
    assert collect_rows(
        select_business_columns("airplanes", enrich_airplanes(airplanes))
    ) == [
        (186, True, False, "Airbus"),
        (2**31 + 20, False, True, "Airbus"),
        (0, False, False, "Boeing"),
        (50, False, False, "Other"),
    ]


def test_band_upper_bounds_are_exclusive_and_null_maps_to_last_band(table):
    routes = table("distance int", -1, 1499, 1500, 4000, 8000, None)
    assert (
        collect_values(enrich_routes(routes), "distance_band")
        == ["short"] * 2 + ["medium", "long"] + ["very long"] * 2
    )
    assert collect_values(
        enrich_routes(routes, Bands(((0, "faulty"),), "fine")), "distance_band"
    )[:2] == ["faulty", "fine"]
    airports = table("airport_tax double", 19.99, 20.0, 50.0, None)
    assert collect_values(enrich_airports(airports), "airport_tax_band") == [
        "low",
        "medium",
        "high",
        "high",
    ]


def test_average_speed_rounds_half_to_even_and_requires_positive_duration(table):
    routes = table(
        "distance int, flight_minutes int",
        (3001, 240),
        (3003, 240),
        (500, 0),
        (500, -5),
        (None, 60),
    )
    assert collect_values(enrich_routes(routes), "average_speed") == [
        750.2,
        750.8,
        None,
        None,
        None,
    ]


def test_airport_label_and_coordinates_flag_require_non_null_inputs(table):
    airports = table(
        "city string, iata_code string, latitude double, longitude double",
        ("Oslo", "OSL", 60.2, 11.1),
        ("Oslo", None, 60.2, None),
    )
    assert collect_rows(
        select_business_columns("airports", enrich_airports(airports))
    ) == [("Oslo (OSL)", True), (None, False)]


def test_age_is_computed_as_of_given_date(table):
    passengers = table(
        "birth_date date, vipcard string",
        (date(2002, 3, 1), "x"),
        (date(2020, 3, 3), None),
        (None, None),
    )
    assert collect_rows(
        select_business_columns(
            "passengers", enrich_passengers(passengers, date(2020, 3, 2))
        )
    ) == [
        (18, "18-34", True),
        (-1, "under 18", False),
        (None, None, False),
    ]


@pytest.mark.parametrize(
    ("name", "schema", "added"),
    [
        ("flights", "departure string, arrival timestamp_ntz", []),
        (
            "airplanes",
            "seats_economy int, seats_premium int",
            ["total_seats", "has_premium_class"],
        ),
        ("routes", "flight_minutes int", ["flight_hours"]),
        ("airports", "city string, latitude double", []),
        ("passengers", "birth_date string, vipcard string", ["has_vip_card"]),
        ("crews", "distance int", []),
    ],
)
def test_derived_column_is_added_only_if_its_inputs_exist(table, name, schema, added):
    partial_df = table(schema)
    assert (
        enrich_tables({f"{name}_clean": partial_df})[name].columns
        == partial_df.columns + added
    )


@pytest.mark.parametrize("name", RAW_TABLES)
def test_enrichment_adds_declared_columns_only_once(spark, awkward_dir, name):
    airline = AirlineDataset(spark, awkward_dir)
    enriched_df = airline.table(name)
    assert (
        enriched_df.columns
        == airline.raw.read(name).columns
        + select_business_columns(name, enriched_df).columns
    )
    assert enrich_table(name, enriched_df).dtypes == enriched_df.dtypes


def test_master_keeps_unmatched_flights_and_fans_out_on_duplicate_join_keys(table):
    flights = [("F1", "R1", "A"), ("F2", "R2", "B"), ("F3", None, "C")]
    routes = [("R1", "OSL", "BGO"), ("R2", "OSL", "LIS"), (None, "OSL", "OSL")]
    master_df = build_flight_master(
        table("flight_id string, route_code string, airplane string", *flights),
        table("route_code string, origin string, destination string", *routes),
        table(
            "aircraft_registration string, model string",
            ("A", "Airbus"),
            ("B", "Boeing"),
            ("B", None),
        ),
        table(
            "iata_code string, country string",
            ("OSL", "Norway"),
            ("BGO", "Norway"),
            ("LIS", "Portugal"),
        ),
    )
    assert "is_same_continent_route" not in master_df.columns
    assert collect_row_counts(
        master_df,
        "flight_id",
        "route_route_code",
        "airplane_model_family",
        "is_domestic_route",
    ) == {
        ("F1", "R1", "Airbus", True): 1,
        ("F2", "R2", "Boeing", False): 1,
        ("F2", "R2", "Other", False): 1,
        ("F3", None, None, None): 1,
    }


def test_join_master_error_lists_all_missing_tables(table):
    with pytest.raises(ValueError, match="routes, airports"):
        join_master(
            {"flights": table("route_code string"), "airplanes": table("model string")}
        )
