"""Tests for reports against hand-calculated results on a small synthetic airline dataset."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.analytics import revenue
from skyledger.analytics.dashboard import DashboardFilters
from skyledger.analytics.passengers import PassengerFilters
from skyledger.analytics.revenue import RevenueFilters
from skyledger.analytics.taxes import TaxFilters
from skyledger.cli import main
from skyledger.plans.airline import AirlineDataset
from skyledger.plans.registry import REPORTS
from tests.comparison import collect_rows, run_sql

JAN_2024 = datetime(2024, 1, 10, 8)
JUL_2024 = datetime(2024, 7, 10, 8)
JAN_2025 = datetime(2025, 1, 10, 8)

# Edge cases: two cities are named Valencia, ticket 2 is duplicated, and route C has no flights.
TABLES = {
    "airports": (
        "iata_code city country continent airport_tax",
        ("MAD", "Madrid", "Spain", "Europe", 10.0),
        ("VLC", "Valencia", "Spain", "Europe", 30.0),
        ("VLN", "Valencia", "Venezuela", "South America", 50.0),
    ),
    "routes": (
        "route_code origin destination distance flight_minutes",
        ("A", "MAD", "VLC", 300, 60),
        ("B", "MAD", "VLN", 7000, 540),
        ("C", "VLN", "MAD", 7000, 510),
    ),
    "airplanes": (
        "aircraft_registration model maintenance_last_acheck maintenance_last_bcheck",
        ("X", "Airbus A320", "2024-01-10", "2023-12-31"),
        ("Y", "Boeing 787", "2025-12-01", "never"),
    ),
    "flights": (
        "flight_id route_code departure airplane price_economy price_business",
        ("F1", "A", str(JAN_2024), "X", 100, None),
        ("F1", "A", str(JAN_2025), "X", 100, None),
        ("F2", "B", str(JUL_2024), "Y", 500, 2000),
    ),
    "passengers": (
        "id birth_date country vipcard",
        (1, "1990-06-01", "Spain", "made-up"),
        (2, "2000-06-01", "Peru", ""),
    ),
    "tickets": (
        "ticket_id passenger_id flight_id route_code departure class price airport_tax local_tax total_amount",
        (1, 1, "F1", "A", JAN_2024, "economy", 80, 10, 10, 100),
        (2, 2, "F1", "A", JAN_2025, "economy", 110, 10, 5, 125),
        (2, 2, "F1", "A", JAN_2025, "economy", 110, 10, 5, 125),
        (3, 1, "F2", "B", JUL_2024, "business", 1900, 10, 90, 2000),
        (4, 2, "F3", "C", JUL_2024, "economy", 150, 50, 0, 200),
    ),
}

# Each case is (report name, parameters, columns to check, expected rows).
CASES = [
    (
        "revenue_month_trend",
        {},
        "period total_revenue prior_year_revenue growth year_to_date_revenue",
        [
            (date(2024, 1, 1), 100, None, None, 100),
            (date(2024, 7, 1), 2200, None, None, 2300),
            (date(2025, 1, 1), 250, 100, 1.5, 250),
        ],
    ),
    (
        "premium_routes",
        {},
        "route_code median_tickets median_revenue is_premium is_low_yield",
        [
            ("A", 1, 350, False, True),
            ("B", 1, 350, True, False),
            ("C", 1, 350, False, False),
        ],
    ),
    (
        "market_cabin_index",
        {},
        "country class cabin_index",
        [
            ("Peru", "business", 0),
            ("Peru", "economy", 1.25),
            ("Peru", "premium", None),
            ("Spain", "business", 2.5),
            ("Spain", "economy", 0.625),
            ("Spain", "premium", None),
        ],
    ),
    (
        "dashboard_kpi_cards",
        {},
        "position text help",
        [
            (1, "3", None),
            (2, "$2.4K", None),
            (3, "4", None),
            (4, "2", None),
            (5, "MAD -> VLC", "A (MAD -> VLC)"),
        ],
    ),
    (
        "dashboard_kpis_all_filters",
        {},
        "origin_continent route_distance_band airplane_model_family flights aircraft n_tickets total_revenue",
        [
            (continent, *row)
            for continent in (None, "Europe")
            for row in [
                (None, None, 3, 2, 4, 2350),
                (None, "Airbus", 2, 1, 3, 350),
                (None, "Boeing", 1, 1, 1, 2000),
                ("long", None, 1, 1, 1, 2000),
                ("long", "Boeing", 1, 1, 1, 2000),
                ("short", None, 2, 1, 3, 350),
                ("short", "Airbus", 2, 1, 3, 350),
            ]
        ],
    ),
    (
        "airport_tax_by_geography",
        {},
        "level n_airports avg_airport_tax n_tickets avg_ticket_tax",
        [
            ("airport", 1, 10, 4, 37.5),
            ("airport", 1, 30, 0, None),
            ("airport", 1, 50, 1, 50),
            ("continent", 1, 50, 1, 50),
            ("continent", 2, 20, 4, 37.5),
            ("country", 1, 50, 1, 50),
            ("country", 2, 20, 4, 37.5),
        ],
    ),
    (
        "route_tax_burden",
        {},
        "burden_rank route_code total_tax tax_share",
        [(1, "C", 50, 0.25), (2, "A", 50, 1 / 7), (3, "B", 100, 0.05)],
    ),
    (
        "tax_share_distribution",
        {},
        "class pct_from n_tickets total_revenue",
        [
            ("business", 5, 1, 2000),
            ("economy", 10, 2, 250),
            ("economy", 20, 1, 100),
            ("economy", 25, 1, 200),
        ],
    ),
    (
        "revenue_reconciliation",
        {},
        "route_code distinct_tickets distinct_revenue repeated_revenue unflown_revenue dashboard_revenue",
        [
            ("A", 2, 225, 125, 0, 350),
            ("B", 1, 2000, 0, 0, 2000),
            ("C", 1, 200, 0, 200, 0),
        ],
    ),
    (
        "fare_realization",
        {},
        "route_code n_tickets n_compared n_below_list paid_fares list_fares realization",
        [
            ("A", 3, 3, 1, 300, 300, 1),
            ("B", 1, 1, 1, 1900, 2000, 0.95),
            ("C", 1, 0, 0, 0, 0, None),
        ],
    ),
    (
        "fleet_use_since_check",
        {"as_of": date(2025, 1, 11)},
        "aircraft_registration check_type days_since flights_since hours_since distance_since_km",
        [
            ("X", "A", 367, 1, 1, 300),
            ("X", "B", 377, 2, 2, 600),
            ("Y", "A", -324, 0, 0, 0),
            ("Y", "B", *[None] * 4),
        ],
    ),
    (
        "revenue_view_build",
        {"filters": RevenueFilters(origin="MAD"), "n": 1, "period": "week"},
        "panel rank item n_tickets total_revenue",
        [
            ("cabin", 1, "business", 1, 2000),
            ("cabin", 2, "economy", 3, 350),
            ("destination", 1, "VLN", 1, 2000),
            ("destination", 2, "VLC", 3, 350),
            ("origin", 1, "MAD", 4, 2350),
            ("route", 1, "B", 1, 2000),
            ("total", 1, "All", 4, 2350),
            ("trend", 1, "2024-07-08", 1, 2000),
            ("trend", 2, "2025-01-06", 2, 250),
            ("trend", 3, "2024-01-08", 1, 100),
        ],
    ),
    (
        "tax_view_build",
        {"filters": TaxFilters(destination="VLC")},
        "panel item n_tickets total_tax avg_listed_tax",
        [
            ("airport", "MAD", 3, 50, 10),
            ("country", "Spain", 3, 50, 10),
            ("percent", "10", 2, 30, 10),
            ("percent", "20", 1, 20, 10),
            ("route", "A", 3, 50, 10),
            ("total", "All", 3, 50, 10),
        ],
    ),
    (
        "passenger_view_build",
        {"filters": PassengerFilters(continent="Europe", cabin="economy")},
        "panel n_tickets n_passengers spend_per_passenger q1 country age_group",
        [
            ("cabin", 3, 2, 175, 112.5, None, None),
            ("country", 1, 1, 100, None, "Spain", None),
            ("country", 2, 1, 250, None, "Peru", None),
            ("segment", 1, 1, 100, None, "Spain", "35-54"),
            ("segment", 2, 1, 250, None, "Peru", "18-34"),
            ("total", 3, 2, 175, None, None, None),
            ("vip", 1, 1, 100, None, None, None),
            ("vip", 2, 1, 250, None, None, None),
        ],
    ),
]


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory, empty_dir):
    """Write TABLES to Parquet with their full schemas, leaving unspecified columns null."""
    root = tmp_path_factory.mktemp("by-hand")
    for name, (columns, *rows) in TABLES.items():
        schema = pq.read_schema(f"{empty_dir}/{name}.parquet")
        records = [dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), root / f"{name}.parquet")
    return str(root)


@pytest.mark.parametrize(
    ("report", "parameters", "columns", "rows"), CASES, ids=[case[0] for case in CASES]
)
def test_report_matches_expected_rows(
    spark, raw_dir, report, parameters, columns, rows
):
    assert (
        collect_rows(
            REPORTS[report](spark, raw_dir, **parameters).orderBy(*columns.split()),
            *columns.split(),
        )
        == rows
    )


def test_seasonal_index_flags_peak_months(spark, raw_dir):
    monthly_df = REPORTS["seasonal_demand_index"](spark, raw_dir)
    assert monthly_df.count() == 36
    peaks_df = monthly_df.where("is_peak").orderBy("route_code")
    assert collect_rows(peaks_df, "month", "seasonal_index", "network_index") == [
        (1, 12, 7.2),
        (7, 12, 4.8),
        (7, 12, 4.8),
    ]


def test_matrix_distinguishes_cities_with_the_same_name(spark, raw_dir):
    matrix = REPORTS["revenue_place_matrix"](spark, raw_dir, "city").orderBy(
        "origin_city"
    )
    assert matrix.columns[2:] == [
        "Madrid, Spain",
        "Valencia, Spain",
        "Valencia, Venezuela",
    ]
    assert collect_rows(matrix) == [
        ("Madrid", "Spain", 0, 350, 2000),
        ("Valencia", "Venezuela", 200, 0, 0),
    ]


@pytest.mark.parametrize("place", revenue.GEO_LEVEL_KEYS)
def test_written_matrix_total_matches_city_pair_revenue(
    spark, awkward_dir, folder, place
):
    matrix = folder("reports").write(
        "matrix", REPORTS["revenue_place_matrix"](spark, awkward_dir, place)
    )
    cells = [
        value for row in matrix.collect() for value in row if isinstance(value, Decimal)
    ]
    assert sum(cells) == sum(
        row.total_revenue
        for row in REPORTS["revenue_by_city_pair"](spark, awkward_dir).collect()
    )


def test_matrix_raises_when_max_columns_is_exceeded(spark, raw_dir):
    with pytest.raises(ValueError, match="more than 2 columns"):
        revenue.build_origin_destination_matrix(
            *AirlineDataset(spark, raw_dir).tables("tickets", "routes", "airports"),
            "city",
            max_columns=2,
        )


def test_top_routes_can_be_sorted_lowest_first(spark, raw_dir):
    top_routes_df = REPORTS["dashboard_top_routes"](
        spark, raw_dir, DashboardFilters(), lowest_first=True
    )
    assert collect_rows(top_routes_df, "rank", "route") == [
        (2, "MAD -> VLN"),
        (1, "MAD -> VLC"),
    ]


@pytest.mark.parametrize(
    ("options", "dataset", "column", "values"),
    [
        (
            "view revenue --set lowest_first=True",
            "revenue_view_route",
            "item",
            ["C", "A", "B"],
        ),
        (
            "view revenue --filter departure_date=2024-02-01..",
            "revenue_view_trend",
            "item",
            ["2024-07", "2025-01"],
        ),
        (
            "view tax --filter tax_percent=10..30 --filter country=All",
            "tax_view_airport",
            "item",
            ["VLN", "MAD"],
        ),
        (
            "view passenger --filter route_code=A,C",
            "passenger_view_country",
            "country",
            ["Peru", "Spain"],
        ),
        (
            "view passenger --filter continent=Asia",
            "passenger_view_total",
            "n_tickets",
            [],
        ),
        (
            "report route_tax_burden --filter destination=MAD",
            "route_tax_burden",
            "route_code",
            ["C"],
        ),
        (
            "report revenue_filtered_summary --set filters={'cabin':'business'} --set by=destination",
            "revenue_filtered_summary",
            "destination",
            ["VLN"],
        ),
    ],
)
def test_cli_applies_filters(
    spark, raw_dir, tmp_path, options, dataset, column, values
):
    assert main([*options.split(), "--raw", raw_dir, "--to", str(tmp_path)], spark) == 0
    assert run_sql(tmp_path, f"FROM {dataset}")[column].to_pylist() == values


@pytest.mark.parametrize(
    ("choice", "answer"),
    [("colour=red", "no filter colour"), ("tax_share=1", "takes a range")],
)
def test_cli_rejects_invalid_filter(spark, raw_dir, caplog, choice, answer):
    assert (
        main(["report", "revenue_by_week", "--raw", raw_dir, "--filter", choice], spark)
        == 1
    )
    assert answer in caplog.text
