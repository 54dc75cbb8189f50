"""Generate small raw tables with a high rate of edge cases and data quality issues.

All names, card numbers and malformed values are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")

PADDING = (" ", "\t", "\r\n", "\xa0", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}")
MISSING_VALUES = (None, "", "  ", "NA", "n/a", " Null ", "none", "NaN")
BAD_DATES = (
    "30/01/2020",
    "20200130",
    "2021-02-30",
    "2020-13-01",
    "2020-01-30 00:00:00",
    "2020-1-3",
    "soon",
)
BAD_TIMES = (
    "2024-03-01",
    "2024-03-01T10:00:00",
    "2024-03-01 25:00:00",
    "2024-03-01 10:00:00+01",
    "2024-03-01 10:00",
)

AIRPORTS = ("MAD", "BCN", "LHR", "LGW", "JFK", "NRT", "SYD", "GRU", "NAN", "mad")
ROUTES = tuple(f"R{number:02}" for number in range(30))
AIRCRAFT = tuple(f"EC-{number:02}" for number in range(14))

# Timestamps in Spain's DST gap, in its DST overlap, and in a week that spans two years.
EDGE_TIMES = (
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
)


def write_edge_case_tables(folder: Path, *, seed: int = 7, empty: bool = False) -> Path:
    """Write the six raw tables and a catalog. With ``empty``, the raw tables have a schema but no rows."""
    generator = _EdgeCaseGenerator(seed)
    flights = generator.flights()
    tables = {
        "airports": generator.airports(),
        "routes": generator.routes(),
        "airplanes": generator.airplanes(),
        "passengers": generator.passengers(),
        "flights": flights,
        "tickets": generator.tickets(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    catalog = {
        "tabschema": [
            "OPS     ",
            "OPS     ",
            " OPS    ",
            "SYSIBM  ",
            "sysops  ",
            "NULLID  ",
            "SALES   ",
        ],
        "tabname": [
            "ROUTES",
            'odd "name" ',
            "ROUTES",
            "TABLES",
            "JOBS",
            "PLANS",
            "SHORTCUT",
        ],
        "tabtype": ["T", "T", "V", "T", "T", "T", "A"],
    }
    pq.write_table(pa.table(catalog), folder / "catalog_objects.parquet")
    return folder


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        start = datetime(2023, 1, 1)
        departures = [
            *EDGE_TIMES,
            *(start + timedelta(minutes=self.randrange(1_570_000)) for _ in range(240)),
        ]
        self.legs = [
            (f"F{self.randrange(20)}", self.choice((*ROUTES, "GONE")), departure)
            for departure in departures
        ]

    def airports(self) -> pa.Table:
        codes = (*AIRPORTS, "MAD", "JFK", None)
        return self._table(
            iata_code=(TEXT, codes),
            airport=self._some(codes, TEXT, "Central", "North Field"),
            city=self._some(codes, TEXT, "Madrid", "London", "Santiago"),
            country=self._some(codes, TEXT, "Spain", "Chile", "Norway"),
            continent=self._some(
                codes,
                TEXT,
                "Europe",
                "Europe",
                "Europe",
                "europe",
                "Asia",
                "North America",
            ),
            timezone=self._some(codes, TEXT, "UTC+01:00"),
            latitude=self._some(codes, DOUBLE, 40.5, -33.9, 0.0),
            longitude=self._some(codes, DOUBLE, -3.6, 151.2),
            airport_tax=self._some(codes, DOUBLE, 0.0, 19.99, 20.0, 50.0, -1.0),
        )

    def routes(self) -> pa.Table:
        codes = (*ROUTES, "R00", "R01", "R01", None, None)
        return self._table(
            route_code=(TEXT, codes),
            origin=self._some(codes, TEXT, *AIRPORTS, "XXX"),
            destination=self._some(codes, TEXT, *AIRPORTS),
            parent_route=self._some(
                codes, TEXT, *ROUTES[:12], "GONE", None, None, None
            ),
            leg_number=self._some(codes, INT, 1, 2),
            distance=self._some(
                codes, INT, -5, 0, 480, 1000, 1499, 1500, 2100, 3999, 4000, 8000
            ),
            flight_minutes=self._some(codes, INT, -10, 0, 60, 95, 240, 700),
        )

    def airplanes(self) -> pa.Table:
        registrations = (*AIRCRAFT, "EC-00", "EC-01", None)
        dates = (
            "1999-12-31",
            "2012-02-29",
            "2010-06-01",
            "2027-01-01",
            *self.sample(BAD_DATES, 2),
        )
        return self._table(
            aircraft_registration=(TEXT, registrations),
            model=self._some(
                registrations,
                TEXT,
                "Airbus A320",
                "AIRBUS a350",
                "boeing 737",
                "Boeing/Airbus",
                "ATR 72",
            ),
            seats_business=self._some(registrations, INT, 0, 1, 8),
            seats_premium=self._some(registrations, INT, 0, 0, 12, -20),
            seats_economy=self._some(registrations, INT, 0, 2, 120, 180),
            crew_members=self._some(registrations, INT, 4, 6),
            build_date=self._some(registrations, TEXT, *dates),
            fuel_gallons_hour=self._some(registrations, INT, 0, 750, 2400),
            maintenance_last_acheck=self._some(registrations, TEXT, *dates),
            maintenance_last_bcheck=self._some(registrations, TEXT, *BAD_DATES),
            maintenance_takeoffs=self._some(registrations, INT, 10, 1999, 2000),
            maintenance_flight_hours=self._some(
                registrations, DOUBLE, 12.5, 3999.75, 4000.0
            ),
            total_flight_distance=self._some(registrations, DOUBLE, 0.0, 2.5e7),
        )

    def passengers(self) -> pa.Table:
        ids = (*range(80), 3, 4, 4)
        birth_dates = (
            "2008-01-01",
            "2008-01-02",
            "1991-01-01",
            "1971-01-02",
            "1900-01-01",
            "2030-05-05",
        ) * 3
        return self._table(
            id=(LONG, ids),
            firstnme=self._some(
                ids,
                TEXT,
                "Nan",
                "Noa",
                "O'Hara, Jr.",
                "x" * 1200,
                "\N{ZERO WIDTH SPACE}",
            ),
            lastname=self._some(ids, TEXT, "Null", "Nullo", "山田", "Sà"),
            gender=self._some(ids, TEXT, "F", "M", "X"),
            birth_date=self._some(ids, TEXT, *birth_dates, *BAD_DATES),
            country=self._some(
                ids,
                TEXT,
                "Spain",
                "SPAIN",
                "Per\xfa",
                "Peru\N{COMBINING ACUTE ACCENT}",
                "Norway",
            ),
            vipcard=self._some(ids, TEXT, "CARD-0", None),
        )

    def flights(self) -> pa.Table:
        legs = self.legs + self.sample(self.legs, 10)
        flight_ids, route_codes, departures = zip(*legs)
        arrivals = [
            departure + timedelta(seconds=self.choice((-90, 59, 5400, 90_000)))
            for departure in departures
        ]

        def to_dirty_strings(timestamps) -> tuple:
            return self._spoilt(
                TEXT,
                [
                    self.choice(BAD_TIMES) if self.random() < 0.05 else str(ts)
                    for ts in timestamps
                ],
            )

        return self._table(
            flight_id=self._spoilt(TEXT, flight_ids),
            flight_leg=self._some(legs, INT, 1, 2),
            frequency=self._some(legs, TEXT, "daily", "weekdays", "weekly"),
            route_code=self._spoilt(TEXT, route_codes),
            departure=to_dirty_strings(departures),
            arrival=to_dirty_strings(arrivals),
            airplane=self._some(legs, TEXT, *AIRCRAFT[:12], *["EC-02"] * 6, "LEASED"),
            **{
                f"price_{cabin}": self._amounts(legs, 900)
                for cabin in ("economy", "premium", "business")
            },
        )

    def tickets(self) -> pa.Table:
        unmatched_legs = [("F0", "CHARTER", datetime(1970, 1, 1))]
        legs = (
            self.choices(self.legs + unmatched_legs * 4, k=1200) + self.legs[:1] * 600
        )
        flight_ids, route_codes, departures = zip(*legs)
        return self._table(
            ticket_id=(LONG, [7 * 10**12 + self.randrange(20_000) for _ in legs]),
            passenger_id=self._some(legs, LONG, *range(90), *[1] * 45),
            flight_id=self._spoilt(TEXT, flight_ids),
            route_code=self._spoilt(TEXT, route_codes),
            departure=self._spoilt(TIME, departures),
            **{
                "class": self._some(
                    legs,
                    TEXT,
                    *["economy"] * 4,
                    "premium",
                    "business",
                    "Business",
                    "staff",
                )
            },
            seat=self._some(legs, TEXT, "1A", "12C", "asked for a window " * 20),
            price=self._amounts(legs, 900),
            airport_tax=self._amounts(legs, 60),
            local_tax=self._amounts(legs, 40),
            total_amount=self._amounts(legs, 1000),
        )

    def _amounts(self, rows, typical_max: int) -> tuple:
        edge_amounts = [
            Decimal(text)
            for text in (
                "0",
                "5",
                "100",
                "-80.25",
                "999999.99",
                "1000000",
                "-2500000000.75",
            )
        ]
        amounts = (Decimal(self.randrange(typical_max * 100)) / 100 for _ in rows)
        return self._spoilt(
            MONEY,
            [
                self.choice(edge_amounts) if self.random() < 0.1 else amount
                for amount in amounts
            ],
        )

    def _some(self, rows, data_type: pa.DataType, *values) -> tuple:
        return self._spoilt(data_type, self.choices(values, k=len(rows)))

    def _spoilt(self, data_type: pa.DataType, values) -> tuple:
        def add_noise(value):
            random_draw = self.random()
            if random_draw < 0.07:
                return self.choice(MISSING_VALUES) if data_type == TEXT else None
            if random_draw < 0.25 and isinstance(value, str):
                return self.choice(("", *PADDING)) + value + self.choice(("", *PADDING))
            return value

        return data_type, [add_noise(value) for value in values]

    def _table(self, **columns: tuple) -> pa.Table:
        """Build a table from the columns and duplicate one eighth of its rows."""
        table = pa.table(
            {
                name: pa.array(values, data_type)
                for name, (data_type, values) in columns.items()
            }
        )
        return pa.concat_tables(
            [table, table.take(self.sample(range(len(table)), len(table) // 8))]
        )
