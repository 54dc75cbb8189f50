"""Derive business columns for cleaned tables.

A column is added only when its source columns exist, so a partial extract is enriched as far as
its schema allows. Enrichment is idempotent.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from skyledger import rules
from skyledger.functions.dates import age_in_years, iso_weekday, minutes_between
from skyledger.functions.labels import band_label, model_family
from skyledger.functions.measures import zero_if_null
from skyledger.operators.columns import TIME_TYPES, columns_of_type, select_existing
from skyledger.schemas import BUSINESS_COLUMNS, CLEAN_SUFFIX

SATURDAY = 6


def enrich_flights(flights: DataFrame) -> DataFrame:
    """Add departure date parts and the scheduled duration, provided the source columns are parsed timestamps."""
    timestamp_columns = set(columns_of_type(flights, *TIME_TYPES))
    departure = F.col("departure")
    derived_columns = {}
    if "departure" in timestamp_columns:
        weekday = iso_weekday(departure)
        derived_columns = {
            "departure_date": F.to_date(departure),
            "departure_year": F.year(departure),
            "departure_month": F.month(departure),
            "departure_weekday": weekday,
            "departure_hour": F.hour(departure),
            "is_weekend": weekday >= SATURDAY,
        }
    if {"departure", "arrival"} <= timestamp_columns:
        derived_columns["scheduled_duration_minutes"] = minutes_between(
            departure, F.col("arrival")
        )
    return flights.withColumns(derived_columns)


def enrich_airplanes(
    airplanes: DataFrame, families: Sequence[tuple[str, str]] = rules.MODEL_FAMILIES
) -> DataFrame:
    """Add seat capacity, business and premium cabin flags, and the model family."""
    seats = {
        name: zero_if_null(name).cast("bigint")
        for name in rules.SEAT_COLUMNS
        if name in airplanes.columns
    }
    derived_columns = {"total_seats": reduce(add, seats.values())} if seats else {}
    for cabin in ("business", "premium"):
        if f"seats_{cabin}" in seats:
            derived_columns[f"has_{cabin}_class"] = seats[f"seats_{cabin}"] > 0
    if "model" in airplanes.columns:
        derived_columns["model_family"] = model_family(F.col("model"), families)
    return airplanes.withColumns(derived_columns)


def enrich_routes(
    routes: DataFrame, distance_bands: rules.Bands = rules.DISTANCE_BANDS
) -> DataFrame:
    """Add the distance band, flight hours, average speed in km/h, and a flag for routes with a parent route."""
    existing_columns = set(routes.columns)
    distance = F.col("distance")
    hours = F.col("flight_minutes").cast("double") / 60
    derived_columns = {}
    if "distance" in existing_columns:
        derived_columns["distance_band"] = band_label(distance, distance_bands)
    if "flight_minutes" in existing_columns:
        derived_columns["flight_hours"] = hours
    if {"distance", "flight_minutes"} <= existing_columns:
        derived_columns["average_speed"] = F.when(
            hours > 0, F.rint(distance / hours * 10) / 10
        )
    if "parent_route" in existing_columns:
        derived_columns["has_parent_route"] = F.isnotnull("parent_route")
    return routes.withColumns(derived_columns)


def enrich_airports(
    airports: DataFrame, tax_bands: rules.Bands = rules.AIRPORT_TAX_BANDS
) -> DataFrame:
    """Add a display label, a flag for airports with coordinates, and the tax band."""
    existing_columns = set(airports.columns)
    derived_columns = {}
    if {"city", "iata_code"} <= existing_columns:
        derived_columns["airport_label"] = F.concat(
            "city", F.lit(" ("), "iata_code", F.lit(")")
        )
    if {"latitude", "longitude"} <= existing_columns:
        derived_columns["has_coordinates"] = F.isnotnull("latitude") & F.isnotnull(
            "longitude"
        )
    if "airport_tax" in existing_columns:
        derived_columns["airport_tax_band"] = band_label(
            F.col("airport_tax"), tax_bands
        )
    return airports.withColumns(derived_columns)


def enrich_passengers(
    passengers: DataFrame,
    as_of: date = rules.AS_OF_DATE,
    age_groups: rules.Bands = rules.AGE_GROUPS,
) -> DataFrame:
    """Add age and age group on the ``as_of`` date, and a flag for loyalty card holders."""
    derived_columns = {}
    if "birth_date" in columns_of_type(passengers, DateType):
        age = age_in_years("birth_date", as_of)
        derived_columns = {
            "age_years": age,
            "age_group": F.when(age.isNotNull(), band_label(age, age_groups)),
        }
    if "vipcard" in passengers.columns:
        derived_columns["has_vip_card"] = F.isnotnull("vipcard")
    return passengers.withColumns(derived_columns)


def enrich_table(
    table: str, df: DataFrame, as_of: date = rules.AS_OF_DATE
) -> DataFrame:
    """Apply the enrichment for the given table name. Unknown tables are returned unchanged."""
    enrichers = {
        "airplanes": enrich_airplanes,
        "airports": enrich_airports,
        "flights": enrich_flights,
        "passengers": partial(enrich_passengers, as_of=as_of),
        "routes": enrich_routes,
    }
    return enrichers[table](df) if table in enrichers else df


def enrich_tables(
    tables: Mapping[str, DataFrame], as_of: date = rules.AS_OF_DATE
) -> dict[str, DataFrame]:
    """Enrich each table, stripping any ``_clean`` suffix from its name."""
    tables_by_base_name = {
        name.removesuffix(CLEAN_SUFFIX): df for name, df in tables.items()
    }
    return {
        table: enrich_table(table, df, as_of)
        for table, df in tables_by_base_name.items()
    }


def select_business_columns(table: str, enriched_df: DataFrame) -> DataFrame:
    """Select only the columns added by enrichment, to preview a table without exposing personal data."""
    return select_existing(enriched_df, BUSINESS_COLUMNS.get(table, ()))
