"""Build the flight master: a denormalized table of flights with their route, aircraft and airports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.enrichment import enrich_tables
from skyledger.operators.joins import lookup
from skyledger.schemas import MASTER_INPUTS

# Maps each flag to the airport column that is compared between origin and destination.
SAME_PLACE_FLAGS = {
    "is_domestic_route": "country",
    "is_same_continent_route": "continent",
}


def join_master(enriched_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join already enriched tables into the flight master; see ``build_flight_master``."""
    missing_tables = [name for name in MASTER_INPUTS if name not in enriched_tables]
    if missing_tables:
        raise ValueError(
            f"The flight master cannot be built without: {', '.join(missing_tables)}."
        )
    airports = enriched_tables["airports"]
    master = (
        enriched_tables["flights"]
        .transform(
            lookup, enriched_tables["routes"], "route_code", "route_code", "route_"
        )
        .transform(
            lookup,
            enriched_tables["airplanes"],
            "airplane",
            "aircraft_registration",
            "airplane_",
        )
        .transform(lookup, airports, "route_origin", "iata_code", "origin_")
        .transform(lookup, airports, "route_destination", "iata_code", "destination_")
    )
    return master.withColumns(
        {
            flag: F.col(f"origin_{column}") == F.col(f"destination_{column}")
            for flag, column in SAME_PLACE_FLAGS.items()
            if column in airports.columns
        }
    )


def build_flight_master(
    flights: DataFrame, routes: DataFrame, airplanes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich and join the four cleaned tables, preserving every flight and every column.

    Flight columns keep their names; the others are prefixed with ``route_``, ``airplane_``, ``origin_``
    or ``destination_``. Duplicate join keys in a lookup table fan out the matching flights, which the
    join checks report. ``flights`` may be a streaming DataFrame.
    """
    tables = {
        "flights": flights,
        "routes": routes,
        "airplanes": airplanes,
        "airports": airports,
    }
    return join_master(enrich_tables(tables))
