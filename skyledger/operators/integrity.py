"""Referential integrity checks: unmatched keys, duplicate keys and join fan-out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import total
from skyledger.functions.text import named
from skyledger.operators.cleaning import drop_duplicate_rows
from skyledger.operators.columns import union_all, union_by_table
from skyledger.schemas import BUSINESS_KEYS, FLIGHT_KEY


def check_join(
    name: str,
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str] | None = None,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return a one-row summary of a left join's cardinality and unmatched rows, without running the join.

    Both sides are counted per join key in a single aggregation, so the cost of the check does not
    depend on fan-out. A key containing a null never matches, but still counts as one value among
    the right table's duplicate keys. ``weight`` names a column holding the number of rows that
    each row of a pre-aggregated ``left`` represents.
    """
    key_columns = [f"key_{index}" for index in range(len(left_keys))]
    left_keys_df = left.select(
        *map(named, left_keys), named(weight) if weight else F.lit(1), F.lit(0)
    )
    right_keys_df = right.select(
        *map(named, right_keys or left_keys), F.lit(0), F.lit(1)
    )
    key_counts_df = (
        left_keys_df.union(right_keys_df)
        .toDF(*key_columns, "n_left", "n_right")
        .groupBy(*key_columns)
        .agg(F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right"))
    )
    match_count_sql = (
        f"if({' AND '.join(f'{key} IS NOT NULL' for key in key_columns)}, n_right, 0)"
    )
    return key_counts_df.agg(
        F.lit(name).alias("join"),
        total("n_left").alias("left_rows"),
        total(F.expr(f"n_left * greatest({match_count_sql}, 1)")).alias("joined_rows"),
        total(F.expr(f"if({match_count_sql} = 0, n_left, 0)")).alias("unmatched_rows"),
        F.expr("count_if(n_right > 1) AS duplicate_right_keys"),
    ).selectExpr(
        "*",
        "joined_rows = left_rows AS row_count_ok",
        "unmatched_rows = 0 AS all_keys_matched",
    )


def check_master_joins(
    flights: DataFrame,
    routes: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Return one row per join used to build the master table, plus one comparing its row count with ``flights``."""
    row_counts_df = master.agg(F.count("*").alias("joined_rows")).select(
        F.lit("final flight dashboard table").alias("join"),
        flights.agg(F.count("*")).scalar().alias("left_rows"),
        "joined_rows",
    )
    return union_all(
        [
            check_join("flights to routes", flights, routes, ["route_code"]),
            check_join(
                "flights to airplanes",
                flights,
                airplanes,
                ["airplane"],
                ["aircraft_registration"],
            ),
            check_join(
                "routes to origin airports", routes, airports, ["origin"], ["iata_code"]
            ),
            check_join(
                "routes to destination airports",
                routes,
                airports,
                ["destination"],
                ["iata_code"],
            ),
            row_counts_df.withColumn("row_count_ok", F.expr("joined_rows = left_rows")),
        ]
    )


def check_ticket_joins(
    tickets: DataFrame, routes: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return one summary row per foreign key of ``tickets``.

    A flight number recurs on many dates, so the join on flight number alone is included to show
    its fan-out compared with the full flight key. Three of the checks share one aggregation
    of tickets per flight, so no ticket column is read twice.
    """
    ticket_counts_df = tickets.groupBy(*FLIGHT_KEY).count()
    return union_all(
        [
            check_join(
                "tickets to routes",
                ticket_counts_df,
                routes,
                ["route_code"],
                weight="count",
            ),
            check_join(
                "tickets to passengers", tickets, passengers, ["passenger_id"], ["id"]
            ),
            check_join(
                "tickets to flight numbers",
                ticket_counts_df,
                flights,
                ["flight_id"],
                weight="count",
            ),
            check_join(
                "tickets to flights",
                ticket_counts_df,
                flights,
                FLIGHT_KEY,
                weight="count",
            ),
        ]
    )


def find_unmatched_flights(
    flights: DataFrame, routes: DataFrame, airplanes: DataFrame
) -> DataFrame:
    """Return flights whose route or aircraft is null or unknown, with a flag for each case."""
    known_routes = routes.select(F.col("route_code").alias("known_route")).distinct()
    known_airplanes = airplanes.select(
        F.col("aircraft_registration").alias("known_airplane")
    ).distinct()
    return (
        flights.join(known_routes, F.expr("route_code = known_route"), "left")
        .join(known_airplanes, F.expr("airplane = known_airplane"), "left")
        .select(
            "flight_id",
            "route_code",
            "departure",
            "airplane",
            F.isnull("known_route").alias("route_missing"),
            F.isnull("known_airplane").alias("airplane_missing"),
        )
        .where("route_missing OR airplane_missing")
    )


def duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] = BUSINESS_KEYS
) -> DataFrame:
    """Return each table's key values, including null, that occur in more than one distinct row.

    Each table is scanned once. Full rows are shuffled once, after map-side deduplication; the second
    shuffle carries only keys and counts.
    """

    def find_table_duplicates(table: str) -> DataFrame:
        key = named(keys[table])
        duplicates_df = (
            drop_duplicate_rows(tables[table])
            .groupBy(key)
            .agg(F.expr("count(*) AS key_count"))
            .where("key_count > 1")
        )
        return duplicates_df.select(
            F.lit(table).alias("table"),
            key.cast("string").alias("key_value"),
            "key_count",
        )

    return union_by_table(tables, find_table_duplicates)
