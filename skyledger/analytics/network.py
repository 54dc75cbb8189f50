"""Graph analytics on the route network: leg chains, shortest paths between airports, and hub ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import resolve_roots, page_rank, shortest_paths
from skyledger.operators.joins import semi_join


def resolve_leg_chains(routes: DataFrame) -> DataFrame:
    """Resolve each route's root leg, depth and cumulative distance, or report why its parent chain is broken.

    Duplicate route codes use their minimum parent and minimum distance.
    """
    legs = (
        routes.where("route_code IS NOT NULL")
        .groupBy(F.col("route_code").alias("node"))
        .agg(F.expr("min(parent_route) AS parent"), F.expr("min(distance) AS length"))
    )
    return resolve_roots(legs).selectExpr(
        "node AS route_code",
        "status",
        "root AS root_route",
        "int(depth) AS depth",
        "length AS chain_distance",
    )


def connections(routes: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the minimum leg count and shortest distance between airports, using only routes with flights."""
    return shortest_paths(
        semi_join(routes.where("distance > 0"), "route_code", flights)
    )


def compute_airport_pagerank(
    tickets: DataFrame, routes: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Score airports with PageRank, weighting each edge by the number of tickets sold."""
    edges = (
        tickets.groupBy("route_code")
        .count()
        .join(routes.where("origin != destination"), "route_code")
        .groupBy("origin", "destination")
        .agg(F.expr("sum(count) AS weight"))
    )
    return page_rank(edges, damping).selectExpr(
        "node AS airport",
        "weight_out AS departing_tickets",
        "weight_in AS arriving_tickets",
        "score",
    )
