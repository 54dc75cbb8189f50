"""Tests for leg chains, shortest paths and PageRank against brute-force reference implementations."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from skyledger.analytics import network
from skyledger.operators import joins
from skyledger.operators.graph import page_rank
from skyledger.plans import flights as reports
from skyledger.plans.registry import add_cleaned_table_ctes
from tests.comparison import collect_row_counts, collect_rows, run_sql


def fetch_sql_rows(raw_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(raw_dir, add_cleaned_table_ctes(query)).to_pylist()
    ]


def reference_chains(legs):
    legs_by_code = {code: (parent, distance or 0) for code, parent, distance in legs}

    def resolve_chain(code):
        path = [code]
        while (parent := legs_by_code[path[-1]][0]) is not None:
            if parent not in legs_by_code or parent in path:
                return (
                    code,
                    "cycle" if parent in legs_by_code else "missing_parent",
                    None,
                    None,
                    None,
                )
            path.append(parent)
        return (
            code,
            "ok",
            path[-1],
            len(path),
            sum(legs_by_code[leg][1] for leg in path),
        )

    return Counter(map(resolve_chain, legs_by_code))


def reference_shortest_paths(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    min_costs = np.full((2, len(nodes), len(nodes)), np.inf)
    for origin, destination, distance in edges:
        index = (slice(None), nodes.index(origin), nodes.index(destination))
        min_costs[index] = np.minimum(min_costs[index], (1, distance))
    for via in range(len(nodes)):
        min_costs = np.minimum(
            min_costs, min_costs[:, :, via, None] + min_costs[:, None, via, :]
        )
    pairs = product(range(len(nodes)), repeat=2)
    return Counter(
        (nodes[a], nodes[b], *min_costs[:, a, b])
        for a, b in pairs
        if a != b and min_costs[0, a, b] < np.inf
    )


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        weights[nodes.index(destination), nodes.index(origin)] += weight
    transitions = np.where(weights.sum(axis=0) > 0, weights, 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    metrics = zip(weights.sum(axis=0), weights.sum(axis=1), scores / max(len(nodes), 1))
    return {node: pytest.approx(row, rel=1e-8) for node, row in zip(nodes, metrics)}


@pytest.fixture(params=["typical_dir", "awkward_dir", "empty_dir"])
def raw_dir(request):
    return request.getfixturevalue(request.param)


def test_leg_chains_match_reference(spark, raw_dir):
    query = "SELECT route_code, min(parent_route), min(distance) FROM clean_routes WHERE route_code NOTNULL GROUP BY 1"
    assert collect_row_counts(
        reports.route_leg_chains(spark, raw_dir)
    ) == reference_chains(fetch_sql_rows(raw_dir, query))


def test_resolve_leg_chains_handles_long_chains_missing_parents_and_cycles(table):
    long_chain = [
        (f"C{leg}", f"C{leg - 1}" if leg else None, leg or None) for leg in range(70)
    ]
    orphaned_chain = [(f"B{leg}", f"B{leg - 1}", 1) for leg in range(20)]
    cycles = [
        ("self", "self", 1),
        ("L1", "L2", 1),
        ("L2", "L3", 1),
        ("L3", "L1", 1),
        ("into", "L2", 1),
    ]
    legs = long_chain + orphaned_chain + cycles
    routes = table("route_code string, parent_route string, distance int", *legs)
    assert collect_row_counts(network.resolve_leg_chains(routes)) == reference_chains(
        legs
    )


def test_connections_match_reference(spark, raw_dir):
    query = """
        SELECT origin, destination, distance FROM clean_routes SEMI JOIN clean_flights USING (route_code)
        WHERE distance > 0 AND origin != destination
    """
    assert collect_row_counts(
        reports.airport_connections(spark, raw_dir)
    ) == reference_shortest_paths(fetch_sql_rows(raw_dir, query))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_shortest_path_prefers_shorter_multi_hop_route(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    cycle_edges = [(f"A{i}", f"A{(i + 1) % 14}", 10) for i in range(14)]
    edges = [
        *cycle_edges,
        ("A0", "A12", 2**31 - 1),
        ("A12", "end", 2**31 - 1),
        ("A0", "A1", 3),
        ("A5", "A5", 1),
    ]
    routes = table(
        "origin string, destination string, distance int", *edges
    ).selectExpr("*", "'R' AS route_code")
    assert collect_row_counts(
        network.connections(routes, table("route_code string", "R"))
    ) == reference_shortest_paths(edges)


def test_hub_rank_matches_reference(spark, raw_dir):
    query = """
        SELECT origin, destination, count(*) FROM sold JOIN clean_routes USING (route_code)
        WHERE origin != destination GROUP BY ALL
    """
    ranked_rows = collect_rows(reports.airport_hub_rank(spark, raw_dir))
    assert {
        airport: tuple(metrics) for airport, *metrics in ranked_rows
    } == reference_page_rank(fetch_sql_rows(raw_dir, query))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_page_rank_with_many_dangling_nodes(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(5)
    edges = [
        (rng.randrange(8), rng.randrange(40), rng.randrange(1, 500)) for _ in range(90)
    ]
    ranked_df = page_rank(
        table("origin int, destination int, weight bigint", *edges), tolerance=1e-10
    )
    assert {
        node: tuple(metrics) for node, *metrics in collect_rows(ranked_df)
    } == reference_page_rank(edges)
