"""Iterative graph algorithms: root resolution, shortest paths and PageRank.

Each iteration is a join. Results are checkpointed every few iterations to truncate lineage and limit
recomputation after an executor failure. All three run until convergence, with no limit on path length.
"""

from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small
from skyledger.session import materialize

PATH_STEPS_PER_CHECKPOINT = 4
RANK_STEPS_PER_CHECKPOINT = 6


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each (``node``, ``parent``, ``length``) row to its root. ``node`` must be unique.

    Returns ``node``, a ``status`` of ok, missing_parent or cycle, and for ok rows the ``root``,
    the ``depth`` in nodes and the total ``length``. Uses pointer jumping: each iteration extends a path
    by the whole path already known from its end, so a chain of n nodes takes log2(n) iterations. If an
    iteration resolves no path, all remaining paths lead into cycles.
    """
    paths = materialize(
        nodes.selectExpr(
            "node",
            "parent AS next",
            "node AS root",
            "1L AS depth",
            "coalesce(bigint(length), 0) AS length",
        ).withColumn("status", F.expr("if(next IS NULL, 'ok', NULL)"))
    )
    prev_unresolved_count = None
    unresolved_count = paths.where("status IS NULL").count()
    while unresolved_count and unresolved_count != prev_unresolved_count:
        extended_paths = (
            paths.where("status IS NULL")
            .alias("walk")
            .join(paths.alias("rest"), F.expr("walk.next = rest.node"), "left")
            .selectExpr(
                "walk.node",
                "rest.next",
                "rest.root",
                "walk.depth + rest.depth AS depth",
                "walk.length + rest.length AS length",
                "if(rest.node IS NULL, 'missing_parent', rest.status) AS status",
            )
        )
        paths = materialize(
            paths.where("status IS NOT NULL")
            .unionByName(extended_paths)
            .hint("rebalance")
        )
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.where("status IS NULL").count()
    return paths.selectExpr(
        "node",
        "coalesce(status, 'cycle') AS status",
        *(
            f"if(status = 'ok', {name}, NULL) AS {name}"
            for name in ("root", "depth", "length")
        ),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over (``origin``, ``destination``, positive ``distance``) edges.

    ``min_legs`` and ``min_distance`` may come from different paths. Only pairs that were discovered or
    shortened in one iteration are extended in the next; a zero-leg self-loop on each origin carries
    them forward. Paths are partitioned by origin, so as long as the edges are small enough to broadcast,
    the iterations between two checkpoints need no shuffle.
    """
    outgoing_edges = materialize(
        edges.where("origin != destination")
        .selectExpr(
            "origin AS via",
            "stack(2, destination, 1, bigint(distance), origin, 0, 0L) AS (onward, legs, km)",
        )
        .groupBy("via", "onward", "legs")
        .agg(F.expr("min(km) AS km"))
    )
    paths = outgoing_edges.selectExpr(
        "via AS origin",
        "onward AS destination",
        "legs AS min_legs",
        "km AS min_distance",
        "legs = 1 AS improved",
    )
    outgoing_edges = broadcast_if_small(outgoing_edges)
    new_distance_sql = "min(min_distance + coalesce(km, 0))"
    prev_distance_sql = "min(if(legs = 1, NULL, min_distance))"
    while not paths.where("improved").isEmpty():
        paths = paths.repartition("origin")
        for _ in range(PATH_STEPS_PER_CHECKPOINT):
            paths = (
                paths.join(
                    outgoing_edges, F.expr("improved AND destination = via"), "left"
                )
                .groupBy(
                    "origin", F.expr("coalesce(onward, destination) AS destination")
                )
                .agg(
                    F.expr("min(min_legs + coalesce(legs, 0)) AS min_legs"),
                    F.expr(f"{new_distance_sql} AS min_distance"),
                    F.expr(
                        f"{new_distance_sql} IS DISTINCT FROM {prev_distance_sql} AS improved"
                    ),
                )
            )
        paths = materialize(paths)
    return paths.where("origin != destination").drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over (``origin``, ``destination``, positive integer ``weight``) edges.

    Returns ``node``, ``weight_out``, ``weight_in`` and a ``score`` that sums to 1. Iterates until the
    latest delta bounds the L1 error of the scores by approximately ``tolerance``.

    Each iteration is one join and one aggregation. A dangling node distributes its score uniformly, which
    only scales the result, so that contribution is omitted until the scores are normalized. At a checkpoint,
    scores are extrapolated to the combination of recent iterates with the smallest residual, which roughly
    halves the iteration count. This happens only once the delta has halved since the last extrapolation, so
    a poor extrapolation cannot prevent convergence.
    """
    if not 0 < damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance be at least 1e-13."
        )
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, origin, weight, 0L, destination, 0L, weight) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(F.expr("sum(leaving) AS weight_out"), F.expr("sum(entering) AS weight_in"))
    )
    normalized_edges = edges.join(nodes, F.expr("origin = node")).selectExpr(
        "origin", "destination", "weight / weight_out"
    )
    transitions = normalized_edges.union(nodes.selectExpr("node", "node", "0D")).toDF(
        "origin", "destination", "share"
    )
    transitions = broadcast_if_small(materialize(transitions))

    score_columns = [f"score_{step}" for step in range(RANK_STEPS_PER_CHECKPOINT + 1)]
    delta_exprs = [
        f"({current} - {previous})" for previous, current in pairwise(score_columns)
    ]
    inner_products_sql = "array({})".format(
        ", ".join(f"sum({a} * {b})" for a, b in product(delta_exprs, repeat=2))
    )
    scores = nodes.selectExpr("node", f"1D AS {score_columns[0]}")
    delta_at_extrapolation = np.inf
    while True:
        for column in score_columns[1:]:
            scores = _page_rank_step(scores, transitions, damping, column)
        scores = materialize(scores)
        total_score, delta, inner_products = scores.selectExpr(
            f"sum({score_columns[-1]})",
            f"sum(abs{delta_exprs[-1]})",
            inner_products_sql,
        ).first()
        if (
            total_score is None
            or delta * damping / (1 - damping) <= tolerance * total_score
        ):
            return nodes.join(
                scores.select(
                    "node",
                    (F.col(score_columns[-1]) / F.lit(total_score)).alias("score"),
                ),
                "node",
            )
        initial_score_sql = score_columns[-1]
        if 2 * delta <= delta_at_extrapolation:
            initial_score_sql = " + ".join(
                f"{weight!r}D * {column}"
                for weight, column in zip(
                    _solve_extrapolation_weights(inner_products), score_columns[1:]
                )
            )
            delta_at_extrapolation = delta
        scores = scores.selectExpr("node", f"{initial_score_sql} AS {score_columns[0]}")


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, damping: float, output_column: str
) -> DataFrame:
    """Append the next iteration's scores, computed from the last column. Zero-share self-loops retain each node's row."""
    _, *score_columns = scores.columns
    return (
        scores.join(transitions, F.expr("node = origin"))
        .groupBy(F.col("destination").alias("node"))
        .agg(
            *(
                F.expr(f"sum(if(share = 0, {column}, 0)) AS {column}")
                for column in score_columns
            ),
            (1 - damping + damping * F.expr(f"sum({score_columns[-1]} * share)")).alias(
                output_column
            ),
        )
    )


def _solve_extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of deltas, given their inner products."""
    gram = np.reshape(inner_products, (RANK_STEPS_PER_CHECKPOINT, -1))
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-14 * np.eye(len(gram)), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()
