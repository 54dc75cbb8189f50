"""Deterministic k-means clustering for a small number of features.

MLlib's k-means samples its initial centroids per partition, so a rerun may cluster rows differently, and
it may leave a cluster empty. This implementation samples using row hashes, so the result depends only on
the data. It performs several runs and keeps the one with the lowest error. The runs share each pass over
the data, which is a single aggregation producing one row per run and cluster.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

NUM_RUNS = 6
# A run has converged once an iteration reduces its squared error by less than this fraction.
MIN_IMPROVEMENT = 1e-3
# The last digits of a floating-point sum depend on summation order. Rounding keeps results reproducible.
SIGNIFICANT_DIGITS = 7

Centroids = list[list[float]]


def assign_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    min_improvement: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Add a ``cluster`` ID based on ``features``, which must be finite and non-null and are scaled to unit variance.

    Rows with identical features get the same cluster, and all ``k`` clusters are used if there are at least ``k``
    distinct points. There is no iteration limit: every run continues until it converges.
    """
    feature_columns = [f"_axis_{index}" for index in range(len(features))]
    features_df = materialize(
        df.withColumn("_draw", F.xxhash64("*")).withColumns(
            dict(zip(feature_columns, features))
        )
    )
    stddevs = features_df.select(*map(F.stddev_pop, feature_columns)).first()
    if stddevs[0] is None:
        return features_df.drop("_draw", *feature_columns).withColumn(
            "cluster", F.lit(0)
        )
    points = features_df.withColumns(
        {
            name: F.col(name) / (_round_significant(stddev) or 1.0)
            for name, stddev in zip(feature_columns, stddevs)
        }
    )
    _, best_centroids = min(
        _run_lloyd_iterations(
            points,
            feature_columns,
            _init_centroids(points, feature_columns, k),
            min_improvement,
        )
    )
    return _assign_nearest_centroid(
        points, feature_columns, {0: sorted(best_centroids)}
    ).drop("_run", "_error", "_draw", *feature_columns)


def _init_centroids(
    points: DataFrame, feature_columns: Sequence[str], k: int
) -> dict[int, Centroids]:
    """Pick each run's initial centroids with k-means++, which favors rows far from the centroids already chosen.

    For weighted sampling, each row draws an exponential variate with its squared distance as the rate,
    and the row with the smallest value is selected.
    """
    centroids_by_run: dict[int, Centroids] = {run: [] for run in range(NUM_RUNS)}
    candidates = points.withColumn(
        "_run", F.explode(F.lit(list(centroids_by_run)))
    ).withColumn("_error", F.lit(1.0))
    for step in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64(_draw, _run, {step}), 12) + 0.5D) / {1 << 52}"
        candidate_sql = f"struct(-ln({uniform_sql}) / _error, array({', '.join(feature_columns)}) AS point)"
        sampled_points = (
            candidates.where("_error > 0")
            .groupBy("_run")
            .agg(F.expr(f"min({candidate_sql}).point"))
            .collect()
        )
        if not sampled_points:
            break
        for run, point in sampled_points:
            centroids_by_run[run].append(point)
        candidates = _assign_nearest_centroid(points, feature_columns, centroids_by_run)
    return centroids_by_run


def _run_lloyd_iterations(
    points: DataFrame,
    feature_columns: Sequence[str],
    initial_centroids: Mapping[int, Centroids],
    min_improvement: float,
) -> list[tuple[float, Centroids]]:
    """Run Lloyd's algorithm and return each run's squared error and centroids. Updates that empty a cluster are rejected."""
    results, active_runs = {}, dict(initial_centroids)
    while active_runs:
        cluster_stats = (
            _assign_nearest_centroid(points, feature_columns, active_runs)
            .groupBy("_run", "cluster")
            .agg(
                F.expr("sum(_error) AS error"),
                F.expr(
                    "count(*) * ({}) AS moved_error".format(
                        " + ".join(f"var_pop({name})" for name in feature_columns)
                    )
                ),
                F.array(
                    *(
                        F.round(F.avg(name), SIGNIFICANT_DIGITS)
                        for name in feature_columns
                    )
                ).alias("mean"),
            )
            .collect()
        )
        for run in list(active_runs):
            centroids, run_stats = active_runs.pop(run), sorted(
                row for row in cluster_stats if row["_run"] == run
            )
            if len(run_stats) == len(centroids):
                error, updated_error = (
                    _round_significant(sum(row[name] for row in run_stats))
                    for name in ("error", "moved_error")
                )
                results[run] = error, centroids
                if error - updated_error > min_improvement * error and centroids != [
                    row.mean for row in run_stats
                ]:
                    active_runs[run] = [row.mean for row in run_stats]
    return list(results.values())


def _assign_nearest_centroid(
    points: DataFrame,
    feature_columns: Sequence[str],
    centroids_by_run: Mapping[int, Centroids],
) -> DataFrame:
    """Return each row once per ``_run``, with the ``cluster`` of its nearest centroid and its squared ``_error``.

    The centroids are passed as a single constant map so that Spark can reuse its generated code across iterations.
    """
    centroid_map = F.from_json(
        F.lit(json.dumps(centroids_by_run)), "map<string, array<array<double>>>"
    )
    k = len(next(iter(centroids_by_run.values())))
    diff_exprs = [
        [
            f"({name} - _centres[{cluster}][{index}])"
            for index, name in enumerate(feature_columns)
        ]
        for cluster in range(k)
    ]
    distances_sql = "array({})".format(
        ", ".join(
            " + ".join(f"{diff} * {diff}" for diff in centroid_diffs)
            for centroid_diffs in diff_exprs
        )
    )
    return (
        points.select(
            "*",
            F.explode(centroid_map.cast("map<int, array<array<double>>>")).alias(
                "_run", "_centres"
            ),
        )
        .withColumn("_distances", F.expr(distances_sql))
        .withColumn("_error", F.array_min("_distances"))
        .withColumn("cluster", F.expr("int(array_position(_distances, _error)) - 1"))
        .drop("_centres", "_distances")
    )


def _round_significant(value: float) -> float:
    return float(f"{value:.{SIGNIFICANT_DIGITS}g}")
