"""Row-level comparison of two tables in a single shuffle, with a task size independent of table size.

A plain ``groupBy`` holds every distinct row of an input split in memory for partial aggregation, which saves nothing
when most rows are unique, and then shuffles to a fixed number of partitions. This module repartitions first and
aggregates afterwards. Only rows frequent enough to cause skew are pre-aggregated before the shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import union_all
from skyledger.operators.joins import (
    KEY_SAMPLE_FRACTION,
    SLICES_PER_PARTITION,
    broadcast_if_small,
    find_skewed_keys,
)
from skyledger.session import create_small_dataframe

ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ClusterStats:
    """Exact row counts per cluster, and the hashes of rows frequent enough to cause skew (at most a few per task).

    ``folded`` estimates how many rows per cluster are duplicates of those, which are pre-aggregated before the shuffle.
    """

    sizes: Counter
    frequent: list[int]
    folded: Counter


def collect_cluster_stats(
    *tables: DataFrame, cluster_by: Column | None = None, tasks: int | None = None
) -> ClusterStats:
    """Collect the statistics needed to partition the tables across ``tasks``, scanning each table once.

    By default the task count follows from the table sizes. Tables are sampled separately because, on their union,
    Spark would hash every row rather than only the sampled ones.
    """
    cluster_key = F.lit(0) if cluster_by is None else cluster_by
    num_slices = None if tasks is None else SLICES_PER_PARTITION * tasks
    slice_rows = ROWS_PER_TASK / SLICES_PER_PARTITION / len(tables)

    def compute_table_stats(table: DataFrame) -> DataFrame:
        packed_df = table.select(
            cluster_key.alias("_cluster"), F.struct("*").alias("row")
        )
        hashes_df = packed_df.select("_cluster", _row_hash(table).alias("_hash"))
        return find_skewed_keys(
            hashes_df, "_hash", num_slices, slice_rows=slice_rows, count_by="_cluster"
        )

    sizes = Counter()
    frequent_hashes = []
    preaggregated_counts = Counter()
    for cluster, row_hash, rows in (
        union_all(map(compute_table_stats, tables))
        .groupBy("_cluster", "_hash")
        .sum("_rows")
        .collect()
    ):
        sizes[cluster] += rows
        if row_hash is not None:
            frequent_hashes.append(row_hash)
            preaggregated_counts[cluster] += round(rows / KEY_SAMPLE_FRACTION)
    return ClusterStats(sizes, frequent_hashes, preaggregated_counts)


def count_row_occurrences(
    left: DataFrame,
    right: DataFrame,
    rows: int | None = None,
    cluster_by: Column | None = None,
    census: ClusterStats | None = None,
) -> DataFrame:
    """Return each distinct ``row`` of two tables with the same columns, with its ``in_left`` and ``in_right`` counts.

    The comparison is null-safe. ``rows`` is the approximate combined row count, taken from the ``census`` statistics
    by default. Both affect only partitioning, and passing ``census`` saves a scan. Rows with the same non-null
    ``cluster_by`` value, an expression of bounded cardinality, are co-located in as few partitions as possible.
    """
    tasks = None if rows is None else _estimate_task_count(rows)
    if census is None and tasks != 1:
        census = collect_cluster_stats(left, right, cluster_by=cluster_by, tasks=tasks)
    tasks = tasks or _estimate_task_count(census.sizes.total())
    packed_columns = [
        F.struct("*").alias("row"),
        *([] if cluster_by is None else [cluster_by.alias("_cluster")]),
    ]
    is_clustered = cluster_by is not None and tasks > 1
    group_keys = ["_task", "row"] if is_clustered else ["row"]

    def tag_side(df: DataFrame, in_left: int, in_right: int) -> DataFrame:
        return df.select(
            *packed_columns,
            F.lit(in_left).alias("in_left"),
            F.lit(in_right).alias("in_right"),
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("in_left").alias("in_left"), F.sum("in_right").alias("in_right")
        )

    combined_df = tag_side(left, 1, 0).union(tag_side(right, 0, 1))
    row_hash = _row_hash(left)
    if is_clustered:
        combined_df = _assign_tasks(
            combined_df, row_hash, census.sizes - census.folded, tasks
        )
    if tasks > 1 and census.frequent:
        is_frequent = row_hash.isin(census.frequent)
        combined_df = combined_df.where(~is_frequent).unionByName(
            sum_counts(combined_df.where(is_frequent))
        )
    partitioned_df = (
        combined_df.repartitionById(tasks, "_task")
        if is_clustered
        else combined_df.repartition(tasks, "row")
    )
    return sum_counts(partitioned_df).drop("_task")


def _estimate_task_count(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def _assign_tasks(
    df: DataFrame, row_hash: Column, sizes: Counter, tasks: int
) -> DataFrame:
    """Replace ``_cluster`` with a ``_task`` ID by splitting the concatenated clusters into equal-sized ranges.

    A row's hash determines its offset within its cluster. Unlike ``repartitionByRange``, this needs no scan to find
    the range boundaries. Rows whose cluster is null or not in ``sizes`` are hash-partitioned across all tasks.
    """
    cluster_ranges = list(
        zip(sizes, accumulate(sizes.values(), initial=0), sizes.values())
    )
    schema = f"_cluster {dict(df.dtypes)['_cluster']}, _start bigint, _size bigint"
    ranges_df = broadcast_if_small(
        create_small_dataframe(df.sparkSession, cluster_ranges, schema),
        rows=len(cluster_ranges),
    )
    relative_position = (F.col("_start") + F.pmod(row_hash, F.col("_size"))) / max(
        1, sizes.total()
    )
    task_id = F.coalesce(
        F.floor(relative_position * tasks), F.pmod(row_hash, F.lit(tasks))
    ).cast("int")
    return (
        df.join(ranges_df, "_cluster", "left")
        .withColumn("_task", task_id)
        .drop(*ranges_df.columns)
    )


def _row_hash(table: DataFrame) -> Column:
    """Hash the table's ``row`` struct, excluding map columns, which Spark can group by but cannot hash."""
    return F.xxhash64(
        F.lit(0),
        *(F.col("row")[name] for name, dtype in table.dtypes if "map<" not in dtype),
    )
