"""Tests for counting the occurrences of each row in two DataFrames."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.copies import (
    ROWS_PER_TASK,
    count_row_occurrences,
    collect_cluster_stats,
)
from tests.comparison import collect_row_counts


@pytest.mark.parametrize("tasks", [1, 7])
@pytest.mark.parametrize("clustered", [False, True])
def test_equal_rows_are_grouped_regardless_of_partitioning(table, tasks, clustered):
    schema, nan = "id int, `a.b` double", float("nan")
    left = table(schema, (1, 0.0), (1, -0.0), (2, nan), (None, None), (3, None))
    right = table(schema, (1, -0.0), (2, nan), (2, nan), (None, None), (3, 3.0))
    counts_df = count_row_occurrences(
        left, right, tasks * ROWS_PER_TASK, F.col("id") % 2 if clustered else None
    )
    expected = [(1, 2, 1), (2, 1, 2), (None, 1, 1), (3, 1, 0), (3, 0, 1)]
    assert collect_row_counts(
        counts_df.select("row.id", "in_left", "in_right")
    ) == dict.fromkeys(expected, 1)


def test_skewed_row_is_aggregated_before_shuffle(spark, capsys):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    counts_df = count_row_occurrences(df, df.where("id IS NULL"), 4 * ROWS_PER_TASK)
    counts_df.explain()
    assert "partial_sum" in capsys.readouterr().out.split("REPARTITION_BY_NUM")[1]
    assert collect_row_counts(counts_df, "in_left", "in_right") == {
        (1, 0): 20_000,
        (10_000, 10_000): 1,
    }


def test_cluster_stats_report_exact_sizes_and_detect_skewed_row(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, NULL, id) AS id")
    stats = collect_cluster_stats(df, cluster_by=F.expr("id DIV 599999"))
    assert stats.sizes == {None: 200_000, 0: 399_999, 1: 1}
    assert len(stats.frequent) == 1


def test_partitions_stay_balanced_with_skewed_row(spark):
    df = spark.range(120_000).selectExpr("if(id < 40000, 0, id) AS id")
    counts_df = count_row_occurrences(df, df, 4 * ROWS_PER_TASK, F.expr("id DIV 60000"))
    partition_sizes = collect_row_counts(
        counts_df.select(F.spark_partition_id())
    ).values()
    assert sum(partition_sizes) == 80_001 and max(partition_sizes) < 22_000


def test_supports_map_columns(spark):
    left = spark.range(1000).selectExpr("map('a', id, 'b', 0) AS tags")
    right = spark.range(1000).selectExpr("map('b', 0, 'a', id) AS tags")
    assert collect_row_counts(
        count_row_occurrences(left, right, 4 * ROWS_PER_TASK), "in_left", "in_right"
    ) == {(1, 1): 1000}
