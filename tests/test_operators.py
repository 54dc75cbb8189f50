"""Tests for column name normalisation, filters, joins, join checks, ranking and subtotals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins
from skyledger.operators.columns import (
    lowercase_column_names,
    numeric_columns,
    select_existing,
    standardize_column_names,
)
from skyledger.operators.filters import Between, apply_filters
from skyledger.operators.integrity import check_join
from skyledger.operators.ranking import (
    descending_order,
    aggregate_subtotals,
    top_n,
    top_n_per_group,
    add_rank,
)
from tests.comparison import collect_row_counts, collect_rows, collect_values


def test_column_names_are_normalised(table):
    df = table("` SEAT No ` int, Flag boolean, `Fare.Net` decimal(9,2)")
    assert lowercase_column_names(df).columns == ["seat no", "flag", "fare.net"]
    assert standardize_column_names(df).columns == ["seat_no", "flag", "fare.net"]
    assert select_existing(df, ["absent", *reversed(numeric_columns(df))]).columns == [
        "Fare.Net",
        " SEAT No ",
    ]


def test_standardize_column_names_rejects_collisions(table):
    with pytest.raises(ValueError, match="seat_no"):
        standardize_column_names(table("`seat no` int, SEAT_NO int"))


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        *(
            (choice, [0, 1, 2, None])
            for choice in (None, "", "All", [], ["All"], Between())
        ),
        (0, [0]),
        ((0, 2), [0, 2]),
        (Between(low=1), [1, 2]),
        (Between(0, 1), [0, 1]),
    ],
)
def test_apply_filters_handles_each_filter_type(table, choice, expected):
    assert (
        collect_values(apply_filters(table("n int", 0, 1, 2, None), {"n": choice}), "n")
        == expected
    )


def test_filter_on_missing_column_raises_unless_ignore_absent(table):
    df = table("n int", 1)
    assert apply_filters(df, {"absent": "x"}, ignore_absent=True).count() == 1
    with pytest.raises(Exception, match="absent"):
        apply_filters(df, {"absent": "x"})


def test_with_totals_treats_null_key_as_a_group(table):
    df = table("key string, n int", ("a", 1), ("a", 2), (None, 4))
    assert set(collect_rows(joins.with_totals(df, "key", both=F.sum("n")))) == {
        ("a", 1, 3),
        ("a", 2, 3),
        (None, 4, 4),
    }
    assert collect_values(joins.with_totals(df, overall=F.sum("n")), "overall") == [
        7,
        7,
        7,
    ]


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(table):
    matched_df = joins.semi_join(
        table("key string", "a", "a", "b", None),
        "key",
        table("other string", "a", "a", None),
        "other",
    )
    assert collect_row_counts(matched_df) == {("a",): 2}


def test_broadcast_hint_is_skipped_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert joins.broadcast_if_small(large_df) is large_df
    assert joins.broadcast_if_small(small_df) is not small_df


@pytest.mark.parametrize(
    ("hot_key", "its_ticket"), [("7", "id"), ("NULL", "id"), ("7", "0")]
)
def test_salted_join_distributes_skewed_key_across_partitions(
    spark, hot_key, its_ticket
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    left = session.range(60_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key",
        f"if(id % 3 = 0, {its_ticket}, id) AS ticket",
    )
    right = session.range(4010).selectExpr("4000 - id % 4000 AS key", "id AS detail")
    joined_df = joins.salted_left_join(left, right, "key", spread_by="ticket")
    rows = collect_rows(joined_df.select("*", F.spark_partition_id()))
    assert Counter(row[:-1] for row in rows) == collect_row_counts(
        left.join(right, "key", "left")
    )
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 8


def test_check_join_counts_match_actual_join(table):
    rng = random.Random(2)
    left, right = (
        table(
            "a int, b int",
            *[
                (rng.choice([None, *range(5)]), rng.choice([None, 1, 2]))
                for _ in range(n_rows)
            ],
        )
        for n_rows in (60, 15)
    )
    check = check_join("pairs", left, right, ["a", "b"]).first()
    assert check.left_rows == 60
    assert check.joined_rows == left.join(right, ["a", "b"], "left").count() > 60
    assert check.unmatched_rows == left.join(right, ["a", "b"], "anti").count() > 0
    assert check.duplicate_right_keys == sum(
        count > 1 for count in collect_row_counts(right).values()
    )
    assert not check.row_count_ok and not check.all_keys_matched
    assert (
        check_join(
            "pairs", left.groupBy("a", "b").count(), right, ["a", "b"], weight="count"
        ).first()
        == check
    )


def test_top_n_breaks_ties_by_name_with_nulls_last(table):
    df = table(
        "team int, name string, n int",
        (1, None, 5),
        (1, "b", 5),
        (1, "B", 5),
        (2, "c", 9),
        (2, "d", 1),
    )
    order = descending_order("n", "name")
    assert collect_rows(top_n(df, 3, order), "rank", "name") == [
        (1, "c"),
        (2, "B"),
        (3, "b"),
    ]
    assert set(
        collect_rows(top_n_per_group(df, ["team"], 1, order), "team", "name")
    ) == {(1, "B"), (2, "c")}


def test_add_rank_assigns_descending_rank_with_gaps(table):
    rng = random.Random(3)
    values = [
        round(rng.gauss(0, 10 ** rng.randrange(-2, 9)), 2) for _ in range(400)
    ] + [0.0, 1.0, 1.0, 1.0001]
    ranked_df = add_rank(table("value double", None, *values), "value", "rank")
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert collect_row_counts(ranked_df) == Counter([(None, None), *expected])


def test_subtotals_distinguish_null_groups_and_keep_grand_total_for_empty_input(table):
    df = table("model string, tail string", ("A", None), (None, "x"))
    levels = {"aircraft": ["model", "tail"], "model": ["model"], "fleet": []}
    assert set(
        collect_rows(aggregate_subtotals(df, levels, F.count("*").alias("n")))
    ) == {
        ("aircraft", "A", None, 1),
        ("aircraft", None, "x", 1),
        ("model", "A", None, 1),
        ("model", None, None, 1),
        ("fleet", None, None, 2),
    }
    assert collect_rows(
        aggregate_subtotals(df.limit(0), levels, F.count("*").alias("n"))
    ) == [("fleet", None, None, 0)]
