"""Test the profiling and exploration operators on a schema unrelated to the airline tables."""

import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest

from skyledger.operators import explore, profiling
from tests.comparison import collect_row_counts, collect_rows, collect_values


@pytest.fixture(scope="module")
def crew(table):
    return table(
        "`base name` string, `hours.flown` double, `it's` int, hired date, seen timestamp_ntz, active boolean",
        ("Oslo", 1.0, 7, date(2020, 1, 5), datetime(2024, 3, 31, 2, 30, 0, 5), True),
        ("Oslo", 4.0, 1, date(2020, 1, 9), None, None),
        ("\N{EM SPACE}", math.nan, 4, None, datetime(2023, 1, 1), False),
        ("N/A", 10.0, 2, date(2021, 6, 1), None, True),
        (None, None, None, None, None, True),
    )


def test_table_shapes_count_rows_columns_and_nulls(crew):
    assert collect_rows(
        profiling.table_shapes({"o'crew": crew}),
        "table",
        "rows",
        "columns",
        "null_cells",
    ) == [("o'crew", 5, 6, 9)]


def test_blank_strings_count_as_missing_but_placeholders_do_not(crew):
    counts = profiling.missing_value_counts({"crew": crew})
    assert collect_rows(
        counts, "column", "null_count", "blank_string_count", "missing_pct"
    )[:3] == [
        ("seen", 3, 0, 0.6),
        ("base name", 1, 1, 0.4),
        ("hired", 2, 0, 0.4),
    ]


def test_null_counts_as_a_distinct_value(crew):
    expected = {
        "base name": 4,
        "hours.flown": 5,
        "it's": 5,
        "hired": 4,
        "seen": 3,
        "active": 3,
    }
    assert (
        dict(
            collect_rows(profiling.column_profile({"crew": crew}), "column", "n_unique")
        )
        == expected
    )
    assert (
        dict(
            collect_rows(
                profiling.approx_column_profile({"crew": crew}),
                "column",
                "approx_unique",
            )
        )
        == expected
    )


def test_distinct_counts_are_exact_across_bigint_and_decimal_ranges(table):
    numbers = [*range(-130, 130), 64, 63, -(2**63), 2**63 - 1, 2**63 - 2]
    rows = [
        (
            number,
            Decimal(number % 10**18).scaleb(-2),
            Decimal(number % 10**18).scaleb(-18),
        )
        for number in numbers
    ]
    profile = profiling.column_profile(
        {"t": table("a bigint, b decimal(18,2), c decimal(18,18)", *rows)}
    )
    assert collect_values(profile, "n_unique") == [len(set(numbers))] * 3


def test_numeric_summary_skips_nan_and_tables_without_numeric_columns(crew):
    strings_df = crew.select("`base name`")
    assert collect_rows(
        profiling.numeric_summary({"words": strings_df, "crew": crew})
    ) == [
        ("crew", "hours.flown", 1, 5, 4, 10),
        ("crew", "it's", 1, 3.5, 3, 7),
    ]
    assert profiling.numeric_summary({"words": strings_df}).isEmpty()


def test_describe_preserves_column_order(crew):
    assert collect_rows(
        profiling.describe(crew),
        "column",
        "count",
        "q25",
        "q50",
        "min_text",
        "max_text",
    ) == [
        ("base name", 4, None, None, "N/A", "\N{EM SPACE}"),
        ("hours.flown", 4, 4, 4, None, None),
        ("it's", 4, 2, 4, None, None),
        ("hired", 3, None, None, "2020-01-05", "2021-06-01"),
        ("seen", 2, None, None, "2023-01-01 00:00:00", "2024-03-31 02:30:00"),
        ("active", 4, None, None, None, None),
    ]


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    ids_df = spark.range(200_000, numPartitions=2).selectExpr(
        "7000000000000 + id * 3 + id * id % 7 AS ticket_id"
    )
    expected_stddev = statistics.stdev(collect_values(ids_df, "ticket_id"))
    assert profiling.describe(ids_df).first().std == pytest.approx(
        expected_stddev, rel=1e-11
    )


def test_top_categories_for_selected_columns(crew):
    assert set(
        collect_rows(explore.top_categories(crew, ["base name", "active"], n=1))
    ) == {
        ("base name", 1, "Oslo", 2),
        ("active", 1, "true", 3),
    }
    with pytest.raises(ValueError, match="no column"):
        explore.top_categories(crew.select("hired"))


def test_categories_with_null_statistics_sort_first(crew):
    summary = explore.numeric_summary_by_category(crew, "base name", "hours.flown", n=4)
    assert summary.columns[3] == "avg_hours.flown"
    assert collect_rows(summary) == [
        (1, "\N{EM SPACE}", 1, None, None, None, None),
        (2, None, 1, None, None, None, None),
        (3, "N/A", 1, 10, 10, 10, 10),
        (4, "Oslo", 2, 2.5, 2.5, 1, 4),
    ]


def test_count_by_date_parts_handles_timestamp_string_and_numeric_columns(crew, table):
    assert collect_row_counts(
        explore.count_by_date_parts(crew, "seen", ["weekday"])
    ) == {(7, 2): 1, (None, 3): 1}
    date_strings_df = table("day string", " 2024-02-29\t", "2024-02-01", "2024-02-30")
    assert collect_row_counts(explore.count_by_date_parts(date_strings_df, "day")) == {
        (2024, 2, 2): 1,
        (None, None, 1): 1,
    }
    assert collect_row_counts(explore.count_by_date_parts(crew, "hours.flown")) == {
        (None, None, 5): 1
    }
