"""Tests for trimming, null placeholders, lenient date parsing and deduplication on synthetic dirty data."""

from datetime import date, datetime
from itertools import product

import pytest

from skyledger.operators.cleaning import (
    clean,
    clean_table,
    clean_text_columns,
    parse_dates,
)
from skyledger.rules import NULL_PLACEHOLDERS
from skyledger.schemas import RAW_TABLES
from skyledger.sources.folder import Folder
from tests.comparison import collect_row_counts, collect_rows, collect_values

# Exclude the four separator control codes (0x1C-0x1F), which Python treats as whitespace but Unicode does not.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x110000)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def test_text_cleaning_matches_python_reference(table):
    affixes = [
        "",
        *WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}",
        "\x00",
        "\x1f",
        "\x7f",
        "~",
        "!",
        "à",
        "Å",
        "😀",
    ]
    base_values = [
        "",
        "Lyon",
        "New  York",
        "na",
        "N/a",
        "nUll",
        "NONE",
        "NaN",
        "Nancy",
        "n",
        "it's \\",
    ]
    texts = ["".join(parts) for parts in product(affixes, base_values, affixes)]
    stripped = (text.strip(WHITE_SPACE) for text in texts)
    expected = [
        None if text.upper() in NULL_PLACEHOLDERS else text for text in stripped
    ]
    assert collect_values(
        clean_text_columns(table("text string", *texts, None)), "text"
    ) == [*expected, None]


def test_long_text_is_trimmed_without_truncation(table):
    long_text = "é" + " " * 300_000 + "line\n" * 50_000 + "end"
    assert collect_values(
        clean_text_columns(table("text string", f"\t{long_text}" + " " * 300_000)),
        "text",
    ) == [long_text]


@pytest.mark.parametrize(
    ("placeholders", "expected"),
    [
        (("unknown", "?", "'"), [None, None, None, "NA", ""]),
        ((), ["Unknown", "?", "'", "NA", ""]),
    ],
)
def test_null_placeholders_are_configurable(table, placeholders, expected):
    df = table("text string", "Unknown", " ? ", "'", "NA", " ")
    assert collect_values(clean_text_columns(df, placeholders), "text") == expected


def test_only_valid_dates_in_exact_format_are_parsed(table):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "29/02/2024",
        "20240229",
        "2024-2-9",
        "2024-02-29 00:00:00",
        "2024",
        "today",
    ]
    parsed_df = parse_dates(table("day string", "2024-02-29", *invalid), dates=["day"])
    assert collect_values(parsed_df, "day") == [date(2024, 2, 29)] + [None] * len(
        invalid
    )


def test_timestamps_are_parsed_as_ntz_with_microsecond_precision(table):
    valid = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-01-05 23:59:59.5": datetime(2024, 1, 5, 23, 59, 59, 500_000),
        "2024-01-05 00:00:00.000001": datetime(2024, 1, 5, microsecond=1),
        "2024-01-05 00:00:00.000002999": datetime(2024, 1, 5, microsecond=2),
    }
    invalid = [
        "2024-01-05",
        "2024-01-05 10:00",
        "2024-01-05T10:00:00",
        "2024-01-05 25:00:00",
        "2024-01-05 10:00:00+01:00",
    ]
    parsed_df = parse_dates(table("at string", *valid, *invalid), times=["at"])
    assert parsed_df.dtypes == [("at", "timestamp_ntz")]
    assert collect_values(parsed_df, "at") == [*valid.values()] + [None] * len(invalid)


def test_parse_dates_skips_already_typed_and_missing_columns(table):
    typed_df = table("at timestamp_ntz", datetime(2024, 5, 1, 9))
    assert collect_rows(
        parse_dates(typed_df, dates=["at", "absent"], times=["at"])
    ) == collect_rows(typed_df)


def test_deduplicates_after_cleaning_and_preserves_special_column_names(table):
    raw_df = table(
        "` Tail No. ` string, `a``b` string, n int",
        ("X1", "n/a", 1),
        ("\tX1 ", None, 1),
        ("X1", None, 2),
    )
    assert clean(raw_df).columns == [" Tail No. ", "a`b", "n"]
    assert collect_row_counts(clean(raw_df)) == {("X1", None, 1): 1, ("X1", None, 2): 1}
    assert clean(raw_df, drop_repeats=False).count() == 3


@pytest.mark.parametrize("name", RAW_TABLES)
def test_clean_table_is_idempotent(spark, awkward_dir, folder, name):
    cleaned_df = folder("processed").write(
        name, clean_table(name, Folder(spark, awkward_dir).read(name))
    )
    assert collect_row_counts(clean_table(name, cleaned_df)) == collect_row_counts(
        cleaned_df
    )
