"""Data cleaning: trim strings, replace placeholders with null, parse dates and timestamps, deduplicate rows.

Works on batch tables of any size and on streams. Only deduplication shuffles. It partitions on the
whole row after map-side deduplication, so neither a hot key nor a heavily duplicated row causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date, parse_time
from skyledger.functions.text import clean_text, named
from skyledger.operators.columns import temporal_columns, text_columns
from skyledger.rules import NULL_PLACEHOLDERS
from skyledger.schemas import DATE_COLUMNS, TIME_COLUMNS


def clean_text_columns(
    df: DataFrame, placeholders: Sequence[str] = NULL_PLACEHOLDERS
) -> DataFrame:
    """Trim every string column and replace placeholders such as N/A with null."""
    return df.withColumns(
        {name: clean_text(name, placeholders) for name in text_columns(df)}
    )


def parse_dates(
    df: DataFrame, dates: Sequence[str] = (), times: Sequence[str] = ()
) -> DataFrame:
    """Parse the given columns, setting invalid values to null. Missing or already parsed columns are skipped."""
    unparsed_columns = set(df.columns) - set(temporal_columns(df))
    parsed_columns = {
        name: parse(named(name).cast("string"))
        for names, parse in ((dates, parse_date), (times, parse_time))
        for name in names
        if name in unparsed_columns
    }
    return df.withColumns(parsed_columns) if parsed_columns else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, packing each row into a struct to avoid unpacking every column at each step."""
    return df.select(F.struct("*").alias("row")).distinct().select("row.*")


def clean(
    df: DataFrame,
    *,
    dates: Sequence[str] = (),
    times: Sequence[str] = (),
    drop_repeats: bool = True,
    placeholders: Sequence[str] = NULL_PLACEHOLDERS,
) -> DataFrame:
    """Clean any table, preserving its column names and order.

    Deduplication runs last, so rows that differ only in surrounding whitespace count as duplicates.
    """
    cleaned_df = parse_dates(clean_text_columns(df, placeholders), dates, times)
    return drop_duplicate_rows(cleaned_df) if drop_repeats else cleaned_df


def clean_table(table: str, df: DataFrame, *, drop_repeats: bool = True) -> DataFrame:
    """Clean an airline table, looking up its date and timestamp columns by table name."""
    return clean(
        df,
        dates=DATE_COLUMNS.get(table, ()),
        times=TIME_COLUMNS.get(table, ()),
        drop_repeats=drop_repeats,
    )
