"""Read-only jobs that inventory a source and reconcile the raw folder against it."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import total
from skyledger.operators.columns import lowercase_column_names
from skyledger.operators.copies import count_row_occurrences
from skyledger.schemas import RAW_TABLES
from skyledger.session import map_concurrently, create_small_dataframe
from skyledger.sources.folder import READ_ERRORS, Folder
from skyledger.sources.source import Source, TableName, run_parameterized_query


def build_inventory(
    source: Source,
    count_query: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    needs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user table in the source, with its row count, column names and ``matching_rows``.

    ``matching_rows`` is the result of ``count_query``, a parameterized query that counts rows of ``each_table``.
    It is null for a table that is missing any of the required columns listed in ``needs``.
    """
    tables = source.user_tables()
    if not tables:
        raise LookupError(
            "No user table of the source is accessible; check its location and the account's grants."
        )

    def profile_table(table: TableName) -> tuple:
        df = lowercase_column_names(source.listed_table(table))
        should_query = count_query is not None and set(needs) <= set(df.columns)
        count_row = (
            run_parameterized_query(
                source.spark, count_query, {"each_table": df}, parameters
            ).first()
            if should_query
            else None
        )
        return (
            *table,
            source.count_listed(table),
            ",".join(df.columns),
            count_row and count_row[0],
        )

    schema = "schema_name string, table_name string, rows bigint, column_names string, matching_rows bigint"
    return create_small_dataframe(
        source.spark,
        list(map_concurrently(source.spark, profile_table, tables).values()),
        schema,
    )


def verify_extract(
    source: Source, raw: Folder, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Compare each raw table with its source, row by row, to find stale or modified copies that a rerun would skip.

    The ``status`` is ``equal``, ``rows_differ``, ``schema_differs``, ``missing`` or ``unreadable``. For the first
    two, ``missing_rows`` and ``surplus_rows`` count the raw table's missing and extra rows, including duplicates.
    """

    def verify_table(table: str) -> tuple:
        name = table.lower()
        source_df = lowercase_column_names(source.table(table))
        if raw.missing([name]):
            return name, "missing", source.count_rows(table), None, None, None
        try:
            raw_df = lowercase_column_names(raw.read(name))
            if raw_df.dtypes != source_df.dtypes:
                return (
                    name,
                    "schema_differs",
                    source.count_rows(table),
                    raw_df.count(),
                    None,
                    None,
                )
            *row_counts, missing, surplus = count_row_differences(
                source_df, raw_df
            ).first()
        except READ_ERRORS:
            if raw.for_each([name], raw.count_readable, skip_unreadable=True).done:
                raise
            return name, "unreadable", source.count_rows(table), None, None, None
        return (
            name,
            "rows_differ" if missing or surplus else "equal",
            *row_counts,
            missing,
            surplus,
        )

    count_fields = (
        "source_rows bigint, raw_rows bigint, missing_rows bigint, surplus_rows bigint"
    )
    results = map_concurrently(raw.spark, verify_table, tables)
    return create_small_dataframe(
        raw.spark,
        list(results.values()),
        f"table string, status string, {count_fields}",
    )


def count_row_differences(
    source_df: DataFrame, raw_df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Count the rows in each table and those missing from the other, shuffling each table once.

    ``estimated_rows`` is the approximate combined row count, used to size the shuffle. By default it is computed
    in the scan that detects heavily duplicated rows.
    """
    return count_row_occurrences(source_df, raw_df, estimated_rows).agg(
        total("in_left").alias("source_rows"),
        total("in_right").alias("raw_rows"),
        total(F.expr("greatest(in_left - in_right, 0)")).alias("missing_rows"),
        total(F.expr("greatest(in_right - in_left, 0)")).alias("surplus_rows"),
    )
