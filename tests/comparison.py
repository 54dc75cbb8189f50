"""Helpers for comparing a DataFrame with expected rows or with a DuckDB query on the same tables."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, registering each dataset in the folder as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str | Path, query: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(folder, query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    mismatched_cols = [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ]
    if mismatched_cols:
        for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                _values_match(actual_row[name], expected_row[name])
                for name in mismatched_cols
            ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order that Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparisons."""
    return Counter(collect_rows(df, *columns))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
