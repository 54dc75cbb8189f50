"""Helpers for renaming columns, selecting them from the schema, and unioning DataFrames by column name."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from skyledger.functions.text import named
from skyledger.session import map_concurrently

TIME_TYPES = (TimestampNTZType, TimestampType)


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename every column, raising ``ValueError`` if the new names contain duplicates."""
    new_names = [rename(name) for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(new_names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Several columns would be named {duplicate_names}; the columns are {df.columns}."
        )
    return df.toDF(*new_names)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, as all code downstream of a source expects."""
    return rename_columns(df, lambda name: name.strip().lower())


def standard_name(name: str) -> str:
    """Normalize a column name, e.g. ``' TICKET ID '`` to ``ticket_id``."""
    return name.strip().lower().replace(" ", "_")


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    return rename_columns(df, standard_name)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name so the same table can be joined more than once."""
    return df.toDF(*(prefix + name for name in df.columns))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of integer, decimal and floating-point columns. Booleans are excluded."""
    return columns_of_type(df, NumericType)


def temporal_columns(df: DataFrame) -> list[str]:
    """Return the names of date and timestamp columns."""
    return columns_of_type(df, DateType, *TIME_TYPES)


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in the requested order, skipping any that are missing."""
    existing_columns = set(df.columns)
    return df.select(*(named(name) for name in names if name in existing_columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("At least one table is needed.")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_by_table(
    tables: Mapping[str, DataFrame], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    """Build one DataFrame per table name and union them. Builds run concurrently because they may trigger jobs."""
    spark = next((df.sparkSession for df in tables.values()), None)
    return union_all(map_concurrently(spark, build_df, tables).values())
